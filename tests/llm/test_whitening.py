"""Principal components against numpy's own decomposition. All vectors are made up."""

import numpy as np
import pytest

from tripforge.llm import whitening


@pytest.mark.parametrize("rank", [1, 4, 9])
def test_factor_and_rotation_give_the_eigenvectors(rank):
    rng = np.random.default_rng(rank)
    base = rng.normal(size=(9, rank)) * np.logspace(0, -4, rank)
    matrix = base @ base.T
    factor = whitening.pivoted_cholesky(matrix)
    assert factor.shape == (9, rank) and np.allclose(factor @ factor.T, matrix, atol=1e-14)
    columns = whitening.orthogonal_columns(factor)
    values = np.sort((columns ** 2).sum(0))[::-1][:rank]
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-6, atol=0)
    assert np.allclose(columns @ columns.T, matrix, atol=1e-14)


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(8)
    rows = [(k, v.tolist(), "x") for k, v in enumerate(rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) + 50)]
    table = spark.createDataFrame([*rows, (None, rows[0][1], None)], "vec_id long, vector array<double>, whitened string")
    model = whitening.fit(table.select("vector"), components=3)
    values = np.array([r.whitened for r in whitening.whiten(table, model).collect()])
    assert values.shape == (301, 3) and np.allclose(np.cov(values.T, bias=True), np.eye(3), atol=1e-10)
    assert whitening.identity_error(table.select("vector"), model) < 1e-10


def test_odd_vectors(spark):
    rows = [([1.0, 2.0],), (None,), ([1.0, None],), ([float("nan"), 1.0],), ([float("inf"), 1.0],)]
    table = spark.createDataFrame(rows, "vector array<double>")
    assert [r[0] for r in table.select(whitening.usable(table.vector)).collect()] == [True, False, False, False, False]
    with pytest.raises(ValueError, match="dimensions"):
        whitening.fit(spark.createDataFrame([([1.0],), ([1.0, 2.0],)], "vector array<double>"))
