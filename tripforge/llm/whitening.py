"""Whiten vectors: rotate them onto their principal components and scale these to unit variance.

Two passes over the data give the means, then the scatter of the centred vectors; both are
sums of small partial results, one per task. The rest works on a matrix whose size
depends on the number of dimensions alone. Its pivoted Cholesky factor is rotated by one-sided Jacobi
until its columns are orthogonal. Their squared norms are then the eigenvalues of
the covariance, and the columns themselves the components.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_COMPONENTS = 32
MIN_PIVOT = 1e-13       # share of the largest variance below which what is left counts as rounding error
BLOCK_ROWS = 4096       # vectors that a task multiplies at once


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors were fitted; ``total`` holds their sums by dimension, ``axes`` a component in each column."""

    n: int
    total: np.ndarray
    eigenvalues: np.ndarray
    axes: np.ndarray
    variance: float     # sum over all dimensions


def usable(vector: Column) -> Column:
    """True for vectors that are not null and hold finite numbers only."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def _blocks(batches):
    """Matrices of doubles, one vector a row, from Arrow batches whose last column holds the vectors."""
    for batch in batches:
        for k in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(k, BLOCK_ROWS)
            yield part, part.column(part.num_columns - 1).flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(part.num_rows, -1)


def _summed(vectors: DataFrame, part, rows: int, width: int) -> np.ndarray:
    """Sum ``part(block)``, a matrix of ``rows`` by ``width``, over all blocks of ``vectors`` (vector).

    Each task adds up its own blocks. Spark then adds the tasks' matrices row by row.
    """
    def add_up(batches):
        total = reduce(np.add, (part(block) for _, block in _blocks(batches)), np.zeros((rows, width)))
        yield pa.RecordBatch.from_arrays([pa.array(range(rows), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["row", "cells"])

    cells = vectors.mapInArrow(add_up, "row int, cells array<double>").select("row", F.posexplode("cells").alias("column", "cell"))
    result = np.zeros((rows, width))
    for row, column, cell in cells.groupBy("row", "column").agg(F.sum("cell")).toLocalIterator():
        result[row, column] = cell
    return result


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Columns ``c`` with ``c @ c.T`` equal to a positive semidefinite ``matrix``; as many as its rank.

    In order of the pivots, the rows form a triangle. The largest variance left is always the next pivot.
    """
    left, columns = np.diag(matrix).copy(), []
    least = MIN_PIVOT * left.max(initial=0.0)
    for _ in range(len(matrix)):
        pivot = int(left.argmax())
        if left[pivot] <= least:
            break
        done = np.array(columns).reshape(-1, len(matrix))
        column = (matrix[:, pivot] - done[:, pivot] @ done) / np.sqrt(left[pivot])
        column[left == 0] = 0.0         # earlier pivots
        column[pivot] = np.sqrt(left[pivot])
        left = np.maximum(left - column ** 2, 0.0)
        left[pivot] = 0.0
        columns.append(column)
    return np.array(columns).reshape(-1, len(matrix)).T


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns (one-sided Jacobi) until all are orthogonal; the product with the own transpose stays.

    In each step of a sweep the columns are paired so that all pairs rotate at once, like players in a tournament.
    """
    n = factor.shape[1]
    work = np.concatenate([factor, np.zeros((len(factor), n % 2))], axis=1)
    players = np.arange(work.shape[1])
    for _ in range(sweeps if n > 1 else 0):
        worst = 0.0
        for _ in range(len(players) - 1):
            a, b = players[:len(players) // 2], players[:len(players) // 2 - 1:-1]
            one, two = work[:, a], work[:, b]
            norm_one, norm_two, dot = (one ** 2).sum(0), (two ** 2).sum(0), (one * two).sum(0)
            scale = np.sqrt(norm_one * norm_two)
            angle = np.divide(np.abs(dot), scale, out=np.zeros_like(dot), where=scale > 0)
            worst = max(worst, angle.max())
            ratio = np.divide(norm_two - norm_one, 2 * dot, out=np.full_like(dot, np.inf), where=angle > 1e-16)
            tangent = np.where(ratio >= 0, 1.0, -1.0) / (np.abs(ratio) + np.hypot(1.0, ratio))
            cosine = 1 / np.hypot(1.0, tangent)
            work[:, a], work[:, b] = cosine * (one - tangent * two), cosine * (two + tangent * one)
            players = np.r_[players[:1], players[-1:], players[1:-1]]
        if worst < 1e-15 * len(factor):
            break
    return work


def fit(vectors: DataFrame, components: int = MAX_COMPONENTS) -> Whitening:
    """Find the first principal components of ``vectors`` (vector); all must be ``usable`` and of one length.

    Repeated rows count each time. Where the vectors span fewer dimensions than
    ``components``, there are only as many components. An empty table has none.
    """
    sizes = vectors.select(F.size("vector").alias("size")).agg(F.count("*"), F.min("size"), F.max("size")).first()
    n, size = sizes[0], sizes[2] or 0
    if sizes[1] != sizes[2]:
        raise ValueError(f"vectors of {sizes[1]} and of {sizes[2]} dimensions")
    if not n or not size:
        return Whitening(n, np.zeros(size), np.zeros(0), np.zeros((size, 0)), 0.0)
    total = _summed(vectors, lambda block: block.sum(0, keepdims=True), 1, size)[0]
    mean = total / n

    def scatter(block):
        centred = block - mean
        return centred.T @ centred

    covariance = _summed(vectors, scatter, size, size) / n
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    eigenvalues = (columns ** 2).sum(0)
    order = [k for k in np.argsort(-eigenvalues, kind="stable") if eigenvalues[k] > 0][:components]
    return Whitening(n, total, eigenvalues[order], columns[:, order] / np.sqrt(eigenvalues[order]), float(np.trace(covariance)))


def _projected(block: np.ndarray, model: Whitening) -> np.ndarray:
    return (block - model.total / max(model.n, 1)) @ (model.axes / np.sqrt(model.eigenvalues))


def whiten(rows: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``vec_id``, ``vector`` and ``whitened``, the row's value on every component, largest eigenvalue first.

    Only rows with a ``usable`` vector may be given.
    """
    def project(batches):
        for part, block in _blocks(batches):
            values = _projected(block, model)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.reshape(-1)))
            yield pa.RecordBatch.from_arrays([*part.columns, lists], names=["vec_id", "vector", "whitened"])

    kind = rows.schema[vector_col].dataType.simpleString()
    id_kind = rows.schema[id_col].dataType.simpleString()
    return rows.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")).mapInArrow(
        project, f"vec_id {id_kind}, vector {kind}, whitened array<double>")


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` (vector) is from the identity, in its worst cell."""
    n = len(model.eigenvalues)
    if not n:
        return 0.0

    def moments(block):
        values = _projected(block, model)
        return np.concatenate([values.T @ values, values.sum(0, keepdims=True)])

    sums = _summed(vectors, moments, n + 1, n) / model.n
    return float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(n)).max())
