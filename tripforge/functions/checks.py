"""Null, blank and finiteness tests that always return true or false."""

from pyspark.sql import Column, functions as F

_INF = float("inf")


def is_blank(c: Column) -> Column:
    """True when the text is null, empty or white space only."""
    return F.coalesce(c.rlike(r"^\s*$"), F.lit(True))


def is_finite(c: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite.

    Spark orders NaN above every number, so the comparison is false for it.
    """
    return F.coalesce(F.abs(c) < F.lit(_INF), F.lit(False))


def finite_or_null(c: Column) -> Column:
    """The value when it is finite, else null."""
    return F.when(F.abs(c) < F.lit(_INF), c)
