"""Approximate per-bus and per-day statistics from mergeable sketches.

Both aggregates combine partial sketches map-side, so a bus or day holding a
large share of the rows costs no more shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tripforge.functions import utc_day


def approx_speed_percentiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per bus: exact reading count and approximate median and 95th percentile
    of reported speed. Values returned are actual readings; rank error is at
    most 1/``accuracy`` of the count."""
    q = F.percentile_approx("speed", [0.5, 0.95], accuracy)
    return (valid.filter(F.col("speed").isNotNull()).groupBy("busId")
            .agg(F.count(F.lit(1)).alias("n_readings"), q.alias("_q"))
            .select("busId", "n_readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def approx_active_buses_daily(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: approximate distinct buses and dongles, exact event count."""
    return (valid.withColumn("day", utc_day(F.col("event_ts"))).groupBy("day").agg(
        F.approx_count_distinct("busId", rsd).alias("buses"),
        F.approx_count_distinct("dongleId", rsd).alias("dongles"),
        F.count(F.lit(1)).alias("n_events")))
