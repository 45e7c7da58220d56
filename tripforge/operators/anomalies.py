"""Legs and readings that cannot be right: position jumps, odometer drops, refuels."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tripforge.operators.tracks import legs, sequence_track
from tripforge.schema import SLICE_S


def gps_jumps(valid: DataFrame, max_kph: float = 150.0, slice_s: int = SLICE_S) -> DataFrame:
    """Legs faster than a bus can go, or with distance but no elapsed time."""
    return (legs(valid, slice_s=slice_s)
            .filter((F.col("leg_kph") > F.lit(max_kph)) | ((F.col("leg_s") == 0) & (F.col("leg_m") > 0)))
            .select("busId", "seq", F.col("eventId").alias("from_event_id"),
                    F.col("next.eventId").alias("to_event_id"), F.col("leg_m").alias("distance_m"),
                    F.col("leg_s").alias("elapsed_s"), F.col("leg_kph").alias("implied_kph")))


def odometer_anomalies(valid: DataFrame, slice_s: int = SLICE_S) -> DataFrame:
    """Consecutive mileage readings of a bus where the odometer goes backwards."""
    readings = valid.filter(F.col("mileage").isNotNull())
    paired = sequence_track(readings, next_fields=("eventId", "mileage"), slice_s=slice_s)
    return (paired.filter(F.col("next.mileage") < F.col("mileage"))
            .select("busId", F.col("eventId").alias("from_event_id"), F.col("next.eventId").alias("to_event_id"),
                    F.col("mileage").alias("from_mileage"), F.col("next.mileage").alias("to_mileage"),
                    (F.col("mileage") - F.col("next.mileage")).alias("drop_km")))


def refuel_events(valid: DataFrame, min_rise: float = 10.0, slice_s: int = SLICE_S) -> DataFrame:
    """Consecutive fuel readings of a bus that rise by at least ``min_rise`` points."""
    readings = valid.filter(F.col("fuel").isNotNull())
    paired = sequence_track(readings, next_fields=("eventTime", "fuel"), slice_s=slice_s)
    added = F.col("next.fuel") - F.col("fuel")
    return (paired.filter(added >= F.lit(min_rise))
            .select("busId", F.col("next.eventTime").alias("refuel_time"), F.col("fuel").alias("fuel_before"),
                    F.col("next.fuel").alias("fuel_after"), added.alias("added")))
