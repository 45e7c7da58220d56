"""Trip summaries: one record per bus (or per trip) after speed filling.

Aggregation runs in two levels. The first groups by (key, time slice), which
shuffles each slice's partial lists once and sorts its readings in parallel. The second groups by key and only
concatenates the slices' already-sorted lists in slice order. Counts, extremes
and first/last values are combined the same way, map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tripforge.operators.tracks import imputed_track, order_key, sequence_track
from tripforge.schema import HARD_BRAKE_G, SLICE_S, TRIP_COLUMNS


def _chunk(pred: Column, *fields: tuple[str, Column]) -> Column:
    """Sorted list of ``fields`` for rows matching ``pred`` within one slice."""
    entry = F.struct(F.col("_pos").alias("p"), *[c.alias(n) for n, c in fields])
    items = F.array_sort(F.collect_list(F.when(pred, entry)))
    return F.transform(items, lambda x: F.struct(*[x[n].alias(n) for n, _ in fields]))


def _concat_chunks(chunk_col: str) -> Column:
    """Concatenate per-slice lists in slice order."""
    parts = F.array_sort(F.collect_list(F.struct(F.col("_slice").alias("s"), F.col(chunk_col).alias("c"))))
    return F.flatten(F.transform(parts, lambda x: x["c"]))


def summarize_tracks(track: DataFrame, group: Sequence[str], speed_limit_kph: float | None = None,
                     threshold_g: float = HARD_BRAKE_G) -> DataFrame:
    """Aggregate an imputed track into trip records, one per ``group`` value.

    ``track`` is the output of ``imputed_track``; ``group`` is the key columns,
    plus ``trip_no`` for gap-split trips.
    """
    group = list(group)
    if speed_limit_kph is None:
        speeding_pred = F.col("speed").isNotNull()
    else:
        speeding_pred = F.col("speed") > F.lit(float(speed_limit_kph))
    ident = F.struct("dongleId", "driverId", "driverPhoneId", "eventTime", "event_ts", "mileage")
    per_slice = (track.groupBy("_key", "_slice", *group).agg(
        F.count_if(F.col("gForce") < F.lit(threshold_g)).alias("_brakes"),
        F.max("fuel").alias("_fuel_max"),
        F.min("fuel").alias("_fuel_min"),
        F.min_by(ident, "_pos").alias("_first"),
        F.max_by(ident, "_pos").alias("_last"),
        _chunk(speeding_pred, ("time", F.col("eventTime")), ("speed", F.col("speed"))).alias("_speeding"),
        _chunk(F.col("speed") == 0, ("lat", F.col("lat")), ("long", F.col("lon"))).alias("_stops"),
    ))
    trips = per_slice.groupBy(*group).agg(
        F.sum("_brakes").cast("long").alias("hardBrakes"),
        (F.max("_fuel_max") - F.min("_fuel_min")).alias("fuelConsumed"),
        F.min_by("_first", "_slice").alias("_first"),
        F.max_by("_last", "_slice").alias("_last"),
        _concat_chunks("_speeding").alias("speeding"),
        _concat_chunks("_stops").alias("busStops"),
    )
    a, b = F.col("_first.mileage"), F.col("_last.mileage")
    distance = (F.when(a.isNull() & b.isNull(), F.lit(None).cast("double"))
                .when(a.isNull() | b.isNull(), F.lit(0.0))
                .otherwise(b - a))
    return trips.select(
        F.col("_first.dongleId").alias("dongleId"),
        F.col("_first.driverId").alias("driverId"),
        F.col("busId"),
        F.col("_first.driverPhoneId").alias("driverPhoneId"),
        F.col("_first.eventTime").alias("tripStartTime"),
        F.col("_last.eventTime").alias("tripEndTime"),
        "hardBrakes", "speeding", "busStops", "fuelConsumed",
        distance.alias("distanceCovered"),
        *(["trip_no"] if "trip_no" in group else []),
        F.col("_first.event_ts").alias("tripStartTs"),
        F.col("_last.event_ts").alias("tripEndTs"),
    )


def trip_summary(valid: DataFrame, speed_limit_kph: float | None = None, gap_s: int | None = None,
                 keys: Sequence[str] = ("busId",), slice_s: int = SLICE_S,
                 with_bounds: bool = False) -> DataFrame:
    """The trip record per bus (or per bus trip when ``gap_s`` is given).

    Columns follow ``TRIP_COLUMNS``; with a speed limit, ``speeding`` keeps only
    readings above it and ``speedingCount`` is added. Legs never cross a trip
    boundary, so a trip's last event is never filled from the next trip.
    ``with_bounds`` adds the first and last instants as ``tripStartTs`` and
    ``tripEndTs``.
    """
    track = imputed_track(valid, keys, gap_s=gap_s, slice_s=slice_s)
    group = list(keys) + (["trip_no"] if gap_s is not None else [])
    bounds = ["tripStartTs", "tripEndTs"] if with_bounds else []
    out = summarize_tracks(track, group, speed_limit_kph).select(*TRIP_COLUMNS, *bounds)
    if speed_limit_kph is not None:
        out = out.withColumn("speedingCount", F.size("speeding").cast("long"))
    return out


def bus_tracks(valid: DataFrame, slice_s: int = SLICE_S) -> DataFrame:
    """One time-ordered track per bus: its events and their count."""
    tracked = sequence_track(valid, slice_s=slice_s)
    per_slice = tracked.groupBy("_key", "_slice", "busId").agg(
        F.count(F.lit(1)).alias("_n"),
        _chunk(F.lit(True), ("eventId", F.col("eventId")), ("eventTime", F.col("eventTime")),
               ("event_ts", F.col("event_ts")), ("lat", F.col("lat")), ("long", F.col("lon")),
               ("speed", F.col("speed"))).alias("_track"))
    return per_slice.groupBy("busId").agg(
        F.sum("_n").cast("long").alias("n_events"), _concat_chunks("_track").alias("track"))


def speeding_lists(valid: DataFrame, speed_limit_kph: float | None = None,
                   slice_s: int = SLICE_S) -> DataFrame:
    """Per bus, the ordered (time, speed) readings after filling and their count."""
    return (trip_summary(valid, speed_limit_kph=speed_limit_kph, slice_s=slice_s)
            .select("busId", "speeding", F.size("speeding").cast("long").alias("speedingCount")))


def bus_stops(valid: DataFrame, slice_s: int = SLICE_S) -> DataFrame:
    """Per bus, the ordered positions where the speed after filling is exactly zero."""
    return trip_summary(valid, slice_s=slice_s).select("busId", "busStops")


def hard_brake_count(valid: DataFrame, threshold_g: float = HARD_BRAKE_G) -> DataFrame:
    """Hard brakes per bus; a plain partial aggregation, no ordering needed."""
    return valid.groupBy("busId").agg(F.count_if(F.col("gForce") < F.lit(threshold_g))
                                      .cast("long").alias("hardBrakes"))


def fuel_consumed(valid: DataFrame) -> DataFrame:
    """Highest minus lowest fuel reading per bus; null without readings."""
    return valid.groupBy("busId").agg((F.max("fuel") - F.min("fuel")).alias("fuelConsumed"))


def _first_last(valid: DataFrame, fields: Sequence[str]) -> DataFrame:
    ord_ = order_key([c for c in ("event_ts", "eventId", "eventTime", "dongleId", "driverId",
                                  "driverPhoneId", "eventType", "lat", "lon", "speed", "heading",
                                  "fuel", "mileage", "battery", "gForce", "speedChange") if c in valid.columns])
    payload = F.struct(*fields)
    return valid.groupBy("busId").agg(F.min_by(payload, ord_).alias("first"),
                                      F.max_by(payload, ord_).alias("last"))


def distance_covered(valid: DataFrame) -> DataFrame:
    """Odometer of a bus's last event minus that of its first; 0.0 when only one has it."""
    fl = _first_last(valid, ["mileage"])
    a, b = F.col("first.mileage"), F.col("last.mileage")
    return fl.select("busId", F.when(a.isNull() & b.isNull(), F.lit(None).cast("double"))
                     .when(a.isNull() | b.isNull(), F.lit(0.0)).otherwise(b - a).alias("distanceCovered"))


def trip_identity(valid: DataFrame) -> DataFrame:
    """Dongle, driver and phone of each bus's first event, nulls kept."""
    return _first_last(valid, ["dongleId", "driverId", "driverPhoneId"]).select(
        "busId", "first.dongleId", "first.driverId", "first.driverPhoneId")


def trip_bounds(valid: DataFrame) -> DataFrame:
    """Time text of each bus's first and last event."""
    return _first_last(valid, ["eventTime"]).select(
        "busId", F.col("first.eventTime").alias("tripStartTime"), F.col("last.eventTime").alias("tripEndTime"))


def bus_last_position(valid: DataFrame) -> DataFrame:
    """Latest known position, time and reported readings of every bus."""
    last = _first_last(valid, ["eventTime", "event_ts", "lat", "lon", "speed", "fuel", "dongleId", "driverId"])
    return last.select("busId", "last.eventTime", "last.event_ts", "last.lat",
                       F.col("last.lon").alias("long"), "last.speed", "last.fuel",
                       "last.dongleId", "last.driverId")
