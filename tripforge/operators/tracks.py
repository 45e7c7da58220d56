"""Per-bus event order, legs between consecutive events, and speed filling.

A bus's track is ordered by instant, then ``eventId`` (nulls first), then the
remaining fields so that ties resolve the same way on every run and every task
retry. Ordering never gathers a whole bus in one task. Events are shuffled once and
windowed per (bus, time slice); a small table with each slice's size, first event and
last instant links a slice to the next. A bus that sends more than ``MAX_SLICE_ROWS`` events in
a slice gets narrower slices, so a placeholder bus id that holds a third of all rows is
spread over as many tasks as it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from tripforge.functions import elapsed_seconds, haversine_m, leg_speed_kph
from tripforge.schema import MAX_SLICE_ROWS, SLICE_S

# Sort key of a track after the bus key: instant, event id, then every other field.
ORDER_COLUMNS = ("event_ts", "eventId", "eventTime", "dongleId", "driverId", "driverPhoneId",
                 "eventType", "lat", "lon", "speed", "heading", "fuel", "mileage", "battery",
                 "gForce", "speedChange")

# A stored event takes at least this many bytes, also compressed.
MIN_ROW_BYTES = 8
# A busy slice is halved at most this often.
HALVINGS = 12

# Fields of the next event that legs need.
NEXT_FIELDS = ("eventId", "event_ts", "lat", "lon")


def order_key(columns: Sequence[str] = ORDER_COLUMNS) -> Column:
    """Struct that compares like the track order; null fields sort first."""
    return F.struct(*[F.col(c) for c in columns])


def slice_of(ts: Column, slice_s: int = SLICE_S) -> Column:
    """Index of the fixed-width time slice holding an instant."""
    return F.floor(F.unix_micros(ts) / F.lit(slice_s * 1_000_000)).cast("long")


def may_hold_more(events: DataFrame, rows: int) -> bool:
    """False if Spark's estimate of the data's size proves that there are at most ``rows`` events."""
    return events._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() > rows * MIN_ROW_BYTES


def narrow_slices(sliced: DataFrame, slice_s: int, max_rows: int) -> DataFrame:
    """Narrower slices for keys with more than ``max_rows`` events in one: ``_key`` and ``_width`` in microseconds.

    ``sliced`` has ``_key``, ``_slice`` and ``event_ts``. Each such key gets the widest of the
    slices halved up to ``HALVINGS`` times that holds at most ``max_rows`` events everywhere.
    """
    busy = (sliced.groupBy("_key", "_slice").count().filter(F.col("count") > max_rows).select("_key").distinct())
    finest = F.lit(slice_s * 1_000_000 / 2 ** HALVINGS)
    counts = (sliced.join(F.broadcast(busy), "_key").groupBy("_key", F.floor(F.unix_micros("event_ts") / finest).alias("_part")).count())
    halved = F.explode(F.sequence(F.lit(0), F.lit(HALVINGS)))       # 0 is the finest
    fullest = (counts.withColumn("_level", halved)
               .groupBy("_key", "_level", F.floor(F.col("_part") / F.pow(F.lit(2), "_level")).alias("_part")).agg(F.sum("count").alias("_n"))
               .groupBy("_key", "_level").agg(F.max("_n").alias("_n")))
    level = F.coalesce(F.max(F.when(F.col("_n") <= max_rows, F.col("_level"))), F.lit(0))
    return fullest.groupBy("_key").agg((finest * F.pow(F.lit(2), level)).alias("_width"))


def with_slices(events: DataFrame, keys: Sequence[str], slice_s: int, max_rows: int) -> DataFrame:
    """Add ``_key`` and ``_slice``, so that no slice of a key holds more than about ``max_rows`` events.

    Where the data may be large enough for that, events are counted first. Only keys with
    too busy slices leave this count; there are fewer than one for every ``max_rows`` events.
    """
    sliced = (events.withColumn("_key", F.struct(*[F.col(k) for k in keys]))
              .withColumn("_slice", slice_of(F.col("event_ts"), slice_s)))
    if not may_hold_more(events, max_rows):
        return sliced
    widths = narrow_slices(sliced, slice_s, max_rows).collect()
    if not widths:
        return sliced
    kind = T.StructType([sliced.schema["_key"], T.StructField("_width", T.DoubleType())])
    narrow = F.broadcast(events.sparkSession.createDataFrame(widths, kind))
    return (sliced.join(narrow, "_key", "left")
            .withColumn("_slice", F.coalesce(F.floor(F.unix_micros("event_ts") / F.col("_width")), "_slice")).drop("_width"))


def sequence_track(events: DataFrame, keys: Sequence[str] = ("busId",),
                   next_fields: Sequence[str] = NEXT_FIELDS, slice_s: int = SLICE_S,
                   gap_s: int | None = None, max_rows: int = MAX_SLICE_ROWS,
                   order: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Number each key's events and attach the next event's fields.

    Adds ``seq`` (1-based position within the key), ``next`` (struct of
    ``next_fields`` of the following event, null for the last) and the helper
    columns ``_key``, ``_slice``, ``_pos`` (position inside the slice) and ``_size`` (of the slice) that
    downstream aggregations use to stay partitioned. With ``gap_s``, also adds
    ``trip_no`` (1 for a key's first event, +1 after each silence longer than
    ``gap_s``; exactly ``gap_s`` stays in the trip) and ``trip_start`` (``next_fields`` of the
    trip's first event), and clears ``next`` where it would cross into the next trip.

    Plan: one hash exchange of the events on (key, slice) feeds a single window pass. The
    per-slice table is aggregated before its own shuffle and joined back on the same
    keys. Slices are never wider than ``gap_s``, so a trip can only start at a slice's first event.
    """
    order_cols = [c for c in order if c in events.columns]
    events = with_slices(events, keys, slice_s if gap_s is None else min(slice_s, gap_s), max_rows)
    nxt = F.struct(*[F.col(c) for c in dict.fromkeys([*next_fields, "event_ts"])])
    slices = events.groupBy("_key", "_slice").agg(
        F.count(F.lit(1)).alias("_size"), F.min_by(nxt, order_key(order_cols)).alias("_first"), F.max("event_ts").alias("_last_ts"))
    across = Window.partitionBy("_key").orderBy("_slice")
    links = slices.select(
        "_key", "_slice", "_size", "_first", F.coalesce(F.sum("_size").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lead("_first").over(across).alias("_next_slice_first"),
        (F.unix_micros("_first.event_ts") - F.unix_micros(F.lag("_last_ts").over(across))).alias("_silence"))
    kept = ["_key", "_slice", "_size", "_offset", "_next_slice_first"]
    if gap_s is not None:
        gap_us = F.lit(int(gap_s) * 1_000_000)
        starts = F.coalesce(F.col("_silence") > gap_us, F.lit(True))
        links = (links.withColumn("trip_no", F.count_if(starts).over(across).cast("int"))
                 .withColumn("trip_start", F.last(F.when(starts, F.col("_first")), ignorenulls=True).over(across)))
        kept += ["trip_no", "trip_start"]
    in_slice = Window.partitionBy("_key", "_slice").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    out = (events.withColumn("_pos", F.row_number().over(in_slice))
           .withColumn("_next_in_slice", F.lead(nxt).over(in_slice))
           .join(links.select(*kept), ["_key", "_slice"])
           .withColumn("seq", (F.col("_offset") + F.col("_pos")).cast("long"))
           .withColumn("next", F.coalesce("_next_in_slice", "_next_slice_first"))
           .drop("_offset", "_next_in_slice", "_next_slice_first"))
    if gap_s is not None:
        out = out.withColumn("next", F.when((F.unix_micros("next.event_ts") - F.unix_micros("event_ts")) <= gap_us, F.col("next")))
    return out


def number_trips(events: DataFrame, gap_s: int, keys: Sequence[str] = ("busId",),
                 slice_s: int = SLICE_S) -> DataFrame:
    """Valid events in track order with ``seq``, ``next`` and ``trip_no`` for a ``gap_s`` silence."""
    return sequence_track(events, keys, slice_s=slice_s, gap_s=gap_s)


def with_legs(tracked: DataFrame) -> DataFrame:
    """Add ``leg_m``, ``leg_s`` and ``leg_kph`` for the leg to ``next`` (null for the last event)."""
    dist = haversine_m(F.col("lat"), F.col("lon"), F.col("next.lat"), F.col("next.lon"))
    secs = elapsed_seconds(F.col("event_ts"), F.col("next.event_ts"))
    return (tracked
            .withColumn("leg_m", dist)
            .withColumn("leg_s", secs)
            .withColumn("leg_kph", leg_speed_kph(F.col("leg_m"), F.col("leg_s"))))


def fill_speed(legged: DataFrame) -> DataFrame:
    """Keep the reported speed (0 included); fill a missing one from the leg ahead.

    Adds ``reported_speed`` (as sent), ``imputed`` (a value was filled) and
    replaces ``speed`` with the speed after filling.
    """
    return (legged
            .withColumn("reported_speed", F.col("speed"))
            .withColumn("imputed", F.col("speed").isNull() & F.col("leg_kph").isNotNull())
            .withColumn("speed", F.coalesce(F.col("speed"), F.col("leg_kph"))))


def imputed_track(valid: DataFrame, keys: Sequence[str] = ("busId",), gap_s: int | None = None,
                  slice_s: int = SLICE_S, next_fields: Sequence[str] = NEXT_FIELDS) -> DataFrame:
    """Valid events with ``seq``, legs and filled speeds; split into trips when ``gap_s`` is set."""
    return fill_speed(with_legs(sequence_track(valid, keys, next_fields, slice_s=slice_s, gap_s=gap_s)))


# ---------------------------------------------------------------- flat outputs


def order_events(valid: DataFrame, slice_s: int = SLICE_S) -> DataFrame:
    """Each bus's valid events numbered 1..n in track order."""
    return (sequence_track(valid, slice_s=slice_s)
            .select("busId", "seq", "eventId", "eventTime", "event_ts"))


def pair_events(valid: DataFrame, slice_s: int = SLICE_S) -> DataFrame:
    """One row per pair of consecutive events of a bus; n events give n-1 legs."""
    return (sequence_track(valid, slice_s=slice_s)
            .filter(F.col("next").isNotNull())
            .select("busId", "seq",
                    F.col("eventId").alias("from_event_id"), F.col("next.eventId").alias("to_event_id"),
                    F.col("event_ts").alias("from_ts"), F.col("next.event_ts").alias("to_ts"),
                    F.col("lat").alias("from_lat"), F.col("lon").alias("from_lon"),
                    F.col("next.lat").alias("to_lat"), F.col("next.lon").alias("to_lon")))


def legs(valid: DataFrame, keys: Sequence[str] = ("busId",), slice_s: int = SLICE_S) -> DataFrame:
    """Every leg of every track with its distance, elapsed time and speed."""
    return (with_legs(sequence_track(valid, keys, slice_s=slice_s))
            .filter(F.col("next").isNotNull()))


def leg_distances(valid: DataFrame, slice_s: int = SLICE_S) -> DataFrame:
    """Great-circle metres of every leg between consecutive events of a bus."""
    return legs(valid, slice_s=slice_s).select(
        "busId", "seq", F.col("eventId").alias("from_event_id"),
        F.col("next.eventId").alias("to_event_id"), F.col("leg_m").alias("distance_m"))


def leg_speeds(valid: DataFrame, slice_s: int = SLICE_S) -> DataFrame:
    """Elapsed seconds and average km/h of every leg; speed null for zero elapsed time."""
    return legs(valid, slice_s=slice_s).select(
        "busId", "seq", F.col("leg_m").alias("distance_m"), F.col("leg_s").alias("elapsed_s"),
        F.col("leg_kph").alias("speed_kph"))


def impute_speed(valid: DataFrame, slice_s: int = SLICE_S) -> DataFrame:
    """Every valid event with its speed after filling and whether it was filled."""
    return imputed_track(valid, slice_s=slice_s).select(
        "busId", "eventId", "eventTime", "event_ts", "speed", "imputed")


def split_trips(valid: DataFrame, gap_s: int, slice_s: int = SLICE_S) -> DataFrame:
    """Each valid event with its bus's trip number; silences over ``gap_s`` start a trip."""
    return (number_trips(valid, gap_s, slice_s=slice_s)
            .select("busId", "eventId", "event_ts", "trip_no"))


def speed_readings(valid: DataFrame, slice_s: int = SLICE_S) -> DataFrame:
    """Flat table of every speed after filling, with the event's position."""
    return (imputed_track(valid, slice_s=slice_s)
            .filter(F.col("speed").isNotNull())
            .select("busId", "seq", F.col("eventTime").alias("time"), "speed"))


def stop_events(valid: DataFrame, slice_s: int = SLICE_S) -> DataFrame:
    """Positions of every event whose speed after filling is exactly zero."""
    return (imputed_track(valid, slice_s=slice_s)
            .filter(F.col("speed") == 0)
            .select("busId", "seq", "eventTime", "lat", F.col("lon").alias("long")))


def hard_brake_events(valid: DataFrame, threshold_g: float = -0.5) -> DataFrame:
    """Every valid event with gForce strictly below the threshold (null is no brake)."""
    return (valid.filter(F.col("gForce") < F.lit(threshold_g))
            .select("busId", "eventId", "eventTime", "lat", F.col("lon").alias("long"), "gForce"))
