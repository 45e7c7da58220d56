"""Stops at known sites: how long buses stand there, whether they keep the timetable, which way they go.

An event stands at a site if its speed, reported or filled, is exactly zero and the nearest site
is within 50 metres. A visit is an unbroken series of such events of one trip at one site. All
questions of this module start from the table of visits.
"""

from __future__ import annotations

from math import degrees

from pyspark.sql import Column, DataFrame, Window, functions as F

from tripforge.functions import elapsed_seconds, haversine_m, is_finite, utc_day
from tripforge.operators.tracks import imputed_track, sequence_track
from tripforge.schema import EARTH_RADIUS_M, EVENT_FIELDS, SLICE_S, TRIP_GAP_S

REACH_M = 50.0              # a bus stands at a site that is at most so far away
CALL_WINDOW_S = 1800        # a visit this long before or after the planned time can still be the planned call
USUAL_SHARE = 0.1           # a step is usual if at least this share of a bus's trips contains it


def placed_events(valid: DataFrame) -> DataFrame:
    """Valid events with a GPS fix, each of those that are equal in all fields once."""
    return valid.filter((F.col("lat") != 0) | (F.col("lon") != 0)).dropDuplicates(list(EVENT_FIELDS))


def _cell_row(lat: Column, reach_m: float) -> Column:
    """Latitude bands as high as the reach, so that a point's neighbours lie in its own band and the two beside it."""
    return F.floor(lat / F.lit(degrees(reach_m / EARTH_RADIUS_M) * 1.001)).cast("long")


def _cell_column(row: Column, lon: Column, reach_m: float, step: int | Column = 0) -> Column:
    """Cells of equal width around the globe, as wide as the reach even at the band's end nearer to the pole."""
    height = degrees(reach_m / EARTH_RADIUS_M) * 1.001
    edge = (F.greatest(F.abs(row), F.abs(row + 1)) + 1) * F.lit(height)
    cells = F.greatest(F.lit(1), F.floor(F.cos(F.radians(edge)) * F.lit(360.0 / height)))
    return F.pmod(F.floor(lon * cells / 360) + step, cells)


def nearest_site(positions: DataFrame, sites: DataFrame, reach_m: float = REACH_M) -> DataFrame:
    """The ``stop_id`` of every different position (``lat``, ``lon``) that has a site within ``reach_m``.

    Of several sites the nearest counts, of equally near ones the lowest ``stop_id``; sites
    without finite ``lat`` and ``long`` are ignored. Both tables are cut into grid cells as wide
    as the reach. A site is filed under its own cell and those around it, so an equi-join on the
    cell finds every pair.
    """
    known = (sites.filter(is_finite(F.col("lat")) & is_finite(F.col("long")) & F.col("stop_id").isNotNull())
             .select("stop_id", F.col("lat").alias("_lat"), F.col("long").alias("_lon")))
    around = F.sequence(F.lit(-1), F.lit(1))
    filed = (known.withColumn("_row", F.explode(F.transform(around, lambda d: _cell_row(F.col("_lat"), reach_m) + d)))
             .withColumn("_column", F.explode(F.array_distinct(F.transform(around, lambda d: _cell_column(F.col("_row"), F.col("_lon"), reach_m, d))))))
    celled = (positions.select("lat", "lon").distinct().withColumn("_row", _cell_row(F.col("lat"), reach_m))
              .withColumn("_column", _cell_column(F.col("_row"), F.col("lon"), reach_m)))
    metres = haversine_m(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))
    near = celled.join(filed, ["_row", "_column"]).withColumn("_metres", metres).filter(F.col("_metres") <= reach_m)
    return (near.groupBy("lat", "lon").agg(F.min(F.struct("_metres", "stop_id")).alias("_best"))
            .select("lat", "lon", F.col("_best.stop_id").alias("stop_id")))


def site_visits(events: DataFrame, sites: DataFrame, gap_s: int = TRIP_GAP_S, slice_s: int = SLICE_S) -> DataFrame:
    """Every visit of a bus to a site, from ``placed_events``.

    Columns: ``busId``, ``trip_no``, ``trip_start`` (time text of the trip's first event),
    ``stop_id``, ``first_seq`` and ``last_seq`` (places of its events in the bus's track), ``event_ts``
    and ``eventTime`` of its first event, and ``left_ts``, the instant of its last one.

    A visit is first put together within each time slice. Only pieces at a slice's
    border can go on in the next slice, and just those are ordered per bus. All others
    stay where they are, so a bus id that many dongles share is no burden.
    """
    track = imputed_track(events, gap_s=gap_s, slice_s=slice_s, next_fields=("event_ts", "eventId", "eventTime", "lat", "lon"))
    standing = track.filter(F.col("speed") == 0).join(
        nearest_site(events.filter("speed is null or speed = 0"), sites), ["lat", "lon"])
    # Neighbours at one site keep their distance from their rank among the slice's events there.
    rank = F.row_number().over(Window.partitionBy("_key", "_slice", "stop_id").orderBy("_pos"))
    event = F.struct("seq", "_pos", "event_ts", "eventTime")
    pieces = standing.withColumn("_run", F.col("_pos") - rank).groupBy("_key", "_slice", "stop_id", "_run", "_size", "busId", "trip_no").agg(
        F.min(event).alias("_first"), F.max(event).alias("_last"), F.any_value("trip_start.eventTime").alias("trip_start"))
    inside = (F.col("_first._pos") > 1) & (F.col("_last._pos") < F.col("_size"))
    pieces = pieces.withColumn("_alone", F.when(inside, F.col("_first.seq")))
    along = Window.partitionBy("_key", "_alone").orderBy("_first.seq")
    before = F.lag(F.struct("_last.seq", "stop_id", "trip_no")).over(along)
    goes_on = before == F.struct((F.col("_first.seq") - 1).alias("seq"), "stop_id", "trip_no")
    begun = pieces.withColumn("_begin", F.when(F.coalesce(goes_on, F.lit(False)), None).otherwise(F.col("_first.seq")))
    begun = begun.withColumn("first_seq", F.last("_begin", ignorenulls=True).over(along))
    whole = begun.groupBy("_key", "_alone", "first_seq", "busId", "trip_no", "trip_start", "stop_id").agg(
        F.min("_first").alias("_first"), F.max("_last.seq").alias("last_seq"), F.max("_last.event_ts").alias("left_ts"))
    return whole.select("busId", "trip_no", "trip_start", "stop_id", "first_seq", "last_seq", "_first.event_ts", "_first.eventTime", "left_ts")


def stop_dwell_times(valid: DataFrame, sites: DataFrame, gap_s: int = TRIP_GAP_S, slice_s: int = SLICE_S) -> DataFrame:
    """How long each bus stands at each site: ``visits``, ``total_s``, ``mean_s`` and ``max_s`` in seconds.

    A visit of one event lasts 0 seconds. Repeated rows change nothing.
    """
    visits = site_visits(placed_events(valid), sites, gap_s, slice_s)
    return (visits.withColumn("_s", elapsed_seconds(F.col("event_ts"), F.col("left_ts"))).groupBy("stop_id", "busId")
            .agg(F.count("*").alias("visits"), F.sum("_s").alias("total_s"), F.avg("_s").alias("mean_s"), F.max("_s").alias("max_s")))


def planned_calls(timetable: DataFrame, events: DataFrame) -> DataFrame:
    """The timetable's rows on each UTC day that they are valid and their bus sent an event: with ``service_date`` and ``planned_ts``.

    Rows planned outside the day's 86,400 seconds are ignored. Without ``valid_to`` a row has no end.
    """
    days = events.select("busId", utc_day(F.col("event_ts")).alias("service_date")).distinct()
    in_day = timetable.filter(F.col("planned_s").between(0, 86_399))
    return (in_day.join(days, "busId")
            .filter((F.col("service_date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("service_date") <= F.col("valid_to"))))
            .withColumn("planned_ts", F.timestamp_seconds(F.unix_date("service_date").cast("long") * 86_400 + F.col("planned_s"))))


def timetable_adherence(valid: DataFrame, timetable: DataFrame, sites: DataFrame, window_s: int = CALL_WINDOW_S,
                        gap_s: int = TRIP_GAP_S, slice_s: int = SLICE_S) -> DataFrame:
    """When the bus arrived at every planned stop of every run and day, and how late it was.

    One row per planned call: ``run_id``, ``service_date``, ``stop_seq``, ``busId``, ``stop_id``, ``planned_ts``,
    ``arrival_ts``, ``delay_s`` (negative if early) and ``missed``. The arrival is the bus's visit to the
    site that begins closest to the planned time, at most ``window_s`` away; of two equally close ones the
    earlier. Calls and visits are matched by bus, site and time window, never by bus alone.
    """
    events = placed_events(valid)
    calls = planned_calls(timetable, events).select("run_id", "service_date", "stop_seq", "busId", "stop_id", "planned_ts")
    arrivals = (site_visits(events, sites, gap_s, slice_s).select("busId", "stop_id", F.unix_millis("event_ts").alias("_ms"))
                .withColumn("_window", F.explode(F.transform(F.sequence(F.lit(-1), F.lit(1)), lambda d: F.floor(F.col("_ms") / (window_s * 1000)) + d))))
    late_ms = F.col("_ms") - F.unix_millis("planned_ts")
    matched = (calls.withColumn("_window", F.floor(F.unix_millis("planned_ts") / (window_s * 1000)))
               .join(arrivals, ["busId", "stop_id", "_window"], "left")
               .withColumn("_visit", F.when(F.abs(late_ms) <= window_s * 1000, F.struct(F.abs(late_ms).alias("off"), "_ms"))))
    best = matched.groupBy(*calls.columns).agg(F.min("_visit").alias("_visit"))
    arrival = F.timestamp_millis("_visit._ms")
    return best.select(*calls.columns, arrival.alias("arrival_ts"), elapsed_seconds(F.col("planned_ts"), arrival).alias("delay_s"),
                       F.col("_visit").isNull().alias("missed"))


def site_steps(visits: DataFrame, slice_s: int = SLICE_S) -> DataFrame:
    """Successive visits of one trip at different sites: ``busId``, ``trip_no``, ``tripStartTime``, ``from_stop_id``,
    ``to_stop_id`` and ``eventTime``, the time text of the arrival."""
    ordered = sequence_track(visits, ("busId", "trip_no"), ("stop_id", "eventTime"), slice_s=slice_s, order=("event_ts", "first_seq"))
    return ordered.filter(F.col("next.stop_id") != F.col("stop_id")).select(
        "busId", "trip_no", F.col("trip_start").alias("tripStartTime"), F.col("stop_id").alias("from_stop_id"),
        F.col("next.stop_id").alias("to_stop_id"), F.col("next.eventTime").alias("eventTime"))


def step_shares(steps: DataFrame) -> DataFrame:
    """For each bus and step, the ``share`` of the bus's trips with any step that contain it."""
    trips = steps.groupBy("busId").agg(F.count_distinct("trip_no").alias("_trips"))
    held = steps.groupBy("busId", "from_stop_id", "to_stop_id").agg(F.count_distinct("trip_no").alias("_held"))
    return held.join(trips, "busId").select("busId", "from_stop_id", "to_stop_id", (F.col("_held") / F.col("_trips")).alias("share"))


def unusual_steps(steps: DataFrame, shares: DataFrame, usual_share: float = USUAL_SHARE) -> DataFrame:
    """The ``steps`` that are not usual for their bus. Buses that ``shares`` doesn't know have no usual way to leave."""
    usual = shares.filter(F.col("share") >= usual_share).select("busId", "from_stop_id", "to_stop_id")
    return (steps.join(shares.select("busId").distinct(), "busId", "left_semi")
            .join(usual, ["busId", "from_stop_id", "to_stop_id"], "left_anti")
            .select("busId", "tripStartTime", "from_stop_id", "to_stop_id", "eventTime"))
