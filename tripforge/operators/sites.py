"""Where buses really stop: stop-site clusters and each bus's usual stop sequence.

Sites are found on a fine grid. Every stop falls in a cell; each cell then
joins the busiest cell among itself and its eight neighbours, and so on up to a
cell that is the busiest around it (hill climbing of a grid density clustering), so
a stop that straddles a cell border still lands in one site. All of it is aggregation and an equi-join on cell
keys; no pairwise comparison of stops is made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tripforge.functions import utc_day
from tripforge.operators.tracks import imputed_track
from tripforge.schema import SLICE_S, TRIP_GAP_S
from tripforge.session import materialize

# Grid cell size in degrees; 0.0005 degrees of latitude is about 55 metres.
SITE_CELL_DEG = 0.0005
# A position of exactly 0, 0 means that the device had no GPS fix.
HAS_FIX = "lat <> 0 or lon <> 0"


def _cells(stops: DataFrame, cell_deg: float) -> DataFrame:
    return stops.withColumn("_cy", F.floor(F.col("lat") / F.lit(cell_deg)).cast("long")) \
                .withColumn("_cx", F.floor(F.col("lon") / F.lit(cell_deg)).cast("long"))


def site_map(stops: DataFrame, cell_deg: float = SITE_CELL_DEG) -> DataFrame:
    """Map each occupied cell (``_cy``, ``_cx``) to its site cell (``site_y``, ``site_x``)."""
    counts = _cells(stops, cell_deg).groupBy("_cy", "_cx").agg(F.count(F.lit(1)).alias("_n"))
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                        for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    probes = counts.select("_cy", "_cx", F.explode(offsets).alias("_o")).select(
        "_cy", "_cx", (F.col("_cy") + F.col("_o.dy")).alias("ny"), (F.col("_cx") + F.col("_o.dx")).alias("nx"))
    neighbours = counts.select(F.col("_cy").alias("ny"), F.col("_cx").alias("nx"), F.col("_n").alias("nn"))
    best = (probes.join(neighbours, ["ny", "nx"], "inner")
            .groupBy("_cy", "_cx")
            .agg(F.max_by(F.struct("ny", "nx"), F.struct("nn", F.col("ny"), F.col("nx"))).alias("_best")))
    sites = best.select("_cy", "_cx", F.col("_best.ny").alias("site_y"), F.col("_best.nx").alias("site_x"))
    while True:     # each pass doubles the steps climbed; every step leads to a busier cell, so it ends
        sites = materialize(sites)
        tops = sites.select(F.col("_cy").alias("site_y"), F.col("_cx").alias("site_x"),
                            F.col("site_y").alias("top_y"), F.col("site_x").alias("top_x"))
        climbed = sites.join(tops, ["site_y", "site_x"])
        if climbed.filter("top_y <> site_y or top_x <> site_x").isEmpty():
            return sites
        sites = climbed.select("_cy", "_cx", F.col("top_y").alias("site_y"), F.col("top_x").alias("site_x"))


def stop_positions(valid: DataFrame, slice_s: int = SLICE_S) -> DataFrame:
    """Every event with a GPS fix whose speed after filling is exactly zero, with its bus and time."""
    return (imputed_track(valid, slice_s=slice_s).filter(F.col("speed") == 0).filter(HAS_FIX)
            .select("busId", "dongleId", "seq", "eventTime", "event_ts", "lat", "lon"))


def assign_sites(stops: DataFrame, cell_deg: float = SITE_CELL_DEG) -> DataFrame:
    """Stops with the site they belong to (``site_id`` text and site cell)."""
    mapping = site_map(stops, cell_deg)
    cells = _cells(stops, cell_deg).join(mapping, ["_cy", "_cx"], "inner")
    return cells.withColumn("site_id", F.concat_ws(":", F.col("site_y"), F.col("site_x"))).drop("_cy", "_cx")


def stop_site_clusters(valid: DataFrame, cell_deg: float = SITE_CELL_DEG, slice_s: int = SLICE_S) -> DataFrame:
    """One row per stop site: centroid, stops, buses, days seen and time span."""
    sited = assign_sites(stop_positions(valid, slice_s=slice_s), cell_deg)
    return sited.groupBy("site_id").agg(
        F.avg("lat").alias("site_lat"), F.avg("lon").alias("site_long"),
        F.count(F.lit(1)).alias("n_stops"),
        F.count_distinct("busId").alias("n_buses"),
        F.count_distinct(utc_day(F.col("event_ts"))).alias("n_days"),
        F.min("event_ts").alias("first_seen"), F.max("event_ts").alias("last_seen"),
    )


def route_stop_learning(valid: DataFrame, gap_s: int = TRIP_GAP_S, cell_deg: float = SITE_CELL_DEG,
                        slice_s: int = SLICE_S) -> DataFrame:
    """Each trip's stop-site sequence against its bus's usual one.

    Trips split at silences over ``gap_s``. A trip's route is its stop sites in
    time order with consecutive repeats collapsed. The usual route of a bus is
    its most frequent route per part of the day (before or after 12:00 UTC, as
    school runs differ morning and afternoon). Each trip lists the usual sites
    it skipped and the sites it added.
    """
    track = imputed_track(valid, gap_s=gap_s, slice_s=slice_s)
    stops = track.filter(F.col("speed") == 0).filter(HAS_FIX).select("busId", "trip_no", "seq", "lat", "lon")
    sited = assign_sites(stops, cell_deg)
    per_stop = Window.partitionBy("busId", "trip_no").orderBy("seq")
    # Keep a stop only when it enters a new site; repeats at one site collapse.
    entering = (sited.withColumn("_prev", F.lag("site_id").over(per_stop))
                .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("site_id"))))
    routes = entering.groupBy("busId", "trip_no").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("seq", "site_id"))), lambda x: x["site_id"])
        .alias("route"))
    trips = track.groupBy("busId", "trip_no").agg(
        F.min_by("eventTime", "seq").alias("tripStartTime"),
        F.pmod(F.floor(F.min("event_ts").cast("long") / 3600), F.lit(24)).alias("_hour"),     # UTC in any session
        F.count_if(F.col("speed") == 0).alias("n_stop_events"))
    trips = (trips.join(routes, ["busId", "trip_no"], "left")
             .withColumn("route", F.coalesce("route", F.array().cast("array<string>")))
             .withColumn("period", F.when(F.col("_hour") < 12, F.lit("am")).otherwise(F.lit("pm"))))
    usual = (trips.groupBy("busId", "period", "route").agg(F.count(F.lit(1)).alias("_times"))
             .groupBy("busId", "period")
             .agg(F.max_by("route", F.struct("_times", F.size("route"), F.col("route").cast("string")))
                  .alias("usual_route"),
                  F.max("_times").alias("usual_count"), F.sum("_times").alias("trips_in_period")))
    out = trips.join(usual, ["busId", "period"], "inner")
    return out.select(
        "busId", "trip_no", "tripStartTime", "period", "route", "usual_route", "usual_count",
        "trips_in_period",
        F.array_except("usual_route", "route").alias("skipped_sites"),
        F.array_except("route", "usual_route").alias("extra_sites"),
        (F.col("route") == F.col("usual_route")).alias("on_usual_route"))
