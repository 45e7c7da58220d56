"""Fleet reports built on the filled track: per bus-day, per driver, per day, per trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tripforge.functions import is_blank, utc_day
from tripforge.operators.prepare import is_valid_event, normalize_events, with_event_time
from tripforge.operators.summary import trip_summary
from tripforge.operators.tracks import imputed_track, number_trips
from tripforge.schema import HARD_BRAKE_G, SLICE_S

SPEED_LIMIT_KPH = 80.0


def daily_bus_report(valid: DataFrame, speed_limit_kph: float = SPEED_LIMIT_KPH,
                     slice_s: int = SLICE_S) -> DataFrame:
    """Per bus and UTC day: events, hard brakes, readings over the limit, stops,
    fuel used and odometer distance. Speeds are filled over the whole track,
    across days; the day's distance uses its first and last non-null mileage.
    """
    track = imputed_track(valid, slice_s=slice_s).withColumn("day", utc_day(F.col("event_ts")))
    with_mileage = F.when(F.col("mileage").isNotNull(), F.col("seq"))
    return track.groupBy("busId", "day").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("gForce") < F.lit(HARD_BRAKE_G)).alias("hard_brakes"),
        F.count_if(F.col("speed") > F.lit(speed_limit_kph)).alias("over_limit"),
        F.count_if(F.col("speed") == 0).alias("stops"),
        (F.max("fuel") - F.min("fuel")).alias("fuel_consumed"),
        (F.max_by("mileage", with_mileage) - F.min_by("mileage", with_mileage)).alias("distance_km"),
    )


def driver_safety_report(valid: DataFrame, speed_limit_kph: float = SPEED_LIMIT_KPH,
                         slice_s: int = SLICE_S) -> DataFrame:
    """Per driver: events, buses driven, hard brakes and readings over the limit.

    Speeds are filled along each bus's track; each event is credited to its own
    driverId, and events without one form a single null-driver row.
    """
    track = imputed_track(valid, slice_s=slice_s)
    over = F.count_if(F.col("speed") > F.lit(speed_limit_kph))
    with_speed = F.count_if(F.col("speed").isNotNull())
    return track.groupBy("driverId").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("busId").alias("n_buses"),
        F.count_if(F.col("gForce") < F.lit(HARD_BRAKE_G)).alias("hard_brakes"),
        over.alias("over_limit"),
        F.try_divide(over.cast("double"), F.when(with_speed > 0, with_speed).cast("double"))
        .alias("over_limit_share"),
    )


def driver_trip_scores(valid: DataFrame, gap_s: int, speed_limit_kph: float = SPEED_LIMIT_KPH,
                       slice_s: int = SLICE_S) -> DataFrame:
    """Per trip and driver: hard brakes and the share driven over the limit, by distance.

    An event and the leg that starts at it count for the event's driver; events without
    a driver count for nobody. A leg with an end at 0, 0 (no GPS fix) has no length. Both
    ratios are null for a driver without distance. ``tripStartTime`` is that of the whole trip.
    """
    fix = ((F.col("lat") != 0) | (F.col("lon") != 0)) & ((F.col("next.lat") != 0) | (F.col("next.lon") != 0))
    km = F.when(fix, F.coalesce("leg_m", F.lit(0.0)) / 1000).otherwise(0.0)
    drivers = imputed_track(valid, gap_s=gap_s, slice_s=slice_s).groupBy("busId", "trip_no", "driverId").agg(
        F.min(F.struct("seq", "eventTime")).alias("_first"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("gForce") < F.lit(HARD_BRAKE_G)).alias("hard_brakes"),
        F.sum(km).alias("distance_km"),
        F.sum(F.when(F.col("speed") > F.lit(speed_limit_kph), km).otherwise(0.0)).alias("_over_km"))
    trip_start = F.min("_first").over(Window.partitionBy("busId", "trip_no"))
    driven = F.when(F.col("distance_km") > 0, F.col("distance_km"))
    return (drivers.withColumn("tripStartTime", trip_start["eventTime"]).filter(~is_blank(F.col("driverId")))
            .select("busId", "tripStartTime", "driverId", "n_events", "hard_brakes", "distance_km",
                    (F.col("hard_brakes") / driven * 100).alias("brakes_per_100_km"),
                    (F.col("_over_km") / driven).alias("over_limit_share")))


def fleet_daily_totals(raw: DataFrame) -> DataFrame:
    """Fleet-wide totals per UTC day of valid events, with that day's invalid rows.

    Rows whose time parses but which are unusable otherwise count as invalid
    on their day; days without a valid event are left out.
    """
    events = with_event_time(normalize_events(raw)).filter(F.col("event_ts").isNotNull())
    events = events.withColumn("_valid", is_valid_event()).withColumn("day", utc_day(F.col("event_ts")))
    valid = F.col("_valid")
    return (events.groupBy("day").agg(
        F.count_distinct(F.when(valid, F.col("busId"))).alias("active_buses"),
        F.count_distinct(F.when(valid, F.col("driverId"))).alias("active_drivers"),
        F.count_if(valid).alias("n_events"),
        F.count_if(valid & (F.col("gForce") < F.lit(HARD_BRAKE_G))).alias("hard_brakes"),
        F.count_if(~valid).alias("invalid_rows"),
    ).filter(F.col("n_events") > 0))


def imputation_coverage(valid: DataFrame, slice_s: int = SLICE_S) -> DataFrame:
    """Per bus: speeds reported, filled from positions, and still missing."""
    track = imputed_track(valid, slice_s=slice_s)
    return track.groupBy("busId").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("reported_speed").isNotNull()).alias("reported"),
        F.count_if(F.col("imputed")).alias("imputed"),
        F.count_if(F.col("speed").isNull()).alias("still_missing"),
    )


def speed_imputation_check(valid: DataFrame, slice_s: int = SLICE_S) -> DataFrame:
    """How far position-derived leg speeds are from reported speeds, per bus.

    Uses every event with a reported speed whose next event is at a later
    millisecond; a large mean error says the filling rule misleads for that bus.
    """
    track = imputed_track(valid, slice_s=slice_s).filter(
        F.col("reported_speed").isNotNull() & (F.col("leg_s") > 0))
    err = F.col("leg_kph") - F.col("reported_speed")
    return track.groupBy("busId").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs(err)).alias("mean_abs_error_kph"),
        F.avg(err).alias("mean_error_kph"),
    )


def hard_brake_hotspots(valid: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Hard brakes per grid cell of ``cell_deg`` degrees, with the buses involved."""
    scale = 1.0 / cell_deg
    brakes = valid.filter(F.col("gForce") < F.lit(HARD_BRAKE_G)).select(
        (F.floor(F.col("lat") * scale) / scale).alias("cell_lat"),
        (F.floor(F.col("lon") * scale) / scale).alias("cell_long"),
        "busId")
    return brakes.groupBy("cell_lat", "cell_long").agg(
        F.count(F.lit(1)).alias("n_brakes"), F.count_distinct("busId").alias("n_buses"))


def _trip_events(valid: DataFrame, gap_s: int, slice_s: int) -> DataFrame:
    return number_trips(valid, gap_s, slice_s=slice_s)


def trip_duration_stats(valid: DataFrame, gap_s: int, slice_s: int = SLICE_S) -> DataFrame:
    """Per bus: number of trips and their total and longest duration in seconds."""
    trips = _trip_events(valid, gap_s, slice_s).groupBy("busId", "trip_no").agg(
        ((F.unix_micros(F.max("event_ts")) - F.unix_micros(F.min("event_ts"))) / F.lit(1e6)).alias("_dur"))
    return trips.groupBy("busId").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("_dur").alias("total_s"), F.max("_dur").alias("max_s"))


def trip_identity_changes(valid: DataFrame, gap_s: int, slice_s: int = SLICE_S) -> DataFrame:
    """Trips whose dongle or driver changes mid-trip, hidden by first-event identity."""
    trips = _trip_events(valid, gap_s, slice_s).groupBy("busId", "trip_no").agg(
        F.min_by("eventTime", "seq").alias("tripStartTime"),
        F.count_distinct("dongleId").alias("n_dongles"),
        F.count_distinct("driverId").alias("n_drivers"),
    )
    return (trips.filter((F.col("n_dongles") > 1) | (F.col("n_drivers") > 1))
            .select("busId", "tripStartTime", "n_dongles", "n_drivers"))


def fuel_rate_model(valid: DataFrame, gap_s: int, min_trips: int = 3, slice_s: int = SLICE_S) -> DataFrame:
    """Per bus, fuel percent used per km from its trips: least squares through the origin.

    Uses trips with both fuel and a positive distance; ``r2`` is the share of
    the fuel signal the slope explains (null when all fuel values are zero).
    """
    trips = (trip_summary(valid, gap_s=gap_s, slice_s=slice_s)
             .filter(F.col("fuelConsumed").isNotNull() & (F.col("distanceCovered") > 0))
             .select("busId", F.col("fuelConsumed").alias("f"), F.col("distanceCovered").alias("d")))
    sums = trips.groupBy("busId").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum(F.col("f") * F.col("d")).alias("_fd"),
        F.sum(F.col("d") * F.col("d")).alias("_dd"),
        F.sum(F.col("f") * F.col("f")).alias("_ff"),
    ).filter(F.col("n_trips") >= min_trips)
    slope = F.col("_fd") / F.col("_dd")
    # Residual sum of squares of f - k*d expands to ff - 2k*fd + k^2*dd.
    rss = F.col("_ff") - 2 * slope * F.col("_fd") + slope * slope * F.col("_dd")
    return sums.select("busId", "n_trips", slope.alias("pct_per_km"),
                       F.when(F.col("_ff") != 0, 1 - rss / F.col("_ff")).alias("r2"))
