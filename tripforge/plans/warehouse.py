"""Jobs over a folder of named parquet tables (``<data_dir>/<table>.parquet``).

Each function takes ``(spark, data_dir)``, reads the tables it needs with their
fixed schemas and returns its result as a DataFrame. Jobs that publish output
(trips tables, quarantine, documents, streaming sinks and checkpoints) write
it below ``spark.checkpoint.dir``, the cluster's shared folder, in a fresh
run folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripforge.operators import anomalies, quality, reports, sketches, sites, summary, tracks, visits
from tripforge.operators.prepare import normalize_events, valid_events, with_event_time
from tripforge.plans import history, jobs
from tripforge.schema import KAFKA_RECORD_SCHEMA, TRIP_COLUMNS, TRIP_GAP_S
from tripforge.session import workspace_dir
from tripforge.sinks.documents import FolderSender, post_trips
from tripforge.sinks.snapshots import read_latest
from tripforge.sources.landing import parse_json_lines
from tripforge.sources.messages import decode_messages
from tripforge.sources.telemetry import read_telemetry, telemetry_profile
from tripforge.streaming import deviations, jobs as stream_jobs
from tripforge.streaming.runner import run_available, run_batches

SPEED_LIMIT_KPH = 80.0
LATE_AFTER_S = 600.0
WATERMARK = "10 minutes"
GAP = "30 minutes"


# ------------------------------------------------------------------ tables


def telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed telemetry table."""
    return read_telemetry(spark, f"{data_dir}/telemetry.parquet")


def bus_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue records of the telemetry topic."""
    return spark.read.schema(KAFKA_RECORD_SCHEMA).parquet(f"{data_dir}/bus_messages.parquet")


def telemetry_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gateway JSON-lines files, one row per physical line."""
    return spark.read.schema("file string, line_no bigint, line string").parquet(f"{data_dir}/telemetry_lines.parquet")


def valid_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable telemetry events (bus, time and position present), typed and timed."""
    return valid_events(telemetry(spark, data_dir))


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared workspace."""
    return f"{workspace_dir(spark)}/{job}/{uuid.uuid4().hex}"


# ------------------------------------------------------------ event tables


def hard_brake_event_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.hard_brake_events(valid_telemetry(spark, data_dir))


def speed_reading_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.speed_readings(valid_telemetry(spark, data_dir))


def stop_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.stop_events(valid_telemetry(spark, data_dir))


def normalized_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_events(telemetry(spark, data_dir))


def parsed_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_event_time(telemetry(spark, data_dir)).select("eventId", "eventTime", "event_ts")


def ordered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.order_events(valid_telemetry(spark, data_dir))


def event_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.pair_events(valid_telemetry(spark, data_dir))


def leg_distance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.leg_distances(valid_telemetry(spark, data_dir))


def leg_speed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.leg_speeds(valid_telemetry(spark, data_dir))


def filled_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.impute_speed(valid_telemetry(spark, data_dir))


def trip_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.split_trips(valid_telemetry(spark, data_dir), TRIP_GAP_S)


def validated_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and rejected rows with reasons, written as one table partitioned
    by status (the rejected partition is the quarantine) and read back."""
    checked = jobs.write_checked(telemetry(spark, data_dir), f"{run_folder(spark, 'validate')}/events")
    return checked.select("eventId", "busId", "eventTime", "event_ts", "reasons", "rejected", "strict_rejected")


# ---------------------------------------------------------- per-bus values


def bus_track_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.bus_tracks(valid_telemetry(spark, data_dir))


def hard_brake_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.hard_brake_count(valid_telemetry(spark, data_dir))


def speeding_list_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.speeding_lists(valid_telemetry(spark, data_dir))


def speeding_over_limit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.speeding_lists(valid_telemetry(spark, data_dir), speed_limit_kph=SPEED_LIMIT_KPH)


def bus_stop_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.bus_stops(valid_telemetry(spark, data_dir))


def fuel_consumed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.fuel_consumed(valid_telemetry(spark, data_dir))


def distance_covered_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.distance_covered(valid_telemetry(spark, data_dir))


def trip_identity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.trip_identity(valid_telemetry(spark, data_dir))


def trip_bounds_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.trip_bounds(valid_telemetry(spark, data_dir))


def last_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.bus_last_position(valid_telemetry(spark, data_dir))


# ------------------------------------------------------------- trip tables


def bus_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship: quarantine, one trip per bus, trips table written and read back."""
    return jobs.trip_summary_job(spark, telemetry(spark, data_dir), run_folder(spark, "trips"))


def gap_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips split at 30-minute silences, with quarantine and a trips table."""
    return jobs.trip_summary_job(spark, telemetry(spark, data_dir), run_folder(spark, "gap-trips"),
                                 gap_s=TRIP_GAP_S).select(*TRIP_COLUMNS)


def speed_limit_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.trip_summary(valid_telemetry(spark, data_dir), speed_limit_kph=SPEED_LIMIT_KPH)


def dongle_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.trip_summary(valid_telemetry(spark, data_dir), keys=("busId", "dongleId"))


def message_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.trip_summary_from_messages_job(spark, bus_messages(spark, data_dir),
                                               run_folder(spark, "message-trips"), gap_s=TRIP_GAP_S)


def trip_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = summary.trip_summary(valid_telemetry(spark, data_dir))
    return jobs.export_trip_documents(spark, trips, f"{run_folder(spark, 'export')}/documents")


def trips_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.cached_endpoint_response(spark, f"{data_dir}/telemetry.parquet",
                                         f"{workspace_dir(spark)}/endpoint-cache")


def delivered_trip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver every trip document (here to a shared folder) and return the delivery log."""
    out = run_folder(spark, "deliveries")
    trips = summary.trip_summary(valid_telemetry(spark, data_dir))
    post_trips(trips, FolderSender(f"{out}/service")).write.mode("overwrite").parquet(f"{out}/log")
    return spark.read.parquet(f"{out}/log")


# ---------------------------------------------------------------- reports


def daily_bus_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_bus_report(valid_telemetry(spark, data_dir))


def driver_safety_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.driver_safety_report(valid_telemetry(spark, data_dir))


def driver_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.driver_trip_scores(valid_telemetry(spark, data_dir), TRIP_GAP_S)


def fleet_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fleet_daily_totals(telemetry(spark, data_dir))


def imputation_coverage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.imputation_coverage(valid_telemetry(spark, data_dir))


def speed_imputation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.speed_imputation_check(valid_telemetry(spark, data_dir))


def hard_brake_hotspot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hard_brake_hotspots(valid_telemetry(spark, data_dir))


def trip_duration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trip_duration_stats(valid_telemetry(spark, data_dir), TRIP_GAP_S)


def trip_identity_change_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trip_identity_changes(valid_telemetry(spark, data_dir), TRIP_GAP_S)


def fuel_rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fuel_rate_model(valid_telemetry(spark, data_dir), TRIP_GAP_S)


def gps_jump_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.gps_jumps(valid_telemetry(spark, data_dir))


def odometer_anomaly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.odometer_anomalies(valid_telemetry(spark, data_dir))


def refuel_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.refuel_events(valid_telemetry(spark, data_dir))


def speed_percentile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_speed_percentiles(valid_telemetry(spark, data_dir))


def active_buses_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_active_buses_daily(valid_telemetry(spark, data_dir))


def stop_site_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return sites.stop_site_clusters(valid_telemetry(spark, data_dir))


def route_stop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return sites.route_stop_learning(valid_telemetry(spark, data_dir), TRIP_GAP_S)


# ---------------------------------------------------- stops and timetable


def stop_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places where buses are meant to stop."""
    return spark.read.schema("stop_id bigint, stop_name string, lat double, long double").parquet(f"{data_dir}/stop_sites.parquet")


def valid_route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable events of the buses that drive by the timetable."""
    return valid_events(read_telemetry(spark, f"{data_dir}/route_telemetry.parquet"))


def stop_dwell_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.stop_dwell_times(valid_route_events(spark, data_dir), stop_sites(spark, data_dir))


def timetable_adherence_table(spark: SparkSession, data_dir: str) -> DataFrame:
    timetable = spark.read.parquet(f"{data_dir}/timetable.parquet")
    return visits.timetable_adherence(valid_route_events(spark, data_dir), timetable, stop_sites(spark, data_dir))


# ---------------------------------------------------------- input quality


def telemetry_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry_profile(telemetry(spark, data_dir))


def duplicate_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_events(telemetry(spark, data_dir))


def decoded_message_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_messages(bus_messages(spark, data_dir))


def landing_line_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_json_lines(telemetry_lines(spark, data_dir))


def late_message_table(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = decode_messages(bus_messages(spark, data_dir), keep=("partition", "offset", "timestamp"))
    return quality.late_messages(decoded, LATE_AFTER_S)


def partition_lag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    records = bus_messages(spark, data_dir)
    decoded = decode_messages(records, keep=("partition", "offset", "timestamp"))
    return quality.message_partition_lag(records, decoded)


def unknown_key_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_message_keys(bus_messages(spark, data_dir))


def reject_reason_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reject_reasons_summary(
        telemetry(spark, data_dir), decode_messages(bus_messages(spark, data_dir)),
        parse_json_lines(telemetry_lines(spark, data_dir)))


def central_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the typed table, the queue and the gateway files into one table with each event once."""
    loads = {"telemetry": history.table_rows(telemetry(spark, data_dir)), "messages": history.message_rows(bus_messages(spark, data_dir)),
             "lines": history.line_rows(telemetry_lines(spark, data_dir))}
    return history.merge_loads(spark, loads, "all", run_folder(spark, "history"))


# -------------------------------------------------------------- streaming


def message_stream(spark: SparkSession, data_dir: str, table: str = "bus_messages") -> DataFrame:
    """The queue table read as a stream of records (a parquet landing of the topic).

    The path is given as a pattern so the table may be one file or a folder
    that keeps receiving files.
    """
    return (spark.readStream.schema(KAFKA_RECORD_SCHEMA).format("parquet")
            .load(f"{data_dir}/{table}.parquet*"))


def _stream_to_table(spark: SparkSession, df: DataFrame, job: str, output_mode: str = "append") -> DataFrame:
    out = run_folder(spark, job)
    run_available(df, f"{out}/sink", f"{out}/checkpoint", output_mode=output_mode)
    return spark.read.parquet(f"{out}/sink")


def streamed_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed trips from the topic read as a stream; undecodable records are quarantined."""
    return stream_jobs.message_trip_job(spark, message_stream(spark, data_dir), run_folder(spark, "stream-trips"),
                                        GAP, WATERMARK)


def streamed_hard_brake_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    events = stream_jobs.message_events(message_stream(spark, data_dir), keep=("partition", "offset", "timestamp"))
    return _stream_to_table(spark, stream_jobs.hard_brake_alerts(events), "stream-alerts")


def streamed_bus_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    events = stream_jobs.message_events(message_stream(spark, data_dir))
    return _stream_to_table(spark, stream_jobs.bus_activity(events, "15 minutes", WATERMARK), "stream-activity")


def streamed_last_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream-positions")
    events = stream_jobs.message_events(message_stream(spark, data_dir))
    run_batches(stream_jobs.latest_positions(events),
                stream_jobs.upsert_positions(spark, f"{out}/positions"), f"{out}/checkpoint", output_mode="update")
    return stream_jobs.position_table(read_latest(spark, f"{out}/positions"))


def streamed_route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the usual routes from stored telemetry, then watch the queue of the same buses for other steps."""
    out = run_folder(spark, "route-alerts")
    sites = stop_sites(spark, data_dir)
    shares = deviations.learn_routes(valid_route_events(spark, data_dir), sites, f"{out}/usual")
    events = stream_jobs.landed_messages(spark, message_stream(spark, data_dir, "route_messages"), out)
    return deviations.route_deviation_job(spark, events, sites, shares, out)
