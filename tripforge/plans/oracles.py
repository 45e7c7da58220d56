"""DuckDB statements of what the jobs return, for the jobs whose output is exact.

``sql/valid_track.sql`` states the shared rules (validity, time parsing,
track order, trips, legs and speed filling) as common table expressions;
each other file in ``sql/`` states one result over them and is named for it.
The tables are views named after the parquet tables.
"""

from __future__ import annotations

from importlib import resources

# Query name -> (result file, legs split at trip boundaries).
ORACLE_FILES: dict[str, tuple[str, bool]] = {
    "trip_summary": ("trips_per_group.sql", False),
    "trip_summary_with_gap": ("trips_per_group.sql", True),
    "impute_speed": ("filled_speeds.sql", False),
    "order_events": ("ordered_events.sql", False),
    "speed_readings": ("speed_reading_table.sql", False),
    "stop_events": ("stop_event_table.sql", False),
    "leg_speeds": ("leg_speed_table.sql", False),
    "split_trips": ("trip_numbers.sql", False),
    "hard_brake_count": ("hard_brake_counts.sql", False),
    "hard_brake_events": ("hard_brake_event_list.sql", False),
    "parse_event_time": ("parsed_event_times.sql", False),
    "validate_telemetry": ("validated_telemetry.sql", False),
    "daily_bus_report": ("daily_bus_table.sql", False),
    "imputation_coverage": ("imputation_coverage_table.sql", False),
    "fuel_consumed": ("fuel_consumed_table.sql", False),
    "distance_covered": ("distance_covered_table.sql", False),
    "trip_identity": ("trip_identity_table.sql", False),
    "trip_bounds": ("trip_bounds_table.sql", False),
    "bus_last_position": ("last_positions.sql", False),
    "speeding_list": ("speeding_list_table.sql", False),
    "bus_stops": ("bus_stop_lists.sql", False),
    "pair_events": ("event_pairs.sql", False),
    "leg_distances": ("leg_distance_table.sql", False),
    "gps_jumps": ("gps_jump_table.sql", False),
    "trip_duration_stats": ("trip_duration_table.sql", False),
    "trip_identity_changes": ("trip_identity_change_table.sql", False),
    "driver_safety_report": ("driver_safety_table.sql", False),
    "speed_imputation_check": ("speed_imputation_quality.sql", False),
    "hard_brake_hotspots": ("hard_brake_hotspot_table.sql", False),
    "duplicate_events": ("duplicate_event_table.sql", False),
    "odometer_anomalies": ("odometer_anomaly_table.sql", False),
    "refuel_events": ("refuel_event_table.sql", False),
}


def _read(name: str) -> str:
    return resources.files("tripforge.plans").joinpath("sql", name).read_text(encoding="utf-8")


def oracle_statement(result_file: str, by_trip: bool) -> str:
    """The full DuckDB statement: shared rules, then the result."""
    key = ", trip_no" if by_trip else ""
    body = _read("valid_track.sql") + "\n" + _read(result_file)
    return "WITH " + body.replace("{trip_key}", key)


def oracle_queries() -> dict[str, str]:
    return {name: oracle_statement(f, by_trip) for name, (f, by_trip) in ORACLE_FILES.items()}
