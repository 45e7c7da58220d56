"""Alert while a bus is under way when it leaves its usual route.

The usual routes are learned in batch from stored telemetry. The stream then keeps the events of
open trips, and each batch asks which steps between sites they hold now that they did not before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripforge.operators.tracks import number_trips
from tripforge.operators.visits import placed_events, site_steps, site_visits, step_shares, unusual_steps
from tripforge.schema import TRIP_GAP_S
from tripforge.streaming.runner import run_batches

ALERT = "busId string, tripStartTime string, from_stop_id bigint, to_stop_id bigint, eventTime string"


def learn_routes(valid: DataFrame, sites: DataFrame, path: str) -> DataFrame:
    """Store, for each bus, in which share of its trips it took each step between two sites; returns the stored table."""
    step_shares(site_steps(site_visits(placed_events(valid), sites))).write.mode("overwrite").parquet(path)
    return valid.sparkSession.read.parquet(path)


def open_trip_events(events: DataFrame, silence_s: int, gap_s: int = TRIP_GAP_S) -> DataFrame:
    """The events of trips whose last event lies at most ``silence_s`` before the newest event of all."""
    newest = events.agg(F.max("event_ts")).first()[0]
    trips = number_trips(events, gap_s)
    going_on = (trips.groupBy("busId", "trip_no").agg(F.max("event_ts").alias("_last"))
                .filter(F.unix_micros("_last") >= F.unix_micros(F.lit(newest)) - silence_s * 1_000_000).select("busId", "trip_no"))
    return trips.join(going_on, ["busId", "trip_no"]).select(*events.columns)


def route_deviation_job(spark: SparkSession, events: DataFrame, sites: DataFrame, shares: DataFrame, out_dir: str,
                        late_s: int = 600, gap_s: int = TRIP_GAP_S) -> DataFrame:
    """Append an alert to ``<out_dir>/alerts`` for every step of a streamed trip that is not usual for its bus.

    ``events`` are valid events as a stream and ``shares`` the table that ``learn_routes`` stored. A trip
    takes part until the bus was silent for ``gap_s`` and ``late_s`` more; events later than that begin a trip of their own.
    ``<out_dir>/open`` keeps the events of such trips from one batch to the next. Both outputs are
    written by batch number, so a batch that is repeated after a stop replaces its own alerts.
    """
    def alerts(known: DataFrame) -> DataFrame:
        return unusual_steps(site_steps(site_visits(known, sites, gap_s)), shares)

    def handle(batch: DataFrame, batch_id: int) -> None:
        layout = batch.schema
        if batch_id:
            before = spark.read.schema(layout).parquet(f"{out_dir}/open/batch_id={batch_id - 1}")
            before = open_trip_events(before, gap_s + late_s, gap_s)
            batch = before.unionByName(batch)
        placed_events(batch).write.mode("overwrite").parquet(f"{out_dir}/open/batch_id={batch_id}")
        known = spark.read.schema(layout).parquet(f"{out_dir}/open/batch_id={batch_id}")
        new = alerts(known).exceptAll(alerts(before)) if batch_id else alerts(known)
        new.write.mode("overwrite").parquet(f"{out_dir}/alerts/batch_id={batch_id}")

    run_batches(events, handle, f"{out_dir}/checkpoint-alerts")
    return spark.read.schema(ALERT).parquet(f"{out_dir}/alerts").drop("batch_id")
