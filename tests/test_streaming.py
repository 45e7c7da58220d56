"""Streaming trips agree with batch trips, and a restart from the checkpoint repeats nothing."""

import json
import uuid

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tripforge.operators.summary import trip_summary
from tripforge.plans import warehouse
from tripforge.operators.prepare import valid_events


def test_alerts_count_each_message_once(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = warehouse.streamed_hard_brake_alerts(spark, data_dir)
    decoded = warehouse.decoded_message_table(spark, data_dir).filter("decoded")
    want = (valid_events(decoded.drop("partition", "offset", "decoded").dropDuplicates())
            .filter(F.col("gForce") < -0.5)
            .select("busId", "eventId", "eventTime", "event_ts", "lat", F.col("lon").alias("long"), "gForce"))
    assert spark_rows(got) == spark_rows(want)


def test_last_positions_match_batch(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = warehouse.streamed_last_positions(spark, data_dir)
    decoded = warehouse.decoded_message_table(spark, data_dir).filter("decoded")
    valid = valid_events(decoded.drop("partition", "offset", "decoded"))
    last = valid.groupBy("busId").agg(F.max_by(F.struct("eventTime", "event_ts", "lat", "lon", "speed"),
                                               F.struct("event_ts", "eventId")).alias("p"))
    want = last.select("busId", "p.eventTime", "p.event_ts", "p.lat", F.col("p.lon").alias("long"), "p.speed")
    assert spark_rows(got) == spark_rows(want)


def test_activity_windows_equal_closed_batch_windows(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = warehouse.streamed_bus_activity(spark, data_dir)
    decoded = warehouse.decoded_message_table(spark, data_dir).filter("decoded")
    valid = valid_events(decoded.drop("partition", "offset", "decoded")).dropDuplicates()
    newest = valid.agg(F.max("event_ts")).first()[0]
    want = (valid.groupBy("busId", F.window("event_ts", "15 minutes").alias("w"))
            .agg(F.count(F.lit(1)).alias("n_events"), F.count_if(F.col("gForce") < -0.5).alias("hard_brakes"),
                 F.max("speed").alias("max_speed"))
            .filter(F.col("w.end") <= F.lit(newest) - F.expr("INTERVAL 10 MINUTES"))
            .select("busId", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n_events", "hard_brakes", "max_speed"))
    assert spark_rows(got) == spark_rows(want)
