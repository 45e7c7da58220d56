"""Trip rules on hand-checked events, time text, message decoding and skew-safe ordering."""

import json

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.fixtures import HAND_CHECKED, event, frame
from tripforge.functions import iso_instant
from tripforge.operators import summary, tracks
from tripforge.operators.prepare import valid_events, validate_events, normalize_events, with_event_time
from tripforge.plans import warehouse
from tripforge.schema import KAFKA_RECORD_SCHEMA


def _by_bus(df):
    return {r["busId"]: r for r in df.collect()}


def test_hand_checked_trip_summary(spark):
    trips = _by_bus(summary.trip_summary(valid_events(frame(spark, HAND_CHECKED))))
    a = trips["A"]
    assert (a.driverId, a.driverPhoneId, a.hardBrakes) == ("d1", None, 2)
    assert [round(s.speed, 6) for s in a.speeding] == [0.0, 40.074784, 85.0, 90.0]
    assert [p.lat for p in a.busStops] == [45.0]
    assert (a.fuelConsumed, round(a.distanceCovered, 9)) == (15.5, 0.5)
    assert (a.tripStartTime, a.tripEndTime) == ("2017-05-01T08:00:00Z", "2017-05-01T08:00:40Z")
    b = trips["B"]
    assert (b.speeding, b.busStops, b.fuelConsumed, b.distanceCovered) == ([], [], None, 0.0)
    c = trips["C"]
    assert [s.speed for s in c.speeding] == [0.0, 0.0] and [p.lat for p in c.busStops] == [47.0, 47.0]
    assert (c.fuelConsumed, c.distanceCovered) == (0.0, None)
    d = trips["D"]
    assert [s.speed for s in d.speeding] == [20.0] and d.busStops == [] and d.distanceCovered == 0.0
    e = trips["E"]
    assert (e.driverId, e.tripStartTime, e.distanceCovered) == ("d6", "2017-05-01T10:00:00+02:00", 12.0)


def test_speed_limit_keeps_only_faster_readings(spark):
    trips = _by_bus(summary.trip_summary(valid_events(frame(spark, HAND_CHECKED)), speed_limit_kph=85))
    assert [s.speed for s in trips["A"].speeding] == [90.0] and trips["A"].speedingCount == 1
    assert [p.lat for p in trips["A"].busStops] == [45.0]


def test_gap_splits_trips_and_legs_never_cross(spark):
    rows = [event("G", "g1", "08:00:00Z", 45.0, mileage=1.0), event("G", "g2", "08:30:00Z", 45.01),
            event("G", "g3", "09:00:00.001Z", 45.02, speed=10.0), event("G", "g4", "09:00:10Z", 45.03)]
    valid = valid_events(frame(spark, rows))
    nums = {r.eventId: r.trip_no for r in tracks.split_trips(valid, 1800).collect()}
    assert nums == {"g1": 1, "g2": 1, "g3": 2, "g4": 2}
    trips = sorted(summary.trip_summary(valid, gap_s=1800).collect(), key=lambda r: r.tripStartTime)
    assert len(trips) == 2
    # g2 is the last event of trip 1, so it is not filled from g3.
    assert [s.time[-10:] for s in trips[0].speeding] == ["T08:00:00Z"]


@pytest.mark.parametrize("slice_s", [1, 60, 10 ** 9])
def test_results_do_not_depend_on_slice_width(spark, data_root, slice_s):
    raw = warehouse.telemetry(spark, f"{data_root}/odd")
    valid = valid_events(raw)
    base = spark_rows(summary.trip_summary(valid, gap_s=1800))
    assert spark_rows(summary.trip_summary(valid, gap_s=1800, slice_s=slice_s)) == base
    assert spark_rows(tracks.order_events(valid, slice_s=slice_s)) == spark_rows(tracks.order_events(valid))
    assert spark_rows(summary.bus_tracks(valid, slice_s=slice_s)) == spark_rows(summary.bus_tracks(valid))


TIMES = {
    "2017-05-01T08:00:00Z": "2017-05-01T08:00:00",
    "2017-05-01T08:00:00.123456Z": "2017-05-01T08:00:00.123456",
    "2017-05-01T08:00:00.1234567Z": "2017-05-01T08:00:00.123456",
    "2017-05-01T10:00:00+02:00": "2017-05-01T08:00:00",
    "2017-05-01T10:00:00+0200": "2017-05-01T08:00:00",
    "2017-05-01T06:00:00-02:00": "2017-05-01T08:00:00",
    "2017-05-01T08:00:00": "2017-05-01T08:00:00",
    "2017-05-01": "2017-05-01T00:00:00",
    "2017-05-01T08:00Z": "2017-05-01T08:00:00",
    "2017-05-01T08:00:00,5Z": "2017-05-01T08:00:00.500000",
    "08:00:00": None, "T08:00:00": None, "2017-W18-1": None, "2017-121": None, "junk": None, "": None,
    "NaT": None, "0000-00-00T00:00:00Z": None, "2017-02-30T08:00:00Z": None, " 2017-05-01T08:00:00Z": None,
    "2017-05-01T24:00:00Z": None, "2017-05-01T08:00:60Z": None,
}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_time_text(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(k,) for k in TIMES], "t string")
        got = {r.t: r.us for r in df.select("t", F.unix_micros(iso_instant(F.col("t"))).alias("us")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    import datetime as dt
    for text, want in TIMES.items():
        if want is None:
            assert got[text] is None, text
        else:
            ts = dt.datetime.fromisoformat(want).replace(tzinfo=dt.timezone.utc)
            assert got[text] == int(ts.timestamp() * 1_000_000), text


def test_reasons_and_strict_rejection(spark):
    rows = [event("A", "x1", "08:00:00Z", 45.0, driver="d"),
            event("A", "x2", "08:00:00Z", 45.0, driver=None, eventType="heartbeat"),
            event(" ", "x3", "junk", float("nan"), driver="d"),
            event("A", None, "08:00:00Z", 45.0, driver="d", long=float("inf"))]
    out = {r.eventId: r for r in validate_events(with_event_time(normalize_events(frame(spark, rows)))).collect()}
    assert out["x1"].reasons == [] and not out["x1"].rejected
    assert out["x2"].reasons == ["missing_driver", "other_type"] and not out["x2"].rejected and out["x2"].strict_rejected
    assert out["x3"].reasons == ["missing_bus", "bad_time", "missing_position"] and out["x3"].rejected
    assert out[None].reasons == ["missing_position", "missing_event_id"]


def _records(spark, values):
    # Made-up queue records for decoding tests.
    rows = [(None, None if v is None else v.encode("utf-8"), "t", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA)


def test_hard_brake_threshold_is_strict(spark):
    got = [r.eventId for r in tracks.hard_brake_events(valid_events(frame(spark, HAND_CHECKED))).collect()]
    assert sorted(got) == ["e03", "e04"]
