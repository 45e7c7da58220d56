"""Trips reach a service that refuses them at first, and alerts come while a trip is under way."""

import json
import uuid

import pytest
from tests.fixtures import event, frame
from tripforge.operators.prepare import valid_events
from tripforge.session import workspace_dir
from tripforge.streaming import deviations


@pytest.fixture
def out(spark):
    return f"{workspace_dir(spark)}/test-{uuid.uuid4().hex}"


def refusing(times):
    """A stand-in for the service that refuses each document so many times in a row."""
    tried = {}

    def send(bus_id, trip_start, body):
        assert json.loads(body)["busId"] == bus_id
        tried[bus_id, trip_start] = tried.get((bus_id, trip_start), 0) + 1
        if tried[bus_id, trip_start] <= times:
            raise ConnectionError("refused")
    return send


def test_alerts_come_during_the_trip_and_once(spark, out):
    sites = spark.createDataFrame([(k, f"s{k}", 45 + k / 100, 9.0) for k in range(4)], "stop_id long, stop_name string, lat double, long double")

    def drive(day, *stops):
        return valid_events(frame(spark, [event("A", f"{day}-{minute}", f"2017-05-{day:02}T08:{minute:02}:00Z", 45 + stop / 100, speed=0.0)
                                          for minute, stop in stops]))

    shares = deviations.learn_routes(drive(1, (0, 0), (5, 1), (9, 2)), sites, f"{out}/usual")

    def run(*events):
        for part in events:
            part.write.mode("append").parquet(f"{out}/events")
        stream = spark.readStream.schema(drive(1, (0, 0)).schema).parquet(f"{out}/events")
        return sorted(tuple(r)[2:] for r in deviations.route_deviation_job(spark, stream, sites, shares, out).collect())

    assert run(drive(2, (0, 0), (5, 1))) == []
    first = (1, 3, "2017-05-02T08:07:00Z")
    assert run(drive(2, (7, 3))) == [first]                      # the trip still goes on
    assert run(drive(2, (9, 2))) == [first, (3, 2, "2017-05-02T08:09:00Z")]
    assert len(run()) == 2 and len(run(drive(3, (0, 2), (5, 0)))) == 3
