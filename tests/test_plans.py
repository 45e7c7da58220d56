"""Physical plans stay on the JVM, read only needed columns and shuffle only on track keys."""

import os

import pytest

from tests.compare import spark_rows
from tripforge.operators import summary, tracks
from tripforge.operators.prepare import valid_events
from tripforge.plans import warehouse
from tripforge.session import workspace_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trip_summary_runs_without_python(spark, data_root):
    plan = _plan(summary.trip_summary(valid_events(warehouse.telemetry(spark, f"{data_root}/sf0.001"))))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_counts_read_only_needed_columns(spark, data_root):
    plan = _plan(summary.hard_brake_count(valid_events(warehouse.telemetry(spark, f"{data_root}/sf0.001"))))
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("dongleId", "driverPhoneId", "heading", "fuel", "mileage", "battery", "speedChange"):
        assert unused not in read


def test_track_shuffles_on_key_and_slice(spark, data_root):
    plan = _plan(summary.trip_summary(valid_events(warehouse.telemetry(spark, f"{data_root}/sf0.001"))))
    assert "hashpartitioning(_key" in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("gap_s", [None, 1800])
def test_trip_summary_shuffles_events_once_and_writes_nothing(spark, data_root, gap_s):
    before = sorted(os.walk(workspace_dir(spark)))
    lines = _plan(summary.trip_summary(valid_events(warehouse.telemetry(spark, f"{data_root}/sf0.001")), gap_s=gap_s)).split("\n")
    shuffled = [below.split("+- ")[-1] for line, below in zip(lines, lines[1:], strict=False) if "Exchange hashpartitioning" in line]
    assert len([node for node in shuffled if "Aggregate" not in node and "Window" not in node]) == 1
    assert sorted(os.walk(workspace_dir(spark))) == before


def test_busy_slices_are_made_narrower(spark, data_root, monkeypatch):
    valid = valid_events(warehouse.telemetry(spark, f"{data_root}/sf0.01"))
    want = spark_rows(tracks.split_trips(valid, 1800))
    monkeypatch.setattr(tracks, "may_hold_more", lambda events, rows: True)
    track = tracks.sequence_track(valid, gap_s=1800, max_rows=60)
    assert spark_rows(track.select("busId", "eventId", "event_ts", "trip_no")) == want
    assert track.groupBy("_key", "_slice").count().agg({"count": "max"}).first()[0] <= 60
    assert spark_rows(tracks.sequence_track(valid, gap_s=1800).select("seq", "next")) == spark_rows(track.select("seq", "next"))
