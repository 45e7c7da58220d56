"""The central event table against a plain count, and loads that come again."""

import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import canon, spark_rows
from tests.fixtures import event, frame
from tripforge.operators.prepare import valid_events
from tripforge.plans import history, warehouse
from tripforge.schema import EVENT_FIELDS, MESSAGE_FIELDS
from tripforge.session import workspace_dir


@pytest.fixture
def store(spark):
    return f"{workspace_dir(spark)}/test-history-{uuid.uuid4().hex}"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_event_is_counted_by_source(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    sources = [warehouse.telemetry(spark, data_dir), warehouse.decoded_message_table(spark, data_dir).filter("decoded"),
               warehouse.landing_line_events(spark, data_dir).filter("parse_ok")]
    want = {}
    for k, raw in enumerate(sources):
        for row in valid_events(raw.select(*MESSAGE_FIELDS)).select(*EVENT_FIELDS, "event_ts").collect():
            want.setdefault(tuple(row), [0, 0, 0])[k] += 1
    got = warehouse.central_event_table(spark, data_dir)
    assert spark_rows(got) == Counter(canon((*row, *counts)) for row, counts in want.items())


def test_loads_can_come_again(spark, store):
    # Made-up events on two days, also in made-up gateway lines.
    one, two, other = event("A", "e1", "08:00:00Z", 45.0), event("A", "e2", "08:00:10Z", -0.0), event("B", "e3", "2017-06-01T08:00:00Z", 46.0)
    lines = [("f", 1, '{"busId": "A"}'), ("f", 2, "{cut"), ("f", 3, "")]

    def merge(load, *rows):
        loads = {"telemetry": history.table_rows(frame(spark, rows)),
                 "lines": history.line_rows(spark.createDataFrame(lines, "file string, line_no bigint, line string"))}
        return {(r.eventId, r.lat): r.n_telemetry for r in history.merge_loads(spark, loads, load, store).collect()}

    assert merge("first", one, one, two, other) == {("e1", 45.0): 2, ("e2", 0.0): 1, ("e3", 46.0): 1}
    june = {path: path.stat().st_mtime_ns for path in Path(store, "events", "day=2017-06-01").iterdir()}
    assert merge("second", one) == {("e1", 45.0): 3, ("e2", 0.0): 1, ("e3", 46.0): 1}
    assert {path: path.stat().st_mtime_ns for path in Path(store, "events", "day=2017-06-01").iterdir()} == june
    assert merge("second", one) == {("e1", 45.0): 3, ("e2", 0.0): 1, ("e3", 46.0): 1}
    assert merge("first", one) == {("e1", 45.0): 2}
    bad = history.received_rows(spark, store).filter(F.col("load") == "first")
    assert {(r.place, r.content) for r in bad.filter("status = 'undecodable'").collect()} == {("f:2", "{cut")}
    assert {(r.place, tuple(r.reasons)[:2]) for r in bad.filter("status = 'rejected'").collect()} == {("f:1", ("bad_time", "missing_position"))}


def test_no_events_give_an_empty_table(spark, store):
    assert history.merge_loads(spark, {"telemetry": history.table_rows(frame(spark, []))}, "none", store).count() == 0


def test_events_are_shuffled_once(spark, store, capsys):
    # Made-up events; with three rows to a part, the day has several parts.
    rows = [event(f"bus{k % 5}", f"e{k % 10}", f"{8 + k % 5:02}:00:00Z", 45.0) for k in range(20)]
    history.merge_loads(spark, {"telemetry": history.table_rows(frame(spark, rows))}, "one", store)
    merged = history.merged_events(history.received_rows(spark, store).filter("status = 'valid'"), part_rows=3)
    merged.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted((r.eventId, r.n_telemetry) for r in merged.collect()) == [(f"e{k}", 2) for k in range(10)]
