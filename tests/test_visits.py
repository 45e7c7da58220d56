"""Visits to stop sites, dwell times, the timetable and usual routes against plain Python."""

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.compare import canon, spark_rows
from tests.fixtures import event, frame
from tripforge.operators import visits
from tripforge.operators.prepare import valid_events
from tripforge.plans import warehouse
from tripforge.schema import EVENT_FIELDS

FOLDERS = ["sf0.01", "odd"]


def metres(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6_378_100 * math.asin(math.sqrt(min(h, 1.0)))


def plain_trips(events):
    """Lists of (event, speed after filling), one list for each trip; instants are milliseconds."""
    buses = defaultdict(set)
    for e in events:
        if e.lat or e.lon:
            buses[e.busId].add(tuple(e[c] for c in ("event_us", "eventId", "eventTime", "dongleId", "driverId", "driverPhoneId", "eventType",
                                                    "lat", "lon", "speed", "heading", "fuel", "mileage", "battery", "gForce", "speedChange")))
    for bus, rows in buses.items():
        rows = sorted(rows, key=lambda row: [(v is not None, v) for v in row])
        cuts = [0, *(k for k in range(1, len(rows)) if rows[k][0] - rows[k - 1][0] > 1_800_000_000), len(rows)]
        for begin, end in zip(cuts, cuts[1:]):
            trip = rows[begin:end]
            out = []
            for this, after in zip(trip, [*trip[1:], None]):
                speed, ms = this[9], this[0] // 1000
                if speed is None and after and after[0] // 1000 != ms:
                    speed = metres(this[7], this[8], after[7], after[8]) / ((after[0] // 1000 - ms) / 1000) * 3.6
                out.append({"ms": ms, "time": this[2], "lat": this[7], "lon": this[8], "speed": speed})
            yield bus, out


def plain_visits(trip, sites):
    def site(e):
        near = min(((metres(e["lat"], e["lon"], s.lat, s.long), s.stop_id) for s in sites), default=(99.0, None))
        return near[1] if e["speed"] == 0 and near[0] <= 50 else None
    for stop, run in groupby(trip, site):
        run = list(run)
        if stop is not None:
            yield stop, run[0], run[-1]


@pytest.fixture(scope="module", params=FOLDERS)
def plain(request, spark, data_root):
    """(folder, sites, valid events, trips with their visits) of one data folder."""
    folder = f"{data_root}/{request.param}"
    sites = [s for s in warehouse.stop_sites(spark, folder).collect() if all(x is not None and math.isfinite(x) for x in (s.lat, s.long))]
    events = warehouse.valid_route_events(spark, folder).withColumn("event_us", F.unix_micros("event_ts")).collect()
    return folder, sites, events, [(bus, trip, list(plain_visits(trip, sites))) for bus, trip in plain_trips(events)]


@pytest.mark.parametrize("slice_s", [20, 3600])
def test_dwell_times(spark, plain, slice_s):
    folder, _, _, trips = plain
    lengths = defaultdict(list)
    for bus, _, stays in trips:
        for stop, first, last in stays:
            lengths[stop, bus].append((last["ms"] - first["ms"]) / 1000)
    want = Counter(canon((*key, len(s), sum(s), sum(s) / len(s), max(s))) for key, s in lengths.items())
    valid, sites = warehouse.valid_route_events(spark, folder), warehouse.stop_sites(spark, folder)
    assert spark_rows(visits.stop_dwell_times(valid.union(valid), sites, slice_s=slice_s)) == want


def test_timetable_adherence(spark, plain):
    folder, _, events, trips = plain
    day = dt.timedelta(days=1)
    days, arrivals = defaultdict(set), defaultdict(list)
    for e in events:
        if e.lat or e.lon:
            days[e.busId].add(dt.date(1970, 1, 1) + e.event_us // 86_400_000_000 * day)
    for bus, _, stays in trips:
        for stop, first, _ in stays:
            arrivals[bus, stop].append(first["ms"])
    want = Counter()
    for row in spark.read.parquet(f"{folder}/timetable.parquet").collect():
        for date in days[row.busId]:
            if 0 <= row.planned_s < 86_400 and row.valid_from <= date and (row.valid_to is None or date <= row.valid_to):
                planned = dt.datetime.combine(date, dt.time()) + dt.timedelta(seconds=row.planned_s)
                ms = round((planned - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
                near = min((abs(a - ms), a) for a in [*arrivals[row.busId, row.stop_id], 10 ** 15])[1]
                found = abs(near - ms) <= 1_800_000
                arrival = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=near) if found else None
                want[canon((row.run_id, date, row.stop_seq, row.busId, row.stop_id, planned, arrival, (near - ms) / 1000 if found else None, not found))] += 1
    assert spark_rows(warehouse.timetable_adherence_table(spark, folder)) == want


def test_usual_and_unusual_steps(spark, plain):
    folder, _, _, trips = plain
    steps, n_trips, held = [], Counter(), defaultdict(set)
    for k, (bus, trip, stays) in enumerate(trips):
        mine = [(bus, trip[0]["time"], a[0], b[0], b[1]["time"]) for a, b in zip(stays, stays[1:]) if a[0] != b[0]]
        n_trips[bus] += bool(mine)
        steps += mine
        for step in mine:
            held[bus, step[2], step[3]].add(k)
    events = visits.placed_events(warehouse.valid_route_events(spark, folder))
    got = visits.site_steps(visits.site_visits(events, warehouse.stop_sites(spark, folder)))
    assert spark_rows(got.drop("trip_no")) == Counter(map(canon, steps))
    want = Counter(canon(s) for s in steps if len(held[s[0], s[2], s[3]]) < 0.2 * n_trips[s[0]])
    assert spark_rows(visits.unusual_steps(got, visits.step_shares(got), usual_share=0.2)) == want


def test_nearest_site_on_the_whole_globe(spark):
    # Made-up points beside made-up sites: at both poles, the date line and the equator, 30 to 70 metres apart.
    sites = [(k, f"s{k}", lat, lon) for k, (lat, lon) in enumerate([(0.0, 180.0), (0.0, 0.0), (89.9999, 10.0), (-89.99999, -170.0), (60.0, -180.0), (60.0, 20.0)])]
    sites += [(90, "twin", 60.0, 20.0), (91, "broken", float("nan"), 20.0), (92, None, None, None)]
    points = [(lat + dy * 0.0003, lon + dx * 0.0003 / max(math.cos(math.radians(lat)), 1e-6) - turn)
              for _, _, lat, lon in sites[:6] for dy in (-1, 0, 1) for dx in (-1.5, -1, 0, 1, 1.5) for turn in (0.0, 360.0 if lon > 0 else -360.0)]
    got = visits.nearest_site(spark.createDataFrame(points, "lat double, lon double"), spark.createDataFrame(sites, "stop_id long, stop_name string, lat double, long double"))
    want = {}
    for lat, lon in points:
        off, stop = min((metres(lat, lon, s[2], s[3]), s[0]) for s in sites[:7])
        if off <= 50:
            want[lat, lon] = stop
    assert {(r.lat, r.lon): r.stop_id for r in got.collect()} == want and len(want) > 30


def test_no_events_and_no_sites(spark):
    sites = spark.createDataFrame([], "stop_id long, stop_name string, lat double, long double")
    events = valid_events(frame(spark, [event("A", "e1", "08:00:00Z", 45.0, speed=0.0)]))
    assert set(EVENT_FIELDS) <= set(events.columns)
    assert visits.stop_dwell_times(events, sites).count() == visits.stop_dwell_times(events.limit(0), sites).count() == 0
