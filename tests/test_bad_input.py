"""Broken, late and misdated messages: strict decoding, kept originals, no lost alerts. All records are made up."""

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tripforge.operators.sites import site_map

EVENT = {"busId": "b1", "eventId": "e1", "eventType": "location", "eventTime": "2026-03-02T07:00:00Z", "lat": 1.0, "long": 2.0, "gForce": -0.9}
START = datetime(2026, 3, 2, 7)


def record(offset, value, arrived=START):
    return (b"b1", value.encode(), "fleet", 0, offset, arrived, 0)


def test_every_cell_belongs_to_a_site_that_is_its_own(spark):
    stops = spark.createDataFrame([(0.5 + k, 0.5) for k in range(5) for _ in range(k + 1)], "lat double, lon double")
    sites = site_map(stops, 1.0)
    assert sites.count() == 5 and {r.site_y for r in sites.collect()} == {4}
    assert sites.filter(F.col("site_x") != 0).count() == 0
