"""Fleet reports on hand-made events (all values invented for tests)."""

import pytest

from tests.fixtures import HAND_CHECKED, event, frame
from tripforge.operators import reports
from tripforge.operators.prepare import valid_events

KM_PER_DEGREE = 111.3188


def test_driver_scores_credit_each_leg_to_its_driver(spark):
    rows = [*HAND_CHECKED,
            event("Z", "z1", "08:00:00Z", 45.0, speed=90.0, g=-0.7),                     # nobody drives
            event("Z", "z2", "08:00:10Z", 45.001, speed=90.0, g=-0.7, driver="d9"),      # the next event has no fix
            event("Z", "z3", "08:00:20Z", 0.0, speed=90.0, driver="d9", long=0.0),
            event("Z", "z4", "08:00:30Z", 45.001, speed=10.0, driver=" ")]
    got = {(r.busId, r.driverId): r for r in reports.driver_trip_scores(valid_events(frame(spark, rows)), 1800).collect()}
    first, second, unplaced = got["A", "d1"], got["A", "d2"], got["Z", "d9"]
    assert (first.n_events, first.hard_brakes, first.over_limit_share) == (3, 1, pytest.approx(0.5, rel=1e-4))
    assert first.distance_km == pytest.approx(0.004 * KM_PER_DEGREE, rel=1e-4)
    assert second.tripStartTime == first.tripStartTime == "2017-05-01T08:00:00Z"
    assert second.brakes_per_100_km == pytest.approx(100 / (0.001 * KM_PER_DEGREE), rel=1e-4)
    assert second.over_limit_share == 1.0
    assert tuple(unplaced)[1:] == ("2017-05-01T08:00:00Z", "d9", 2, 1, 0.0, None, None)
    assert [bus for bus, driver in got if bus == "Z"] == ["Z"]
