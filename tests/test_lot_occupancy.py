"""Hourly occupancy equals counting, hour by hour, the stays that cover the hour."""

import datetime as dt
from collections import Counter

import pytest

from kerbside.plans import transactions
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_occupancy_equals_hourly_count(spark, scale):
    root = data_dir(scale)
    stays = transactions.match_stays(spark, root).collect()
    want_cars, want_arrivals = Counter(), Counter()
    for s in stays:
        if s.entry_time is None or s.exit_time is None or s.exit_time < s.entry_time:
            continue
        h = s.entry_time.replace(minute=0, second=0, microsecond=0)
        last = s.exit_time.replace(minute=0, second=0, microsecond=0)
        want_arrivals[(s.parking_lot_location, h)] += 1
        while h <= last:
            want_cars[(s.parking_lot_location, h)] += 1
            h += dt.timedelta(hours=1)
    got = transactions.lot_occupancy(spark, root).collect()
    got_cars = {
        (r.parking_lot_location, dt.datetime.combine(r.day, dt.time(r.hour))): r.cars_on_site for r in got
    }
    assert got_cars == dict(want_cars)
    for r in got:
        assert r.arrivals == want_arrivals.get((r.parking_lot_location, dt.datetime.combine(r.day, dt.time(r.hour))), 0)
