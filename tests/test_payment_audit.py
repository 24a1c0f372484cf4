"""Unpaid stays are found, and fees are expected from other stays only."""

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest

from kerbside.operators.payment_audit import with_expected_fee
from kerbside.plans import transactions
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_status_equals_sql_and_fees_are_close(spark, scale):
    root = data_dir(scale)
    got = transactions.gate_payment_audit(spark, root)
    assert assert_same_rows(got.drop("expected_fee"), root, transactions.STAY_STATUS_SQL) > 300
    rows = got.collect()
    assert {r.status for r in rows} == {"paid", "booked", "unpaid"} and all(r.expected_fee >= 0 for r in rows)
    errors = [abs(r.expected_fee - float(r.revenue)) / float(r.revenue) for r in rows if r.revenue and r.revenue > 0]
    assert statistics.median(errors) <= 0.1


def test_fee_is_the_median_of_the_others(spark):
    rng, start = random.Random(5), dt.datetime(2025, 1, 1)
    # Made-up stays in one lot: an hour or two, few different fees, some unpaid; one in a lot and of a length of its own.
    stays = [(i, "A", h * 60 - 5, rng.choice([None, Decimal(0), Decimal(h), Decimal(h + 1), Decimal(h + 5)])) for i in range(200) for h in (1, 2)]
    stays = [(n, *s[1:]) for n, s in enumerate(stays)] + [(900, "B", 6_000, Decimal(70))]
    schema = "n int, parking_lot_location string, duration_in_mins long, revenue decimal(18,2)"
    got = {r.n: r.expected_fee for r in with_expected_fee(spark.createDataFrame(stays, schema)).collect()}
    for n, lot, minutes, fee in stays:
        others = [s[3] for s in stays if s[0] != n and s[3] and (n == 900 or s[2] == minutes)]
        assert got[n] == float(statistics.median_low(others))
    lonely = spark.createDataFrame([(1, None, None, Decimal(5))], schema)
    assert with_expected_fee(lonely).first().expected_fee is None
    assert with_expected_fee(lonely.limit(0)).collect() == []
