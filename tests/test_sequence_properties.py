"""Bucketed sequencing equals one plain window per key, and stay matching equals
a regular-expression scan, on small made-up event lists with NULL plates, equal
times, repeated rows and every event type."""

import datetime as dt
import re
from decimal import Decimal
from collections import Counter

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from kerbside.operators import gate
from kerbside.operators.sequence import day_bucket, sequence_neighbors
from kerbside.sources.tables import SCHEMAS

TYPES = ["Entry", "Rejection", "Transaction", "Exit", "Manual Gate Open", None]
BASE = dt.datetime(2024, 1, 1, 23, 0, 0)

event = st.tuples(
    st.sampled_from(["A1", "B2", None, "0C3", ""]),
    st.sampled_from(TYPES),
    st.integers(min_value=0, max_value=6),  # hours after BASE: crosses day borders
    st.integers(min_value=1, max_value=40),  # source id
    st.sampled_from([None, 0, 5, 12]),
    st.sampled_from(["Lot A", "Lot B"]),
)


def frame(spark, events):
    rows = [
        (mid, lot, plate, None if amt is None else Decimal(amt), typ, BASE + dt.timedelta(hours=h))
        for plate, typ, h, mid, amt, lot in events
    ]
    return spark.createDataFrame(rows, SCHEMAS["gate_movements"])


def as_counter(df):
    return Counter(tuple(r) for r in df.collect())


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=30))
def test_bucketed_neighbors_equal_plain_window(spark, events):
    df = frame(spark, events)
    order = [F.col(c) for c in gate.GATE_ORDER]
    got = sequence_neighbors(df, "PlateNo", order, day_bucket("Time"), lead=("Time", "MovementTypeDesig"), lag=("Amount",))
    w = Window.partitionBy("PlateNo").orderBy(*order)
    want = (
        df.withColumn("next_Time", F.lead("Time").over(w))
        .withColumn("next_MovementTypeDesig", F.lead("MovementTypeDesig").over(w))
        .withColumn("prev_Amount", F.lag("Amount").over(w))
    )
    cols = ["movement_id", "PlateNo", "MovementTypeDesig", "Time", "next_Time", "next_MovementTypeDesig", "prev_Amount"]
    assert as_counter(got.select(*cols)) == as_counter(want.select(*cols))


LETTER = {"Entry": "E", "Rejection": "R", "Transaction": "T", "Exit": "X"}


def scan(events, late_payment):
    """Stays by scanning each plate's events with a regular expression."""
    pattern = re.compile(r"E(?:R*(?:TX?|XT?)?)" if late_payment else r"E(?:R*T?)?X?")
    rows = [e for e in events if e[0] is not None and e[0] not in ("", "#") and not e[0].startswith("0")]
    out = []
    for plate in {e[0] for e in rows}:
        seq = sorted(
            (e for e in rows if e[0] == plate),
            key=lambda e: (BASE + dt.timedelta(hours=e[2]), e[3], (e[1] is not None, e[1] or ""), (e[4] is not None, e[4] or 0), e[5]),
        )
        text = "".join(LETTER.get(e[1], "O") for e in seq)
        i = 0
        while i < len(text):
            m = pattern.match(text, i) if text[i] == "E" else None
            if not m:
                i += 1
                continue
            span = seq[m.start():m.end()]
            labels = text[m.start():m.end()]
            t = labels.find("T")
            x = labels.find("X")
            if t >= 0 or x >= 0:
                entry = BASE + dt.timedelta(hours=span[0][2])
                exit_ = BASE + dt.timedelta(hours=span[x if x >= 0 else t][2])
                revenue = span[t][4] if t >= 0 else None
                minutes = int((exit_ - entry).total_seconds() // 60)
                out.append((plate, span[0][5], "SKIDATA", entry, exit_, None if revenue is None else float(revenue), minutes))
            i = m.end()
    return Counter(out)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=30), st.booleans())
def test_stays_equal_regex_scan(spark, events, late_payment):
    got = gate.match_stays(frame(spark, events), late_payment=late_payment)
    got_rows = Counter(
        (r[0], r[1], r[2], r[3], r[4], None if r[5] is None else float(r[5]), r[6]) for r in got.collect()
    )
    assert got_rows == scan(events, late_payment)
