"""Fingerprints equal those of a plain implementation, and plans stay free of Python."""

import random
import re

import pytest
from pyspark.sql import functions as F

from kerbside.llm.fingerprints import PLACES, edited_likeness, fingerprints, hashes, with_next
from tests.llm.texts import ODD, frame, sentence


def test_minimum_of_each_window_rightmost_first(spark):
    rng = random.Random(1)
    texts = ["a b a b a b a b a b a b a b", "same " * 40, "漢字仮名交じり文" * 9, *(sentence(rng, n, 9) for n in (1, 2, 3, 9, 10, 11, 80)), *ODD[:-1]]
    k, window = 3, 8
    runs = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]{1,8}", text or "")
        runs.append([words[i : i + k] for i in range(max(1, len(words) - k + 1))] if words else [])
    flat = sorted({tuple(r) for own in runs for r in own})
    rows = spark.createDataFrame([(list(r),) for r in flat], "w array<string>")
    code = {tuple(r.w): r.h >> 24 for r in rows.selectExpr("w", """aggregate(
        transform(w, x -> xxhash64(x)), array(0L), (s, x) -> array_append(s, x), s -> case size(s)
        when 4 then xxhash64(s[1], s[2], s[3]) when 3 then xxhash64(s[1], s[2]) else xxhash64(s[1]) end) h""").collect()}
    got = {r.doc_id: [(v >> 24, PLACES - (v & PLACES)) for v in r.kept] for r in fingerprints(frame(spark, texts)).collect()}
    for i, own in enumerate(runs):
        values = [(code[tuple(r)], -at) for at, r in enumerate(own)]
        low = [min(values[j : j + window]) for j in range(max(1, len(values) - window + 1))] if values else []
        assert got[i] == [(h, -at) for h, at in dict.fromkeys(low)], texts[i]


def test_shared_run_shares_a_hash(spark):
    rng = random.Random(8)
    run = " ".join(f"r{i}" for i in range(10))  # window + k - 1 words
    docs = frame(spark, [f"{sentence(rng, n)} {run} {sentence(rng, n + 3)}" for n in range(1, 30)])
    sets = [set(r[0]) for r in fingerprints(docs).select(hashes(F.col("kept"))).collect()]
    assert set.intersection(*sets)


@pytest.mark.parametrize("ranges", [1, 7, 200])
def test_next_row_in_order(spark, ranges):
    docs = frame(spark, [f"t{i}" for i in range(50)], first=-20).repartition(6)
    got = {r.doc_id: r.next.text for r in with_next(docs, ["text"], ranges).collect()}
    assert got == {i - 20: f"t{(i + 1) % 50}" for i in range(50)}


def test_edit_takes_the_end_from_the_next_text(spark):
    texts = ["abcdefgh", "", None, "xy", "same text here", "same text here", "é" * 9]
    rows = sorted(edited_likeness(frame(spark, texts)).collect())
    assert [r.edited for r in rows] == ["abcdef", "", "", "xy", "same text hsam", "same text hééé", "é" * 7 + "ab"]
    assert [r.n_chars for r in rows] == [len(t or "") for t in texts]
    assert rows[4].near_next == 1 and rows[1].near_next == 1 and rows[0].near_next == 0
    assert edited_likeness(frame(spark, [])).count() == 0
    plan = edited_likeness(frame(spark, texts))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
