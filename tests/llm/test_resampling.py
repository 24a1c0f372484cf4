"""Weights, noise and ranks equal a plain reckoning over lists."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from kerbside.llm.resampling import resample
from tests.llm.texts import ODD, frame, sentence


def features(text, n):
    text = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return [zlib.crc32(b" ".join(words[i : i + k])) for k in range(1, n + 1) for i in range(len(words) - k + 1)], len(words)


def plain(texts, target, n, buckets, percent, least, seed):
    sides = [Counter(f % buckets for t in side for f in features(t, n)[0]) for side in (target, texts)]
    t_all, s_all = (sum(c.values()) for c in sides)
    gain = [math.floor(1000 * math.log((sides[0][b] + 1) * (s_all + buckets) / ((sides[1][b] + 1) * (t_all + buckets)))) for b in range(buckets)]
    rows = []
    for i, text in enumerate(texts):
        codes, words = features(text, n)
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[c % buckets] for c in codes)
        rows.append([i, len(codes), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words >= least])
    drawn = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(drawn[: len(drawn) * percent // 100])}
    return [(*r[:4], rank.get(r[0])) for r in rows]


@pytest.mark.parametrize("n", [1, 3])
def test_draw_equals_a_plain_reckoning(spark, n):
    rng = random.Random(8)
    # Made-up texts: other alphabets, upper case, digits and signs between words.
    texts = ODD + ["ÉCOLE École é-x A1b2_c", "日本 語, ОДИН один"] + [sentence(rng, rng.randrange(60), 300) for _ in range(300)]
    target = [sentence(rng, 40, 60) for _ in range(20)] + [None]
    docs = frame(spark, texts).repartition(6)
    got = resample(docs, frame(spark, target), percent=30, n=n, buckets=500, least_words=20, seed=5).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == plain(texts, target, n, 500, 30, 20, 5)


def test_texts_like_the_target_are_drawn(spark):
    rng = random.Random(9)
    near = [sentence(rng, 50, 100) for _ in range(40)]
    far = [" ".join(f"z{rng.randrange(5_000)}" for _ in range(50)) for _ in range(360)]
    got = resample(frame(spark, near + far), frame(spark, near[:10]), n=1).collect()
    assert {r.doc_id for r in got if r["rank"]} <= set(range(40)) and sum(r["rank"] is not None for r in got) == 40


def test_missing_ids_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (2**60 + 1, "a b"), (2**60 + 1, "a b")], "doc_id long, text string")
    got = resample(docs, docs.limit(0), percent=100, n=1, least_words=1).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4] and {r.doc_id for r in got} == {None, 2**60 + 1}
    assert resample(docs.limit(0), docs, n=1).collect() == []
