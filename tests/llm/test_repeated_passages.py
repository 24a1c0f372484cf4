"""Removed words equal those of a plain search over all windows."""

import random

import numpy as np

from kerbside.llm import repeated_passages
from kerbside.llm.repeated_passages import remove_repeated_passages
from tests.llm.texts import ODD, frame, sentence


def brute(texts, window=50):
    first = {}
    split = [(t or "").encode().split() for t in texts]
    for i, words in enumerate(split):
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k : k + window]), i)
    out = []
    for i, words in enumerate(split):
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return out


def test_equals_all_windows(spark):
    rng = random.Random(2)
    shared = [sentence(rng, n) for n in (49, 50, 51, 80, 400)]
    texts = []
    for _ in range(60):
        parts = [sentence(rng, rng.randrange(1, 120))]
        for p in rng.sample(shared, rng.randrange(3)):
            parts += [p, sentence(rng, rng.randrange(1, 60))]
        texts.append(" ".join(parts))
    texts += texts[:5] + ["a b " * 60, "b a " * 80, "b a " * 80, "  " + shared[-1]] + ODD * 2
    rng.shuffle(texts)
    want = brute(texts)
    for most in (20_000, 3):  # all in suffix trees; nearly all by whole windows
        got = remove_repeated_passages(frame(spark, texts), group_segments=most).collect()
        assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got) == want


def test_no_rows_and_equal_ids(spark):
    assert remove_repeated_passages(frame(spark, [])).count() == 0
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, text + " x")], "doc_id long, text string")
    got = sorted((r.doc_id or 99, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert got == [(1, 0), (1, 0), (99, 60), (99, 60)]


def test_long_texts_are_read_in_blocks(monkeypatch):
    codes = np.random.default_rng(1).integers(0, 2**63, 5_000, dtype=np.uint64)
    whole = {(a, k) for a, i, j in zip(*repeated_passages.anchors(codes, 50, 8)) for k in range(i, j + 1)}
    monkeypatch.setattr(repeated_passages, "PLACES", 1024)
    assert {(a, k) for a, i, j in zip(*repeated_passages.anchors(codes, 50, 8)) for k in range(i, j + 1)} == whole
