"""Targets add up, each source comes near its own, and documents are whole."""

import random
from collections import Counter

from kerbside.llm.mixing import mix_documents, mix_sizes, targets
from tests.llm.texts import frame, sentence


def test_targets_share_out_what_capped_sources_leave():
    got = targets({"a": 10, "b": 1000, None: 1000, "c": 0}, (5, 2, 1), 1.5, 2)
    assert got["a"] == 20 and got["c"] == 0 and abs(sum(got.values()) - 3015) < 1e-6
    assert got[None] == 2000 and abs(got["b"] - 995) < 1e-6
    assert targets({}, (1,), 1.5, 2) == {}


def docs(spark):
    rng = random.Random(4)
    texts = [sentence(rng, rng.choice([1, 20, 90])) for _ in range(3_000)] + [None, "", " "]
    df = frame(spark, texts)
    return df.selectExpr("doc_id", "text", "if(doc_id % 3 = 0, 'hot', if(doc_id % 7 = 0, null, source)) source", "n_chars target"), texts


def test_each_source_comes_near_its_target(spark):
    df, texts = docs(spark)
    rows = mix_sizes(df).collect()
    assert len(rows) == len(texts)
    taken, target, total = Counter(), {}, Counter()
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").split()) and r.taken in (0, r["size"], 2 * r["size"])
        taken[r.source] += r.taken
        total[r.source] += r["size"]
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 45 for s in target)  # half the longest text
    assert abs(sum(target.values()) - 1.5 * sum(total.values())) < 1e-3
    again = {r.doc_id: r.taken for r in mix_sizes(df.repartition(5)).collect()}
    assert again == {r.doc_id: r.taken for r in rows}


def test_documents_follow_the_sizes(spark):
    df, _ = docs(spark)
    want = {r.doc_id: r.taken for r in mix_sizes(df).collect()}
    mixed = mix_documents(df)
    assert mixed.columns == df.columns
    got = Counter()
    for r in mixed.collect():
        got[r.doc_id] += len((r.text or "").split())
    assert all(got[i] == n for i, n in want.items())
    assert mix_documents(frame(spark, [])).count() == 0 and mix_sizes(frame(spark, [])).count() == 0
