"""Held-out accuracy, on additive and on pairwise rules."""

import random

import pytest

from kerbside.llm.toxicity import fit_toxicity, toxicity
from tests.llm.texts import ODD, frame, sentence


@pytest.mark.parametrize("rule", ["any", "both"])
def test_held_out_accuracy(spark, rule):
    rng = random.Random(11)
    texts, labels = [], []
    for i in range(3_000):
        marks = [m for m in ("Badword!", "somegroup") if rng.random() < 0.4]  # made-up insult and group
        words = sentence(rng, rng.randrange(5, 60), 300).split(" ") + marks
        rng.shuffle(words)
        texts.append(" ".join(words))
        labels.append((i, int(bool(marks) if rule == "any" else len(marks) == 2)))
    docs = frame(spark, texts + ODD)
    table = spark.createDataFrame([r for r in labels if r[0] % 5] + [(1, None), (None, 1), (99_999, 1)], "doc_id long, toxic int")
    machine = fit_toxicity(docs, table)
    got = {r.doc_id: r.s for r in docs.select("doc_id", toxicity(docs, machine).alias("s")).collect()}
    assert len(got) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in got.values())
    held = [(got[i], y) for i, y in labels if i % 5 == 0]
    assert sum((s >= 0.5) == y for s, y in held) / len(held) > 0.97


def test_no_labels(spark):
    docs = frame(spark, ["a b", None])
    machine = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(toxicity(docs, machine)).count() == 2
