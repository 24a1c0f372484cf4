"""Found items equal those of an exact search over all pairs."""

import random

from kerbside.llm.decontamination import contained_items
from tests.llm.test_near_duplicates import grams
from tests.llm.texts import ODD, edited, frame, sentence


def test_equals_exact_containment(spark):
    rng = random.Random(5)
    items = [sentence(rng, n) for n in (4, 5, 15, 17, 33, 40, 59, 120, 300)] + [None, "", "one"]
    items.append(items[3])  # a repeated item counts once
    docs = [sentence(rng, rng.choice([10, 100, 5_000])) for _ in range(30)] + ODD
    for item in items[1:9]:
        for changes in (0, 1):
            body = sentence(rng, rng.choice([0, 50, 20_000])).split(" ")
            at = rng.randrange(len(body) + 1)
            docs.append(" ".join([*body[:at], edited(rng, item, changes).upper(), *body[at:]]))
    docs.append(docs[-1])
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): round(r.containment, 6) for r in contained_items(frame(spark, docs), table).collect()}
    want = {}
    for i, d in enumerate(docs):
        have = grams((d or "").lower())
        for j, t in enumerate(items[:-1]):
            own = grams((t or "").lower())
            if 0 < len((t or "").split()) < 5:  # the item's words in a row, anywhere
                if f" {' '.join(t.lower().split())} " in f" {' '.join((d or '').lower().split())} ":
                    want[i, j] = 1.0
            elif own and len(own & have) >= 0.8 * len(own):
                want[i, j] = round(len(own & have) / len(own), 6)
    assert got == want and len(want) > 10


def test_items_shorter_than_an_ngram_inside_documents(spark):
    rng = random.Random(6)
    long = sentence(rng, 3_000)
    docs = [f"{long} The Blue whale {long}", f"{long} blue the whale", "the blue", "whale", f"{long} 昨天北京的天气非常好。", "天气好", f"x{long} plum"]
    items = [(0, "the blue whale"), (1, "plum"), (2, "北京的天气非常"), (3, "the blue whale sings")]
    found = contained_items(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [(0, 0, 1.0), (4, 2, 1.0), (6, 1, 1.0)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert contained_items(frame(spark, ["a b c d e f"]), none).count() == 0
    assert contained_items(frame(spark, []), some).count() == 0
