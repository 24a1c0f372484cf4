"""Links and classes equal those of a brute-force comparison of all pairs."""

import random

from kerbside.llm.near_duplicates import choose_bands, ngram_jaccard_join
from tests.llm.texts import ODD, edited, frame, sentence


def grams(text):
    words = (text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(texts):
    sets = {t: grams(t) for t in texts if grams(t)}
    near = {a: {b for b in sets if b != a and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) - 1e-9} for a in sets}
    first, out = {}, []
    for t in sets:  # in order of the smallest doc_id
        if t not in first:
            todo, seen = [t], {t}
            while todo:
                for u in near[todo.pop()] - seen:
                    seen.add(u)
                    todo.append(u)
            low = min(texts.index(u) for u in seen)
            first.update(dict.fromkeys(seen, low))
    for i, t in enumerate(texts):
        out.append((i, first.get(t, i), len(near.get(t, ())), texts.count(t) if t in sets else 1))
    return out


def made_texts(seed=3):
    rng = random.Random(seed)
    texts = [sentence(rng, rng.choice([3, 12, 60, 200])) for _ in range(40)]
    for _ in range(6):
        base = sentence(rng, 150)
        texts += [base] * 3 + [edited(rng, base, rng.randrange(1, 5)) for _ in range(12)]
    texts += ODD
    rng.shuffle(texts)
    return texts


def test_equals_all_pairs(spark):
    texts = made_texts()
    for bounds in ({}, {"block_ngrams": 700}, {"block_texts": 3}):  # whole groups, and groups cut into many blocks
        got = ngram_jaccard_join(frame(spark, texts).withColumnRenamed("n_chars", "label"), **bounds)
        rows = sorted((r.doc_id, r.class_id, r.n_links, r.n_copies) for r in got.collect())
        assert rows == brute(texts)


def test_no_rows_and_rows_without_id(spark):
    assert ngram_jaccard_join(frame(spark, [])).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (None, None)], "doc_id long, text string")
    got = sorted(((r.doc_id or -1), r.class_id, r.n_copies) for r in ngram_jaccard_join(docs).collect() if r.text_key)
    assert got == [(-1, 4, 2), (4, 4, 2)]


def test_bands_reach_the_recall():
    for similarity in (0.5, 0.8, 0.95):
        bands, rows = choose_bands(similarity, 0.999)
        assert 1 - (1 - similarity**rows) ** bands >= 0.999 and bands * rows <= 256
