"""Probabilities are normalised, counts are exact, and held-out texts score better than under word counts."""

import math
import random
from collections import Counter

import numpy as np

from kerbside.llm import language_model as lm
from tests.llm.texts import ODD, frame, sentence

# Made-up grammar: the next word depends on the one before and on the text's "language".
def text(rng, n):
    lang, out = rng.choice("ab"), []
    for _ in range(n):
        step = len(out[-1]) if out else 0
        out.append(f"{lang}{'x' * ((step + rng.randrange(2)) % 7)}" if rng.random() < 0.9 else f"{lang}é{rng.randrange(900)}")
    return " ".join(out).upper()


def test_scores(spark):
    rng = random.Random(9)
    texts = [text(rng, rng.randrange(1, 200)) for _ in range(2_000)] + ODD
    docs = frame(spark, texts)
    training = docs.filter("doc_id % 7 != 2")
    counts = lm.count_words(training)
    v = lm.vocabulary(counts)
    rows = lm.score_texts(docs, counts, v, lm.fit_language_model(training, v)).collect()
    seen = Counter(w for i, t in enumerate(texts) if i % 7 != 2 for w in lm.lowered(t))
    n, types = sum(seen.values()), len(seen)
    assert (v.total, v.types) == (n, types) and len(rows) == len(texts)
    ours = base = 0
    for r in rows:
        words = lm.lowered(texts[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(words), sum(seen[w] > 0 for w in words))
        want = sum(math.log10((seen[w] + 1) / (n + types + 1)) for w in words)
        assert abs(r.base_score - want) < 1e-6 * len(words) and r.score < 0
        if r.doc_id % 7 == 2 and r.doc_id < 2_000:
            ours, base = ours + r.score, base + r.base_score
    assert ours > base + 0.2 * abs(base)


def test_all_outcomes_add_up_to_one(spark):
    rng = random.Random(2)
    docs = frame(spark, [f"{text(rng, 80)} {sentence(rng, 80, 500)}" for _ in range(200)])
    v = lm.vocabulary(counts := lm.count_words(docs))
    unknown, few, beyond = lm.rare_shares(v)
    rare = [r.n for r in counts.collect() if r.code not in set(v.code.tolist())]
    assert abs(10**unknown + sum(10 ** few[n - 1] if n < 5 else n * 10**beyond for n in rare) - 1) < 0.05
    model, before = lm.start(v), np.array([3, 5, 3, len(v.code), 0])
    every = [np.exp(lm.log_probabilities(model, v, np.append(before, w), np.array([0]))[-1]) for w in range(len(v.code) + 1)]
    assert len(every) > 400 and abs(sum(every) - 1) < 1e-5


def test_classes_are_bounded_and_hold_every_word():
    order, first = lm.in_classes(np.arange(100_000) % 3)
    assert sorted(order) == list(range(100_000)) and first[0] == 0
    assert np.diff(np.append(first, 100_000)).min() > 0 and np.diff(np.append(first, 100_000)).max() <= lm.MOST


def test_less_frequent_words_depend_on_their_context(spark):
    rng = random.Random(4)
    # Made-up topics of 100 words each, all about as frequent.
    topic = lambda t, n: [f"t{t}w{rng.randrange(100)}" for _ in range(n)]
    docs = frame(spark, [" ".join(topic(i % 10, 60)) for i in range(4_000)])
    v = lm.vocabulary(counts := lm.count_words(docs))
    top = Counter(w for r in docs.collect() for w in r.text.split()).most_common(300)
    a, b = ([w for w in topic(t, 300) if w not in dict(top)][:100] for t in (1, 2))
    mixed = [[x if i % 2 else y for i, (x, y) in enumerate(zip(*p))] for p in ((a, b), (b, a))]
    texts = frame(spark, [" ".join(x) for x in (a, b, *mixed)])
    score = {r.doc_id: r.score for r in lm.score_texts(texts, counts, v, lm.fit_language_model(docs, v)).collect()}
    assert score[0] + score[1] > score[2] + score[3] + 20


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    model = lm.Model(*(rng.normal(0, 0.5, s) for s in [(256, lm.SIZE)] * 3 + [(lm.LAST, lm.SIZE), 256]))
    cls, begin = rng.integers(0, 9, 30), np.array([0, 1, 12])
    g = rng.normal(size=(30, lm.SIZE))
    near, far, place = lm.Context(model, cls, begin).gradients(g)
    for array, got, at in ((model.near, near[cls == 4].sum(0), 4), (model.far, far[cls == 4].sum(0), 4), (model.place, place[1], 1)):
        for d in (0, 5):
            before = (lm.Context(model, cls, begin).vector * g).sum()
            array[at, d] += 1e-5
            assert abs(((lm.Context(model, cls, begin).vector * g).sum() - before) / 1e-5 - got[d]) < 1e-3


def test_noise_of_all_classes_is_compared_in_few_products(monkeypatch):
    rng = np.random.default_rng(5)
    # Made-up counts of 3,000 words in classes of 1 to 128, and a run with classes of 0 to hundreds of places.
    order, first = lm.in_classes(np.zeros(3_000, int))
    first, count = np.append(first, [3_000, 3_001]), np.arange(3_000, 0, -1) + 8
    cls = np.repeat(np.arange(len(first) - 1), np.diff(first))
    v = lm.Vocabulary(order, count, cls, first, int(count.sum()), 3_000, np.zeros(5, int), 9)
    trainer = lm.Trainer(lm.start(v), v)
    true = np.sort((3_001 * rng.random(2_000) ** 3).astype(int))
    classes, begin = np.unique(cls[true], return_index=True)
    several, begin = np.diff(first)[classes] > 1, np.append(begin, len(true))
    noise = first[classes, None] + rng.integers(0, np.diff(first)[classes, None], (len(classes), lm.WORD_NOISE))
    q = rng.normal(size=(len(true), lm.SIZE)).astype(np.float32)
    calls, once = [], lm._logistic
    monkeypatch.setattr(lm, "_logistic", lambda x: calls.append(1) or once(x))
    got = np.zeros_like(q)
    miss, sums = trainer.contrast_within(q, true, begin, several, noise, got)
    assert len(calls) == 2 and several.sum() > 50
    want, want_miss, want_sums = np.zeros_like(q), np.zeros(len(q)), []
    for a, b, n, more in zip(begin, begin[1:], noise, several):
        if more:
            chance, want_miss[a:b] = trainer.contrast(q[a:b], true[a:b], n, want[a:b])
            want_sums.append(lm._noise_sums(q[a:b], chance))
    assert np.allclose(got, want, atol=1e-4) and np.allclose(miss, want_miss, atol=1e-5)
    assert np.allclose(sums, np.concatenate(want_sums), atol=1e-3)


def test_no_rows(spark):
    none = frame(spark, [])
    v = lm.vocabulary(counts := lm.count_words(none))
    assert lm.score_texts(none, counts, v, lm.fit_language_model(none, v)).count() == 0
