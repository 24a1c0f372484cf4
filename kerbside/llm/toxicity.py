"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, the machine learns a short vector for each, and
the products of two terms' vectors add to the score.  It so learns pairs, such
as an insult together with the mention of a group, that additive weights miss.

Terms are the lower-case words without surrounding punctuation and their
beginnings of four and five characters, which catch inflected forms.  They are
hashed; the model keeps the hashes that tell the labels apart best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm import words
from kerbside.llm.storage import stored

BITS = 20
PUNCTUATION = b".,;:!?\"'()[]{}<>|*_-/\\#%&$"


def terms(word: bytes) -> list[int]:
    """Hashed terms of a word."""
    text = word.strip(PUNCTUATION).decode("utf-8", "ignore").lower()
    parts = {text, *(f"{text[:n]}-" for n in (4, 5) if len(text) >= n)} if text else ()
    return [xxhash.xxh3_64_intdigest(p) >> (64 - BITS) for p in parts]


class Terms(dict):
    """Terms of each word, all or those of ``wanted`` under their number there; bounded memory."""

    def __init__(self, wanted: dict[int, int] | None = None):
        super().__init__()
        self.wanted = wanted

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= 300_000:
            self.clear()
        found = terms(word)
        if self.wanted is not None:
            found = [self.wanted[t] for t in found if t in self.wanted]
        self[word] = out = tuple(found)
        return out

    def of(self, text: str | None) -> np.ndarray:
        """Distinct terms of a text."""
        own = set().union(*map(self.__getitem__, set(words.split(text))))
        return np.fromiter(own, np.int32, len(own))


@dataclass
class Machine:
    """Weights of a fitted factorization machine; ``number`` maps a hashed term to its row."""

    number: dict[int, int]
    bias: float
    weight: np.ndarray
    factors: np.ndarray

    def score(self, found: np.ndarray) -> float:
        """Probability of label 1 for a text with these terms."""
        v = self.factors[found]
        pairs = 0.5 * float((v.sum(0) ** 2 - (v**2).sum(0)).sum())
        margin = self.bias + float(self.weight[found].sum()) + pairs
        return 1 / (1 + float(np.exp(-np.clip(margin, -30, 30))))


def fit(texts: list[np.ndarray], labels: np.ndarray, number: dict[int, int], rank: int = 8) -> Machine:
    """Fit the machine on labelled texts, each given by the numbers of its terms."""
    labels = labels.astype(np.float32)
    n, n1 = len(labels), float(labels.sum())
    if not 0 < n1 < n:  # one label only: a constant
        return Machine({}, float(np.log((n1 + 0.5) / (n - n1 + 0.5))), np.zeros(0), np.zeros((0, rank)))
    x = np.zeros((n, max(1, len(number))), np.float32)
    for row, found in zip(x, texts):
        row[found] = 1

    rng = np.random.default_rng(3)
    params = [np.array([np.log(n1 / (n - n1))]), np.zeros(x.shape[1]), rng.normal(0, 0.05, (x.shape[1], rank))]
    params = [p.astype(np.float32) for p in params]
    seen = [np.full_like(p, 1e-3) for p in params]
    batches = max(1, n // 64)
    for _ in range(max(40, 3_000 // batches)):
        for part in np.array_split(rng.permutation(n), batches):
            xb = x[part]
            sums = xb @ params[2]
            margin = params[0] + xb @ params[1] + 0.5 * ((sums**2).sum(1) - xb @ (params[2] ** 2).sum(1))
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[part]) / len(part)
            used = xb.T @ error
            steps = [error.sum(keepdims=True), used + 1e-5 * params[1], (xb * error[:, None]).T @ sums - used[:, None] * params[2] + 1e-5 * params[2]]
            for p, s, g in zip(params, seen, steps):
                s += g**2
                p -= 0.1 * g / np.sqrt(s)
    return Machine(number, float(params[0][0]), params[1], params[2])


def _term_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of this task that hold each term, by label; term -1 counts all texts."""
    found, counts, every = Terms(), np.zeros((2, 1 << BITS), np.int32), [0, 0]
    for part in words.slices(frames):
        for text, label in zip(part["text"], part["label"]):
            counts[label, found.of(text)] += 1
            every[label] += 1
    at = np.flatnonzero(counts.any(0))
    yield pd.DataFrame({"term": [-1, *at], "with_0": [every[0], *counts[0, at]], "with_1": [every[1], *counts[1, at]]})


def _term_rows(number: dict[int, int]):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Terms(number)
        for part in words.slices(frames):
            yield pd.DataFrame({"label": part["label"], "terms": [found.of(t).tobytes() for t in part["text"]]})

    return run


def telling_terms(counts: DataFrame, n0: int, n1: int, kept: int, least: float) -> list[int]:
    """The terms that say most about the label, by log-likelihood gain over its overall share."""
    a, b = F.col("with_1") + 0.5, F.col("with_0") + 0.5
    share, overall = a / (a + b), n1 / (n0 + n1)
    gain = (F.col("with_0") + F.col("with_1")) * (share * F.log(share / overall) + (1 - share) * F.log((1 - share) / (1 - overall)))
    best = counts.filter((F.col("term") >= 0) & (F.col("with_0") + F.col("with_1") >= 3)).withColumn("gain", gain)
    return [r[0] for r in best.filter(F.col("gain") > least).orderBy(F.desc("gain"), "term").limit(kept).select("term").collect()]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = 20_000, kept: int = 1024, least: float = 4.0
) -> Machine:
    """Learn from the labelled rows of ``docs``.

    ``labels`` has ``doc_id`` and the column ``label`` of 0 and 1; rows without
    a label are left out, and repeated ones count once, with the highest label.
    About ``sample`` labelled documents are used, chosen by a hash of
    ``doc_id``.  The model has at most ``kept`` terms, each in three texts or
    more and with a log-likelihood gain above ``least``; only these reach the
    driver.
    """
    known = labels.groupBy("doc_id").agg(F.max(label).cast("int").alias("label")).filter("doc_id IS NOT NULL AND label IN (0, 1)")
    total = known.count()
    share = min(1.0, sample / total) if total else 1.0
    chosen = known.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), on="doc_id")
    counts = stored(
        rows.mapInPandas(_term_counts, "term int, with_0 long, with_1 long")
        .groupBy("term")
        .agg(F.sum("with_0").alias("with_0"), F.sum("with_1").alias("with_1"))
    )
    every = counts.filter("term = -1").first()
    n0, n1 = (every["with_0"], every["with_1"]) if every else (0, 0)
    terms_ = telling_terms(counts, n0, n1, kept, least) if n0 and n1 else []
    number = {t: i for i, t in enumerate(terms_)}
    found = rows.mapInPandas(_term_rows(number), "label int, terms binary").toPandas()
    return fit([np.frombuffer(t, np.int32) for t in found["terms"]], found["label"].to_numpy(), number)


def toxicity(docs: DataFrame, machine: Machine, text: str = "text") -> Column:
    """Score of each row's text as a column: the probability, from 0 to 1, that it is toxic.

    Texts without any known term, empty and NULL ones too, get the score of
    the bias alone.
    """
    model = docs.sparkSession.sparkContext.broadcast(machine)  # its size is bounded by the terms kept

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = Terms(model.value.number)
        for part in texts:
            yield pd.Series([model.value.score(found.of(t)) for t in part], dtype="float64")

    return score(text)
