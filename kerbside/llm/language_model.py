"""Log-bilinear language model for scoring texts.

The vocabulary grows with the corpus: every word seen at least ``RARE`` times
has vectors of its own, as one of the last words, as an earlier word and as the
next word.  The model predicts a word in two steps, both from the context: the
word's class, then the word among those of its class.  The most frequent words
are classes of their own, and classes grow with the rank of their words up to
``MOST`` words.  All rare and unknown words are one last class; a word's share
in it comes from counts over the whole corpus.  The probabilities of all known
words and of one unknown word add up to 1 at every place.

Context vectors of the last three words and the mean of all earlier words of
the document are added up, and their products with the output vectors give the
scores.  Training by noise-contrastive estimation only compares the true class
and word with sampled ones; scoring normalises over all classes and all words
of the class.  All are matrix products over many words.

Training is spread over the cluster: each task passes over its documents from
the same start and Spark averages the results, each word's vectors weighted by
how often the task saw the word.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm import words
from kerbside.llm.storage import stored

STEPS = 16  # classes for each doubling of the rank
MOST = 1_024  # words of a class
FREQUENT = 1_000_000  # bounds the memory of a task, about 550 bytes a word
RARE = 8
LAST = 3
SIZE = 16
WIDTH = 3 * SIZE + 1  # of a row of the model's table
NOISE = 32
WORD_NOISE = 16
SIDE = 32  # words of a class that are compared with noise in one product
RATE = 0.1
BLOCK = 8_192
CHARS = 100_000
SCORED = 4  # times as many words are scored at once as are learned from: fewer, larger products
ROWS = 256  # rows of the model that are averaged together
CACHED = 1 << 17  # scores held at once, so that they stay in the processor's cache
CODE = (1 << 63) - 1
END = b"\n"  # no word: the end of a text


def code_of(word: bytes) -> int:
    """63-bit code of a word or the end."""
    return xxhash.xxh3_64_intdigest(word) & CODE


def kind_of(word: bytes) -> int:
    """0 for an ASCII word, else 1 to 16 by its first other character."""
    return 0 if word.isascii() else 1 + next(ord(c) for c in word.decode("utf-8", "replace") if ord(c) > 127) % 16


def lowered(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case, and the end."""
    return [*(text.encode("utf-8").lower().split() if text else ()), END]


@dataclass
class Vocabulary:
    """Counts that every task needs; its size is bounded by ``FREQUENT``.

    Words are numbered class by class.  The number after the last word, and the
    last class, stand for all rare words.
    """

    code: np.ndarray  # of the frequent words
    count: np.ndarray
    cls: np.ndarray  # of each number
    first: np.ndarray  # number of each class's first word, and the end
    total: int  # training tokens
    types: int  # distinct ones
    few: np.ndarray  # rare types seen 1 to 5 times
    tail: int  # tokens of rare words

    def counts(self) -> np.ndarray:
        """Training tokens of each number."""
        return np.append(self.count, self.tail)


def in_classes(kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of words, given by falling count, that puts classes together, and the first place of each class.

    Words of like rank and script share a class.
    """
    rank = np.arange(len(kind))
    doubling = np.frexp(rank + 1.0)[1] - 1
    order = np.lexsort((rank, kind, doubling))
    size = np.clip(2**doubling // STEPS, 1, MOST)
    return order, np.flatnonzero((rank + 1 - 2**doubling) % size == 0)


class Numbers(dict):
    """Number of each frequent word, or -1 - code for any other; bounded memory."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.order = np.argsort(vocabulary.code).astype(np.int32)
        self.codes = array("q", vocabulary.code[self.order].tobytes())

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 300_000:
            self.clear()
        code = code_of(word)
        at = bisect_left(self.codes, code)
        out = self[word] = int(self.order[at]) if at < len(self.codes) and self.codes[at] == code else -1 - code
        return out


def _counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words and how often this task saw them, in portions of bounded size."""
    seen: dict[bytes, int] = {}
    for part in words.slices(frames):
        for text in part["text"]:
            for word in lowered(text):
                seen[word] = seen.get(word, 0) + 1
        if len(seen) > 400_000:
            yield _count_rows(seen)
            seen = {}
    if seen:
        yield _count_rows(seen)


def _count_rows(seen: dict[bytes, int]) -> pd.DataFrame:
    return pd.DataFrame({"code": [code_of(w) for w in seen], "kind": [kind_of(w) for w in seen], "n": list(seen.values())})


def count_words(docs: DataFrame) -> DataFrame:
    """``code``, ``kind`` and count ``n`` of every distinct token of the texts, stored."""
    found = docs.select("text").mapInPandas(_counts, "code long, kind int, n long")
    return stored(found.groupBy("code").agg(F.min("kind").alias("kind"), F.sum("n").alias("n")))


def vocabulary(counts: DataFrame, frequent: int = FREQUENT) -> Vocabulary:
    """The frequent words with their classes, and what the rare ones add up to."""
    top = counts.filter(F.col("n") >= RARE).orderBy(F.desc("n"), "code").limit(frequent).toArrow().to_pandas()
    rare = counts
    if len(top):
        least, last = int(top["n"].iloc[-1]), int(top["code"].iloc[-1])
        rare = counts.filter((F.col("n") < least) | ((F.col("n") == least) & (F.col("code") > last)))
    sums = [F.sum((F.col("n") == k).cast("long")).alias(f"n{k}") for k in range(1, 6)]
    every = counts.agg(F.sum("n").alias("total"), F.count("*").alias("types")).first()
    low = rare.agg(F.sum("n").alias("tail"), *sums).first()
    order, first = in_classes(top["kind"].to_numpy(np.int64))
    top = top.iloc[order]
    first = np.append(first, [len(top), len(top) + 1])
    return Vocabulary(
        top["code"].to_numpy(np.int64), top["n"].to_numpy(np.int64), np.repeat(np.arange(len(first) - 1), np.diff(first)), first,
        every["total"] or 0, every["types"], np.array([low[f"n{k}"] or 0 for k in range(1, 6)]), low["tail"] or 0,
    )


@dataclass
class Model:
    """Vectors of the words: as one of the last words, as an earlier word, and as the next word.

    ``out`` and ``bias`` hold the words and then the classes.
    """

    near: np.ndarray
    far: np.ndarray
    out: np.ndarray
    place: np.ndarray  # weight of each dimension for each of the last words
    bias: np.ndarray

    @cached_property
    def ends(self) -> np.ndarray:
        """``out`` with the biases as a last column; for models that no longer change."""
        return np.hstack([self.out, self.bias[:, None]])

    @cached_property
    def longest(self) -> float:
        """Largest squared length of a row of ``ends``."""
        return float(np.einsum("ij,ij->i", self.ends, self.ends).max())


def log_shares(v: Vocabulary) -> np.ndarray:
    """Log of each word's share of its class, then of each class's share of all words."""
    n = v.counts() + 0.5
    sums = np.add.reduceat(n, v.first[:-1])
    return np.log(np.append(n / sums[v.cls], sums / sums.sum())).astype(np.float32)


def start_rows(v: Vocabulary) -> Iterator[np.ndarray]:
    """The table before training, ``ROWS`` rows at a time: frequencies as biases and small random vectors.

    A row has the vectors of a word, class or place: near, far, out and the
    bias.  Words and classes are numbered as in ``out``; the places come last.
    """
    rng, shares = np.random.default_rng(17), log_shares(v)
    n, places = len(v.cls), len(shares)
    for a in range(0, places + LAST, ROWS):
        x = np.zeros((min(ROWS, places + LAST - a), WIDTH), np.float32)
        x[:, :-1] = rng.standard_normal((len(x), WIDTH - 1), np.float32) * np.float32(0.1)
        x[max(0, n - a) :, : 2 * SIZE] = 0
        x[: max(0, places - a), -1] = shares[a : a + ROWS]
        x[max(0, places - a) :] = [1] * SIZE + [0] * (WIDTH - SIZE)
        yield x


def moved(v: Vocabulary, change: np.ndarray | None) -> tuple[np.ndarray, Model]:
    """The start of training and a change of it, which takes half the space in half precision: the table and its parts."""
    x, n = np.empty((len(v.cls) + len(v.first) - 1 + LAST, WIDTH), np.float32), len(v.cls)
    for i, rows in enumerate(start_rows(v)):
        x[i * ROWS : i * ROWS + len(rows)] = rows
    if change is not None:
        x += change
    return x, Model(x[:n, :SIZE], x[:n, SIZE : 2 * SIZE], x[:-LAST, 2 * SIZE : -1], x[-LAST:, :SIZE], x[:-LAST, -1])


def start(v: Vocabulary) -> Model:
    """The model before training."""
    return moved(v, None)[1]


class Context:
    """Context vectors of a run of words; ``begin`` holds where each text begins."""

    def __init__(self, model: Model, number: np.ndarray, begin: np.ndarray):
        n = len(number)
        self.model = model
        first = np.repeat(begin, np.diff(np.append(begin, n)))
        self.last = np.repeat(np.append(begin[1:], n), np.diff(np.append(begin, n))) - 1
        self.at = np.arange(n) - first
        self.earlier = np.maximum(self.at, 1).astype(np.float32)[:, None]
        vectors = model.near[number]
        self.shifted = []
        for i in range(1, LAST + 1):
            x = np.zeros_like(vectors)
            x[i:] = vectors[:-i]
            x[self.at < i] = 0
            self.shifted.append(x)
        far = model.far[number]
        before = np.cumsum(far, 0)
        before -= far
        self.vector = (before - before[first]) / self.earlier
        for x, weight in zip(self.shifted, model.place):
            self.vector += x * weight

    def gradients(self, g: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """From gradients of the vectors: those of ``near`` and ``far`` for each word, and of ``place``."""
        near = np.zeros_like(g)
        for i, weight in enumerate(self.model.place, 1):
            x = g[i:] * weight
            x[self.at[i:] < i] = 0
            near[:-i] += x
        x = g / self.earlier
        x[self.at == 0] = 0
        sums = np.cumsum(x, 0)
        far = sums[self.last] - sums
        return near, far, np.stack([(x * g).sum(0) for x in self.shifted])


def _logistic(x: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-x)), in the place of ``x``."""
    np.clip(x, -30, 30, out=x)
    np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


class Trainer:
    """Noise-contrastive training of a model in its place, with steps that shrink as a parameter's gradients add up."""

    def __init__(self, model: Model, v: Vocabulary, rate: float = RATE):
        self.model, self.v, self.rate = model, v, rate
        self.squares = {name: np.ones(x.shape, np.float32) for name, x in vars(model).items()}
        self.times = np.zeros(len(model.out), np.int64)  # how often each word and class came
        self.upto = np.append(0, np.cumsum(v.counts() + 0.5))  # noise is drawn by count
        self.log_shares = log_shares(v)
        self.rng = np.random.default_rng(23)

    def step(self, name: str, at, g: np.ndarray) -> None:
        """Move the rows ``at`` of one of the model's arrays against their gradients."""
        s = self.squares[name][at] + g**2
        self.squares[name][at] = s
        getattr(self.model, name)[at] -= self.rate * g / np.sqrt(s)

    def contrast(self, q: np.ndarray, true: np.ndarray, noise: np.ndarray, g: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compare true rows of ``out`` with noise; adds to the gradients ``g`` of ``q``, returns those of the scores."""
        m, out = self.model, self.model.out[noise]
        less = np.float32(np.log(len(noise)))
        chance = _logistic(q @ out.T + (m.bias[noise] - self.log_shares[noise] - less))
        own = m.out[true]
        miss = _logistic(np.einsum("ij,ij->i", q, own) + (m.bias[true] - self.log_shares[true] - less)) - 1
        g += chance @ out
        g += miss[:, None] * own
        return chance, miss

    def contrast_within(
        self, q: np.ndarray, true: np.ndarray, begin: np.ndarray, several: np.ndarray, noise: np.ndarray, g: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare true words with noise of their own class; ``begin`` holds where each class begins, and the end.

        Only classes of ``several`` words take part.  Their words are dealt into
        blocks of ``SIDE`` places, so a few products serve all classes.  Adds to
        ``g``, returns the gradients of the true words' scores and those of the noise.
        """
        m, less = self.model, np.float32(np.log(WORD_NOISE))
        own = m.out[true]
        miss = _logistic(np.einsum("ij,ij->i", q, own) + (m.bias[true] - self.log_shares[true] - less)) - 1
        miss *= np.repeat(several, np.diff(begin))
        g += miss[:, None] * own

        start, end, noise = begin[:-1][several], begin[1:][several], noise[several]
        if not len(start):
            return miss, np.zeros((0, SIZE + 1), np.float32)
        blocks = -(-(end - start) // SIDE)
        first = np.cumsum(blocks) - blocks
        of = np.repeat(np.arange(len(start)), blocks)
        at = (start[of] + SIDE * (np.arange(len(of)) - first[of]))[:, None] + np.arange(SIDE)
        there = at < end[of, None]
        x = np.ones((*at.shape, SIZE + 1), np.float32)  # a last column of ones adds up the biases' gradients
        x[..., :-1] = q[np.minimum(at, len(q) - 1)]
        out = m.out[noise][of]
        chance = x[..., :-1] @ out.transpose(0, 2, 1)
        chance += (m.bias[noise] - self.log_shares[noise] - less)[of, None]
        chance = _logistic(chance)
        chance *= there[..., None]
        g[at[there]] += (chance @ out)[there]
        return miss, np.add.reduceat(chance.transpose(0, 2, 1) @ x, first).reshape(-1, SIZE + 1)

    def learn(self, number: np.ndarray, begin: np.ndarray) -> None:
        """One step over a run of words."""
        v, upto, words_ = self.v, self.upto, len(self.v.cls)
        context = Context(self.model, number, begin)
        order = np.argsort(number, kind="stable")  # classes and words together
        sorted_, q = number[order], context.vector[order]
        cls = v.cls[sorted_]
        ids, at = np.unique(sorted_, return_index=True)
        classes, class_at = np.unique(cls, return_index=True)
        low, high = upto[v.first[:-1]], upto[v.first[1:]]
        g = np.zeros_like(q)

        noise = words_ + np.searchsorted(high, self.rng.random(NOISE) * upto[-1], "right")
        chance, miss = self.contrast(q, words_ + cls, noise, g)
        rows, changes = [words_ + classes, noise], [_with_bias(q, miss, class_at), _noise_sums(q, chance)]

        draws = self.rng.random((len(classes), WORD_NOISE))
        noise = np.searchsorted(upto, low[classes, None] + draws * (high - low)[classes, None], "right") - 1
        noise = np.clip(noise, v.first[classes, None], v.first[classes + 1, None] - 1)
        several = v.first[classes + 1] - v.first[classes] > 1
        word_miss, noise_changes = self.contrast_within(q, sorted_, np.append(class_at, len(q)), several, noise, g)
        rows.append(noise[several].ravel())
        changes.append(noise_changes)
        rows.append(ids)
        changes.append(_with_bias(q, word_miss, at))

        back = np.empty_like(g)
        back[order] = g
        near, far, place = context.gradients(back)
        self.step("near", ids, np.add.reduceat(near[order], at))
        self.step("far", ids, np.add.reduceat(far[order], at))
        self.step("place", slice(None), place / np.sqrt(len(q)))
        every = np.concatenate(rows)
        by_row = np.argsort(every, kind="stable")
        ids_out, at_out = np.unique(every[by_row], return_index=True)
        sums = np.add.reduceat(np.concatenate(changes)[by_row], at_out)
        self.step("out", ids_out, sums[:, :-1])
        self.step("bias", ids_out, sums[:, -1])
        self.times[ids] += np.diff(np.append(at, len(q)))
        self.times[words_ + classes] += np.diff(np.append(class_at, len(q)))


def _with_bias(q: np.ndarray, miss: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Gradients of the output vectors and biases of the true rows, which begin at ``at``."""
    return np.add.reduceat(np.hstack([miss[:, None] * q, miss[:, None]]), at)


def _noise_sums(q: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """The same of the noise."""
    return np.hstack([chance.T @ q, chance.sum(0)[:, None]])


def _log_sums(vectors: np.ndarray, out: np.ndarray, safe: bool) -> np.ndarray:
    """Log of the sum of exp(score) over the rows of ``out`` for each vector; ``safe`` if exp can't overflow."""
    space, ones = np.empty(len(vectors), np.float32), np.ones(len(out), np.float32)
    vectors = vectors * np.float32(1 / np.log(2))  # powers of two take less time than those of e
    size = max(1, CACHED // len(out))
    for a in range(0, len(vectors), size):
        scores = vectors[a : a + size] @ out.T
        top = 0 if safe else scores.max(1)
        if not safe:
            scores -= top[:, None]
        space[a : a + size] = np.log2(np.exp2(scores, out=scores) @ ones) + top
    space *= np.float32(np.log(2))
    return space


def log_probabilities(model: Model, v: Vocabulary, number: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Natural log of each word's probability; of a rare word, that of any rare word."""
    # A last column of ones adds the biases within the product.
    order = np.argsort(number, kind="stable")
    sorted_ = number[order]
    cls, words_ = v.cls[sorted_], len(v.cls)
    vectors = np.hstack([Context(model, number, begin).vector[order], np.ones((len(number), 1), np.float32)])
    out = model.ends
    # No score exceeds the product of the longest vectors; exp in single precision holds up to 88.
    safe = np.einsum("ij,ij->i", vectors, vectors).max(initial=0) * model.longest < 80**2
    logs = np.einsum("ij,ij->i", vectors, out[words_ + cls]) - _log_sums(vectors, out[words_:], safe)
    classes, at = np.unique(cls, return_index=True)
    for c, a, b in zip(classes, at, np.append(at[1:], len(cls))):
        if v.first[c + 1] - v.first[c] > 1:
            logs[a:b] += np.einsum("ij,ij->i", vectors[a:b], out[sorted_[a:b]])
            logs[a:b] -= _log_sums(vectors[a:b], out[v.first[c] : v.first[c + 1]], safe)
    back = np.empty_like(logs)
    back[order] = logs
    return back


def _batches(frames, numbers: Numbers, chars: int = CHARS) -> Iterator[tuple]:
    """Rows, their word counts, numbers of all words (rare ones as in ``Numbers``, then all alike), and the begins of texts.

    Long texts begin anew each block.
    """
    for part in words.slices(frames, chars=chars):
        tokens = [lowered(t) for t in part["text"]]
        counts = np.array([len(t) for t in tokens])
        every = np.fromiter(map(numbers.__getitem__, chain.from_iterable(tokens)), np.int64, counts.sum())
        number = np.where(every < 0, len(numbers.codes), every)
        begin = np.concatenate([np.arange(e - c, e, BLOCK) for e, c in zip(np.cumsum(counts), counts)])
        yield part, counts, every, number, begin


def _runs(number: np.ndarray, begin: np.ndarray, most: int = 2 * BLOCK) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same words in portions of about ``most`` words or fewer, cut where texts or blocks begin."""
    n, a = len(number), 0
    ends = np.append(begin[1:], n)
    while a < len(begin):
        b = max(a + 1, int(np.searchsorted(ends, begin[a] + most, "right")))
        yield number[begin[a] : ends[b - 1]], begin[a:b] - begin[a]
        a = b


def _train(state):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v, change = state.value
        x, model = moved(v, change)
        numbers, trainer = Numbers(v), Trainer(model, v)
        for _, _, _, number, begin in _batches(frames, numbers):
            for part in _runs(number, begin):
                trainer.learn(*part)
        times = np.append(trainer.times, np.full(LAST, trainer.times[len(v.cls) :].sum()))
        out = []
        for block, before in enumerate(start_rows(v)):
            here = slice(block * ROWS, block * ROWS + len(before))
            at = np.flatnonzero(times[here])
            if len(at):
                out.append((block, at.tobytes(), times[here][at].tobytes(), (x[here] - before)[at].astype(np.float16).tobytes()))
            if len(out) == 256:
                yield pd.DataFrame(out, columns=["block", "at", "times", "x"])
                out = []
        if out:
            yield pd.DataFrame(out, columns=["block", "at", "times", "x"])

    return run


def _mean(frame: pd.DataFrame) -> pd.DataFrame:
    """Average of one block of rows over the tasks, weighted by how often each saw the row's word."""
    block = int(frame["block"].iloc[0])
    sums, total = np.zeros((ROWS, WIDTH)), np.zeros(ROWS)
    for at, times, x in zip(frame["at"], frame["times"], frame["x"]):
        at, times = np.frombuffer(at, np.int64), np.frombuffer(times, np.int64)
        sums[at] += np.frombuffer(x, np.float16).reshape(len(at), -1) * times[:, None].astype(np.float64)
        total[at] += times
    return pd.DataFrame({"block": [block], "x": [(sums / np.maximum(total, 1)[:, None]).astype(np.float16).tobytes()]})


def fit_language_model(docs: DataFrame, v: Vocabulary) -> np.ndarray | None:
    """Train on every text of ``docs``: first a pass over about a sixteenth of them to agree on a start, then all.

    Returns what training changed, for ``moved``.
    """
    spark, change = docs.sparkSession, None
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    warm = docs.filter(F.pmod(F.xxhash64("text"), F.lit(16)) == 0)
    rows = len(v.cls) + len(v.first) - 1 + LAST
    for part in (warm, docs):
        state = spark.sparkContext.broadcast((v, change))
        parts = part.select("text").coalesce(tasks).mapInPandas(_train(state), "block long, at binary, times binary, x binary")
        means = parts.groupBy("block").applyInPandas(_mean, "block long, x binary").toArrow().to_pandas()
        state.destroy()
        after = np.zeros((-(-rows // ROWS) * ROWS, WIDTH), np.float16)
        if change is not None:
            after[:rows] = change
        for block, x in zip(means["block"], means["x"]):
            x = np.frombuffer(x, np.float16).reshape(ROWS, -1)
            here = after[block * ROWS : (block + 1) * ROWS]
            here[:] = np.where(x.any(1)[:, None], x, here)  # words that no task saw stay as they were
        change = after[:rows]
    return change


def _score(state):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v, change = state.value
        _, model = moved(v, change)
        numbers = Numbers(v)
        space = np.log10(v.total + v.types + 1)
        base = np.append(np.log10(v.count + 1.0), 0)
        for part, counts, every, number, begin in _batches(frames, numbers, SCORED * CHARS):
            runs = _runs(number, begin, 2 * SCORED * BLOCK)
            logs = np.concatenate([log_probabilities(model, v, *r) for r in runs]) / np.log(10)
            starts = np.cumsum(counts) - counts
            rare = [np.unique(-1 - x[x < 0], return_counts=True) for x in np.split(every, starts[1:])]
            yield pd.DataFrame(
                {
                    "row": part["row"],
                    "doc_id": part["doc_id"],
                    "n_tokens": counts,
                    "n_frequent": np.add.reduceat((every >= 0).astype(np.int64), starts),
                    "base": np.add.reduceat(base[number], starts) - counts * space,
                    "score": np.add.reduceat(logs, starts, dtype=np.float64),
                    "codes": [r[0] for r in rare],
                    "times": [r[1] for r in rare],
                }
            )

    return run


def rare_shares(v: Vocabulary) -> tuple[float, list[float], float]:
    """log10 shares within the class of rare words: of an unknown word, of one seen 1 to 4 times, and of one occurrence beyond.

    What words seen k+1 times hold is the best guess for those seen k times:
    had one of its occurrences been left out, such a word would be among them.
    """
    few = v.few.astype(float)
    mass = [few[0] + 1, *((k + 1) * few[k] + 1 for k in range(1, 5))]  # unknown, then seen 1 to 4 times
    above = max(0.0, v.tail - sum(k * few[k - 1] for k in range(1, 5)))
    space = sum(mass) + above
    return (
        float(np.log10(mass[0] / space)),
        [float(np.log10(mass[k] / space / max(few[k - 1], 1))) for k in range(1, 5)],
        float(-np.log10(space)),
    )


def score_texts(docs: DataFrame, counts: DataFrame, v: Vocabulary, change: np.ndarray | None) -> DataFrame:
    """Log10 probability of every text, under the model and under add-one word counts.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens
    seen in training), ``base_score`` and ``score``, one row per input row.
    NULL and empty texts have one token, the end.
    """
    state = docs.sparkSession.sparkContext.broadcast((v, change))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string"), "text")
    parts = stored(
        rows.mapInPandas(
            _score(state),
            "row long, doc_id string, n_tokens long, n_frequent long, base double, score double, codes array<long>, times array<long>",
        )
    )
    unknown, few, beyond = rare_shares(v)
    n = F.coalesce("n", F.lit(0))
    share = F.when(n == 0, unknown)
    for k, x in enumerate(few, 1):
        share = share.when(n == k, x)
    rare = (
        parts.select("row", F.explode(F.arrays_zip("codes", "times")).alias("r"))
        .select("row", F.col("r.codes").alias("code"), F.col("r.times").alias("times"))
        .join(counts.select("code", "n"), on="code", how="left")
        .groupBy("row")
        .agg(
            F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("known"),
            F.sum(F.col("times") * F.log10(n + 1.0)).alias("rare_base"),
            F.sum(F.col("times") * share.otherwise(F.log10(n.cast("double")) + beyond)).alias("rare_score"),
        )
    )
    zero = F.lit(0)
    return parts.drop("codes", "times").join(rare, on="row", how="left").select(
        F.col("doc_id").cast("long"),  # text until here, because pandas rounds large numbers beside missing ones
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("known", zero)).alias("n_known"),
        (F.col("base") + F.coalesce("rare_base", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", zero)).alias("score"),
    )
