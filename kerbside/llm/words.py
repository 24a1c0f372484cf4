"""Words, their 64-bit codes and word n-grams, for whole batches of texts at once.

A word is a run of characters other than the space and the ASCII controls tab
to carriage return.  A batch is held as one array of codes with the number of
words of each text, so numpy works on thousands of texts per call.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)


def split(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8 (bytes.split cuts at exactly those six characters)."""
    return text.encode("utf-8").split() if text else []


class WordCodes(dict):
    """64-bit hash of each word; a bounded memory of the words seen lately."""

    def __init__(self, most: int = 300_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code


def encode(texts, codes: WordCodes) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words of the texts in a row, and the number of words of each text."""
    parts, counts = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = split(text)
        counts[i] = len(words)
        parts.append(np.fromiter(map(codes.__getitem__, words), np.uint64, len(words)))
    return (np.concatenate(parts) if parts else np.zeros(0, np.uint64)), counts


def mix(h: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * MIX
    return h ^ (h >> np.uint64(31))


def rolling(codes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n codes from each position on (positions with fewer left are not in it)."""
    if len(codes) < n:
        return np.zeros(0, np.uint64)
    out, done, block, width = None, 0, codes, 1
    while True:  # doubling: the hash of 2w codes from two of w codes
        shift = np.uint64(pow(int(BASE), width, 1 << 64))
        if n & width:
            if out is None:
                out = block
            else:
                size = min(len(out), len(block) - done)
                out = out[:size] * shift + block[done : done + size]
            done += width
        if done == n:
            return mix(out[: len(codes) - n + 1])
        block = block[: len(block) - width] * shift + block[width:]
        width *= 2


def ngrams(codes: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of each text and how many each text has.

    A text of one to n-1 words has one n-gram, all its words; an empty text has none.
    """
    ends = np.cumsum(counts)
    starts = ends - counts
    per_text = np.where(counts >= n, counts - n + 1, (counts > 0).astype(np.int64))
    out = np.zeros(per_text.sum(), np.uint64)
    at = np.cumsum(per_text) - per_text
    long = counts >= n
    if long.any():
        grams = rolling(codes, n)
        size = per_text[long]
        offset = np.repeat(starts[long] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        place = np.repeat(at[long] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        out[place] = grams[offset]
    for i in np.flatnonzero((counts > 0) & ~long):
        out[at[i]] = rolling(codes[starts[i] : ends[i]], int(counts[i]))[0] ^ np.uint64(counts[i])
    return out, per_text


def exact_ids(df: DataFrame, name: str = "doc_id", dtype: str = "string") -> DataFrame:
    """``df`` with its id column as text, for the way through pandas, which rounds large numbers beside missing ones.

    With the type ``long``, text becomes numbers again.
    """
    return df.withColumn(name, F.col(name).cast(dtype))


def slices(frames: Iterator[pd.DataFrame], column: str = "text", chars: int = 1_000_000) -> Iterator[pd.DataFrame]:
    """The same rows in frames of about so many characters, which bounds the memory of a task."""
    for frame in frames:
        if len(frame):
            size = frame[column].str.len().fillna(0).to_numpy(np.float64)
            part = (np.cumsum(size) // chars).astype(np.int64)
            cuts = np.flatnonzero(np.diff(part)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(frame)]):
                yield frame.iloc[a:b]
