"""Numbers of tokens of texts, without their ids.

Arrow batches hold a fixed number of rows, whatever their length, so texts are
dealt out anew in batches of equal bytes, and long ones are cut at white space.
The tokenizer must never join characters across white space and must drop the
white space itself; then the counts of words add up to those of the text.  Each
word goes through the tokenizer once, in batches, and only its count is kept
and returned.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from kerbside.llm.batches import Memory, balanced

BATCH_BYTES = 1 << 20
MEMORY_BYTES = 96 << 20


class Counter:
    """Counts tokens with a tokenizer file, and remembers the counts of words."""

    def __init__(self, path: str, memory: int = MEMORY_BYTES):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if len(self.tokenizer.encode("a \n a", add_special_tokens=False)) != 2 * len(self.tokenizer.encode("a", add_special_tokens=False)):
            raise ValueError(f"{path} has tokens for white space, so its counts don't add up over words")
        self.known = Memory(memory)

    def _encode(self, words: list[bytes]) -> Iterator[int]:
        return map(len, self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False))

    def count(self, texts: pa.Array, batch: int = BATCH_BYTES) -> np.ndarray:
        """Number of tokens of each text."""
        totals = np.zeros(len(texts), np.int64)
        for part in balanced(texts, batch):
            words = [text.split() for _, text in part]
            lengths = self.known.learn(set().union(*words), self._encode)
            for (row, _), found in zip(part, words):
                totals[row] += sum(map(lengths.__getitem__, found))
        return totals


@functools.lru_cache(maxsize=1)
def _counter(path: str) -> Counter:
    """The counter of a Python worker, kept with its memory from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return Counter(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of a text as the tokenizer file ``tokenizer`` gives them, without added special tokens.

    Special tokens that stand in a text count as one each.  NULL, empty and
    blank texts have none.  Every executor must be able to read the file.
    """

    @F.arrow_udf(LongType())
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(_counter(tokenizer).count(texts))

    return count(text)
