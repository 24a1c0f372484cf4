"""Texts in batches of about equal bytes, and a memory of what was worked out for words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

SPACE = re.compile(rb"[ \t-\r]")


def parts(text: bytes, most: int) -> Iterator[bytes]:
    """A text in parts of about ``most`` bytes, cut before white space only; a longer word stays whole."""
    start = 0
    while len(text) - start > most:
        space = SPACE.search(text, start + most)
        if not space:
            break
        yield text[start : space.start()]
        start = space.start()
    yield text[start:] if start else text


def balanced(texts: pa.Array, most: int) -> Iterator[list[tuple[int, bytes]]]:
    """Batches of (row number, text or part of it), each of about ``most`` bytes; NULL counts as empty."""
    batch, size = [], 0
    for row, text in enumerate(texts.cast(pa.binary())):
        for part in parts(text.as_py() or b"", most):
            batch.append((row, part))
            size += len(part)
            if size >= most:
                yield batch
                batch, size = [], 0
    if batch:
        yield batch


class Memory:
    """Values of keys, for as long as the keys keep coming up.

    When about ``most`` bytes are full, keys that did not come up since the
    last time it was full are forgotten.  Frequent ones stay.
    """

    ENTRY = 120  # bytes an entry takes besides its key

    def __init__(self, most: int):
        self.most, self.taken = most, 0
        self.held: dict = {}
        self.before: dict = {}

    def learn(self, keys: set, work_out: Callable[[list], Iterable]) -> dict:
        """A table with the values of all ``keys`` (and others); ``work_out`` gives those of unknown ones."""
        if self.taken > self.most:
            self.before, self.held, self.taken = self.held, {}, 0
        held, before = self.held, self.before
        new = keys.difference(held)
        unknown = [k for k in new if k not in before]
        held.update((k, before[k]) for k in new if k in before)
        held.update(zip(unknown, work_out(unknown), strict=True))
        self.taken += sum(map(len, new)) + self.ENTRY * len(new)
        return held
