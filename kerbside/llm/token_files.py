"""Token ids of a corpus as Parquet files that can be read in part.

Documents are laid out in ascending ``doc_id`` order, one file a range.  The ids
are a list column with dictionary encoding (two bytes an id or less before
compression); document numbers, counts and offsets are delta-encoded columns of
their own, so they can be read without the ids.  Small row groups and pages
with a page index let a reader skip to a few documents: filters on ``doc_id``
reach both.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import words
from kerbside.session import shared_dir

COLUMNS = "doc_id long, file_start long, n_tokens long, ids array<int>"
LAYOUT = {
    "compression": "zstd",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.dictionary.page.size": str(2 << 20),
    **{f"parquet.enable.dictionary#{c}": "false" for c in ("doc_id", "file_start", "n_tokens")},
}
#: Latin and Cyrillic letters, all of them letters to any version of Unicode.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ"
#: Where the tokenizer may split elsewhere than between pieces.
IRREGULAR = re.compile(f"[^{LETTERS}]")
ASCII = bytes(range(128))
BLANK = bytes.maketrans(b"\t\n\v\f\r", b"     ")
#: Kinds of UTF-8 bytes; in regular texts all bytes from 128 on belong to letters.
OTHER, LETTER, SPACE, BREAK = range(4)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = LETTER
KINDS[32] = SPACE
KINDS[9:14] = BREAK
#: Characters that stand for bytes in the vocabulary, but the line feed, which separates words here.
SYMBOLS = np.arange(256, dtype="<u2")
SYMBOLS[[*range(33), *range(127, 161), 173]] = range(256, 324)
SYMBOLS[10] = 10
WORDS_A_CALL = 5_000


def piece_starts(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where pieces start in the bytes of several texts, which start at ``starts``.

    A piece is a word with the space before it, other characters with the
    letters after them, or white space.
    """
    kinds = KINDS[text]
    first = kinds >= SPACE
    first[1:] |= (kinds[:-1] == BREAK) | ((kinds[:-1] == LETTER) & (kinds[1:] != LETTER))
    first[starts[starts < len(text)]] = True
    return np.flatnonzero(first)


class Encoder:
    """Ids of whole texts as 32-bit numbers.

    A byte-level tokenizer always splits after a run of letters and around
    single white space, so each such piece is encoded once and remembered.
    Texts with other alphabets, doubled white space or the tokenizer's special
    tokens are encoded as a whole.
    """

    def __init__(self, path: str, most: int = 450_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Knows no rules for splitting: a word of letters only is never split.
        self.word_tokenizer = Tokenizer(self.tokenizer.model) if self.tokenizer.normalizer is None else None
        vocabulary = self.tokenizer.get_vocab()
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.lengths[list(vocabulary.values())] = [len(t) for t in vocabulary]
        # When the memory is full, pieces that don't come up until the next time are forgotten.
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.most = most

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("i", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, pieces: list[str]) -> Iterator[bytes]:
        """Ids of words of letters only, each with or without a space before it."""
        for first in range(0, len(pieces), WORDS_A_CALL):
            text = "\n".join(pieces[first : first + WORDS_A_CALL])
            part = SYMBOLS[np.frombuffer(text.encode(), np.uint8)].tobytes().decode("utf-16-le").split("\n")
            found = self.word_tokenizer.encode_batch_fast([part], is_pretokenized=True, add_special_tokens=False)[0]
            ids = np.array(found.ids, np.int32)
            last = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(p) for p in part]))
            ends, ids = (4 * (last + 1)).tolist(), ids.tobytes()
            yield from (ids[a:b] for a, b in zip([0, *ends], ends))

    def _learn(self, pieces: list[str]) -> None:
        """Make sure that the ids of all pieces are known."""
        if len(self.known) > self.most:
            self.known, self.before = {}, self.known
        new = [p for p in pieces if p not in self.known]
        self.known.update((p, self.before[p]) for p in new if p in self.before)
        new = [p for p in new if p not in self.known]
        plain = [p for p in new if p.lstrip(" ").isalpha()] if self.word_tokenizer else []
        self.known.update(zip(plain, self._word_ids(plain), strict=True))
        others = [p for p in new if p not in self.known]
        self.known.update(zip(others, self._ids(others), strict=True))

    def _regular(self, text: str) -> bool:
        data = text.encode()
        doubled = b"  " in data.translate(BLANK)
        return not (doubled or IRREGULAR.search(data.translate(None, ASCII).decode()) or any(s in text for s in self.special))

    def _by_piece(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of regular texts: different pieces are looked up once for all texts."""
        parts = [t.encode() for t in texts]
        data = b"".join(parts)
        ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
        starts = piece_starts(np.frombuffer(data, np.uint8), np.append(0, ends[:-1]))
        offsets = pa.py_buffer(np.append(starts, len(data)))
        pieces = pa.LargeStringArray.from_buffers(len(starts), offsets, pa.py_buffer(data)).dictionary_encode()
        different = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(different)
        found = [self.known[p] for p in different]
        ids = np.frombuffer(b"".join(found), np.int32)
        sizes = np.array([len(f) for f in found], np.int64) // 4
        at, which = np.cumsum(sizes) - sizes, pieces.indices.to_numpy()
        n = sizes[which]
        total = np.append(0, np.cumsum(n))
        out = ids[np.repeat(at[which] - total[:-1], n) + np.arange(total[-1])]
        cuts = total[np.searchsorted(starts, np.append(0, ends))]
        return (out[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        regular = [bool(t) and self._regular(t) for t in texts]
        by_piece = [t for t, r in zip(texts, regular) if r]
        pieced = self._by_piece(by_piece) if by_piece else iter(())
        whole = iter(self._ids([t for t, r in zip(texts, regular) if not r]))
        return [next(pieced if r else whole) for r in regular]


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """The encoder of a Python worker, kept with its memory from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return Encoder(path)


def _encode(path: str, end_id: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, start = _encoder(path), 0
        end = array("i", [end_id]).tobytes()
        for part in words.slices(frames, chars=3_000_000):
            ids = [np.frombuffer(x + end, np.int32) for x in encoder.encode(part["text"].tolist())]
            n = np.array([len(x) for x in ids], np.int64)
            yield pd.DataFrame({"doc_id": part["doc_id"], "file_start": start + np.cumsum(n) - n, "n_tokens": n, "ids": ids})
            start += int(n.sum())

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, append ``end_id`` and write the ids to ``path``, which must not exist yet.

    Rows without ``doc_id`` come last; rows with equal ones are ordered by a
    hash of the text.  NULL and empty texts have the end id only.
    ``tokenizer`` is the path of a byte-level tokenizer file that every
    executor can read.
    """
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text").asc()]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    encoded = words.exact_ids(texts).mapInPandas(_encode(tokenizer, end_id), COLUMNS.replace("doc_id long", "doc_id string"))
    words.exact_ids(encoded, dtype="long").write.options(**LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str, columns: tuple[str, ...] = ("ids",)) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and the ``columns`` asked for.

    The files' totals come from the small count column; only the listed
    columns of the ids are read.
    """
    files = spark.read.schema(COLUMNS).parquet(path)
    # File names start with the number of their range; there is one row a file.
    totals = sorted(files.groupBy(F.col("_metadata.file_name").alias("f")).agg(F.sum("n_tokens")).collect())
    bases, base = [], 0
    for name, n in totals:
        bases.append((name, base))
        base += n
    starts = F.broadcast(spark.createDataFrame(bases, "_file string, _base long"))
    return (
        files.select("doc_id", "file_start", "n_tokens", *columns, F.col("_metadata.file_name").alias("_file"))
        .join(starts, on="_file")
        .select("doc_id", (F.col("_base") + F.col("file_start")).alias("start"), "n_tokens", *columns)
    )


def new_token_folder(spark: SparkSession) -> str:
    """A folder of its own for one run, below the shared folder."""
    return f"{shared_dir(spark)}/kerbside/tokens/{uuid.uuid4().hex}"
