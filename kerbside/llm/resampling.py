"""Importance resampling: the documents of a corpus that look most like a target set.

Both are described by hashed counts of word n-grams.  A document weighs the sum
of the log-ratios of its features between target and corpus; adding Gumbel
noise to the weights and taking the highest is a draw without replacement in
proportion to the ratios.

Words are found on UTF-8 bytes: one table lower-cases A-Z and blanks every ASCII
character that is no letter or digit, so ``bytes.split`` yields the words.  The
checksum of an n-gram goes on from that of its first n-1 words.
"""

from __future__ import annotations

import math
import string
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kerbside.llm.ordering import numbered
from kerbside.llm.storage import stored

#: Distinct n-grams that a task counts before it sums them by bucket.
MOST_SEEN = 1_000_000
_KEPT = (string.ascii_letters + string.digits).encode()
#: What each byte becomes: lower case for A-Z, a blank for other ASCII characters than letters and digits.
TABLE = bytes(ord(chr(b).lower()) if b in _KEPT else b if b > 127 else 32 for b in range(256))


def ngram_codes(text: bytes, n: int) -> tuple[list[int], int]:
    """Checksums of all runs of 1 to ``n`` words joined by a space, and the number of words."""
    words = text.translate(TABLE).split()
    codes = last = list(map(zlib.crc32, words))
    for k in range(1, min(n, len(words))):
        last = [zlib.crc32(word, zlib.crc32(b" ", code)) for word, code in zip(words[k:], last)]
        codes = codes + last
    return codes, len(words)


def bucket_counts(texts: DataFrame, n: int, buckets: int) -> np.ndarray:
    """Features of all ``text`` values by bucket.  Every task sends one row a bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, seen = np.zeros(buckets, np.int64), Counter()

        def empty() -> None:
            np.add.at(totals, np.fromiter(seen, np.int64, len(seen)) % buckets, np.fromiter(seen.values(), np.int64, len(seen)))
            seen.clear()

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                seen.update(ngram_codes(text.as_py() or b"", n)[0])
                if len(seen) > MOST_SEEN:
                    empty()
        empty()
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, total in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = total
    return out


def log_ratios(target: np.ndarray, corpus: np.ndarray) -> list[int]:
    """1000 times the log-ratio of each bucket's share in target and corpus, add-one smoothed and rounded down."""
    buckets, in_target, in_corpus = len(corpus), int(target.sum()), int(corpus.sum())
    return [
        math.floor(1000 * math.log((t + 1) * (in_corpus + buckets) / ((s + 1) * (in_target + buckets))))
        for t, s in zip(target.tolist(), corpus.tolist())
    ]


def text_weight(text: Column, gains: list[int], n: int) -> Column:
    """Struct of a text's ``n_words``, ``n_features`` and ``weight``, the sum of its features' gains."""
    table = np.array(gains, np.int64)
    names = ["n_words", "n_features", "weight"]

    @F.arrow_udf(StructType([StructField(name, LongType()) for name in names]))
    def weigh(texts: pa.Array) -> pa.Array:
        out = np.zeros((3, len(texts)), np.int64)
        for i, text in enumerate(texts.cast(pa.binary())):
            codes, n_words = ngram_codes(text.as_py() or b"", n)
            out[:, i] = n_words, len(codes), table[np.array(codes, np.int64) % len(table)].sum()
        return pa.StructArray.from_arrays(list(map(pa.array, out)), names)

    return weigh(text)


def gumbel_noise(key: Column, seed: int) -> Column:
    """1000 times standard Gumbel noise, rounded down and fixed by the key and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, n: int = 2, buckets: int = 10_000, least_words: int = 20, seed: int = 0
) -> DataFrame:
    """Draw ``percent`` of the documents by their likeness to the ``target`` texts.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of
    every document.  Those with at least ``least_words`` words take part; the
    drawn ones are ranked from 1 by falling score, the others have no rank.
    Equal scores go by ``doc_id``, a missing one last.  A NULL or empty text has
    no features and weighs 0, and so does any text where both sides are empty.
    Rows with equal ``doc_id`` get the same noise.
    """
    gains = log_ratios(bucket_counts(target, n, buckets), bucket_counts(docs, n, buckets))
    weighed = docs.select("doc_id", text_weight(F.col("text"), gains, n).alias("w")).select("doc_id", "w.*")
    scored = weighed.withColumns(
        {"score": F.col("weight") + gumbel_noise(F.col("doc_id"), seed), "eligible": F.col("n_words") >= least_words}
    )
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("weight").desc()]
    ranked = numbered(stored(scored), ["eligible"], order)  # ranging reads its input twice
    drawn = F.col("eligible") & (F.col("place") < F.floor(F.col("size") * percent / 100))
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("place") + 1).alias("rank"))
