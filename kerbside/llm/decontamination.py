"""Find short test items inside long documents.

Jaccard similarity between a short item and a long document is close to zero,
so MinHash of whole documents cannot find it.  Here the items are partitioned
by size, and for each size class the documents are read in overlapping windows
of twice the class's largest item.  Any copy of an item then lies within one
window, where its similarity has a lower bound that does not depend on the
document's length; the number of hashes follows from that bound and the recall
asked for.  Windows that share a minimum with an item give candidates, and each
candidate is verified on the exact set of n-grams of the whole document.

Items of fewer words than an n-gram have size classes of their own, one for each
number of words, and are looked up among all runs of so many words.

Two bit maps of fixed size, one of the items' minima and one of their n-grams,
go to every task, so only hits are shuffled.  They never miss; chance hits drop
out in the joins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm import words
from kerbside.llm.storage import stored
from kerbside.session import bounded_broadcast, ensure_checkpoint_dir

MAP_BITS = 26
#: Characters of scripts that put no spaces between words.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}])"


def n_hashes(containment: float, recall: float) -> int:
    """Hashes that find an item with the given containment in a window of its size class."""
    least = containment * 0.5 / (2 + (1 - containment) * 0.5)
    return math.ceil(math.log(1 - recall) / math.log(1 - least))


def _factors(hashes: int) -> np.ndarray:
    return np.random.default_rng(5).integers(0, 2**63, hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _key(minima: np.ndarray, size_class: int, number: int) -> np.ndarray:
    return words.mix(minima + np.uint64((size_class * 1000 + number + 1) * int(words.MIX) % (1 << 64)))


def _item_rows(n: int, hashes: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, factors = words.WordCodes(), _factors(hashes)
        for part in words.slices(frames):
            encoded, counts = words.encode(part["text"], codes)
            grams, sizes = words.ngrams(encoded, counts, n)
            sets = [np.unique(x) for x in np.split(grams, np.cumsum(sizes)[:-1])]
            # Up to 2**class n-grams, or minus the number of words if they are fewer than n.
            classes = [max(0, len(x) - 1).bit_length() if m >= n else -int(m) for x, m in zip(sets, counts)]
            yield pd.DataFrame(
                {
                    "item_id": part["item_id"],
                    "size_class": classes,
                    "item_grams": [x.view(np.int64) for x in sets],
                    "minima": [
                        x.view(np.int64) if c < 0 or not len(x) else np.array([_key((x * f).min(keepdims=True), c, k)[0] for k, f in enumerate(factors)], np.uint64).view(np.int64)
                        for x, c in zip(sets, classes)
                    ],
                }
            )

    return run


def bit_map(hashes: DataFrame, column: str, bits: int = MAP_BITS) -> np.ndarray:
    """Bit map of 2**bits bits in which each hash of the column sets one; built by Spark, bounded in size."""
    at = F.shiftrightunsigned(column, 64 - bits)
    rows = (
        hashes.groupBy(F.shiftright(at, 6).cast("int").alias("word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned({column}, {64 - bits}) & 63 as int)))").alias("bits"))
        .toPandas()
    )
    out = np.zeros(1 << (bits - 6), np.int64)
    out[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return out.view(np.uint64)


def in_map(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which of the hashes may be in the bit map."""
    at = hashes >> np.uint64(64 - (len(bits).bit_length() + 5))
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def window_minima(values: np.ndarray, block_starts: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Smallest value of each block and the next one of the same text."""
    low = np.minimum.reduceat(values, block_starts)
    after = np.append(low[1:], low[-1:])
    return np.where(last, low, np.minimum(low, after))


def runs_of(codes: np.ndarray, counts: np.ndarray, m: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of m words within a text, as of a text of these words alone, and the number of each one's text."""
    text = np.repeat(np.arange(len(counts)), counts)
    runs = words.rolling(codes, m) ^ np.uint64(m)
    inside = text[: len(runs)] == text[len(text) - len(runs) :]
    return runs[inside], text[: len(runs)][inside]


def _search(n: int, hashes: int, classes: list[int], minima_map, gram_map):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, factors = words.WordCodes(), _factors(hashes)
        for part in words.slices(frames, chars=400_000):
            encoded, counts = words.encode(part["text"], codes)
            grams, sizes = words.ngrams(encoded, counts, n)
            if not len(grams) or not classes:
                continue
            full = np.flatnonzero(sizes)
            ends = np.cumsum(sizes[full])
            found_text, found_key = [], []
            blocks = []
            for c in (c for c in classes if c >= 0):
                per_text = -(-sizes[full] // (1 << c))
                first = np.cumsum(per_text) - per_text
                text = np.repeat(np.arange(len(full)), per_text)
                nth = np.arange(len(text)) - first[text]
                starts = (ends - sizes[full])[text] + (nth << c)
                blocks.append((c, text, starts, nth == per_text[text] - 1))
            for k, factor in enumerate(factors):
                values = grams * factor
                for c, text, starts, last in blocks:
                    keys = _key(window_minima(values, starts, last), c, k)
                    hit = in_map(keys, minima_map.value)
                    found_text.append(text[hit])
                    found_key.append(keys[hit])
            place = np.cumsum(sizes > 0) - 1  # of each text among those with words
            short_text, short = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for c in (c for c in classes if c < 0):
                runs, of = runs_of(encoded, counts, -c)
                hit = in_map(runs, gram_map.value)
                short_text.append(place[of[hit]])
                short.append(runs[hit])
            short_text, short = np.concatenate(short_text), np.concatenate(short)
            text, key = np.concatenate([*found_text, short_text]), np.concatenate([*found_key, short])
            rows = []
            for i in np.unique(text):
                own = grams[ends[i] - sizes[full[i]] : ends[i]]
                own = np.unique(np.append(own[in_map(own, gram_map.value)], short[short_text == i]))
                rows.append((full[i], np.unique(key[text == i]).view(np.int64), own.view(np.int64)))
            if rows:
                at, keys, own = zip(*rows)
                at = list(at)
                yield pd.DataFrame({"doc_id": part["doc_id"].iloc[at].to_numpy(), "text_id": part["text_id"].iloc[at].to_numpy(), "keys": keys, "grams": own})

    return run


def contained_items(docs: DataFrame, items: DataFrame, n: int = 5, containment: float = 0.8, recall: float = 0.999999) -> DataFrame:
    """Documents that hold an item: ``doc_id``, ``text_id``, ``item_id`` and ``containment``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  ``containment`` is the share of the item's word n-grams that the
    document has, in lower case; rows below the threshold are not returned.
    ``text_id`` is the 64-bit hash of the document's text.  An item copied into
    a document in one piece, with at least this share unchanged, is found with
    probability ``recall``.

    Items of fewer than ``n`` words are found wherever all their words stand in a
    row.  If they are in a script without spaces between words, each character of
    such scripts counts as a word, in the item and in the documents.  NULL and empty texts on either side match nothing.  Items with
    equal texts count once, under the smallest ``item_id``; repeated documents
    are each returned.
    """
    few = F.size(F.split(F.trim("text"), r"[ \t-\r]+")) < n
    unspaced = F.coalesce(few & F.col("text").rlike(UNSPACED), F.lit(False))
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    found = _contained(docs, items.filter(~unspaced), n, containment, recall)
    if items.filter(unspaced).isEmpty():
        return found
    apart = F.regexp_replace("text", UNSPACED, " $1 ")
    some = docs.filter(F.col("text").rlike(UNSPACED)).withColumn("text", apart)
    return found.union(_contained(some, items.filter(unspaced).withColumn("text", apart), n, containment, recall))


def _contained(docs: DataFrame, items: DataFrame, n: int, containment: float, recall: float) -> DataFrame:
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    hashes = n_hashes(containment, recall)
    sized = (
        items.select("item_id", F.lower("text").alias("text"))
        .filter("text IS NOT NULL")
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
        .mapInPandas(_item_rows(n, hashes), "item_id long, size_class int, item_grams array<long>, minima array<long>")
        .filter(F.size("item_grams") > 0)
        .checkpoint()
    )
    classes = [r[0] for r in sized.select("size_class").distinct().orderBy("size_class").collect()]
    minima = sized.select("item_id", F.explode("minima").alias("key"))
    maps = [
        spark.sparkContext.broadcast(bit_map(frame, name))
        for frame, name in ((minima, "key"), (sized.select(F.explode("item_grams").alias("gram")), "gram"))
    ]
    hits = (
        words.exact_ids(docs.select("doc_id", "text_id", F.lower("text").alias("text")))
        .filter("text IS NOT NULL")
        .mapInPandas(_search(n, hashes, classes, *maps), "doc_id string, text_id long, keys array<long>, grams array<long>")
    )
    hits = words.exact_ids(hits, dtype="long").checkpoint()
    pairs = hits.select("doc_id", "text_id", "grams", F.explode("keys").alias("key")).join(minima, on="key")
    return (
        pairs.groupBy("doc_id", "text_id", "item_id")
        .agg(F.first("grams").alias("grams"))
        .join(sized.select("item_id", "item_grams"), on="item_id")
        .select(
            "doc_id",
            "text_id",
            "item_id",
            (F.size(F.array_intersect("grams", "item_grams")) / F.size("item_grams")).alias("containment"),
        )
        .filter(F.col("containment") >= containment)
    )


def without_items(docs: DataFrame, items: DataFrame, n: int = 5, containment: float = 0.8) -> DataFrame:
    """Rows of ``docs`` that hold none of the items."""
    found = stored(contained_items(docs, items, n, containment).select(F.col("text_id").alias("_text_id")).distinct())
    return docs.join(bounded_broadcast(found, 1_000_000), F.xxhash64("text") == F.col("_text_id"), "left_anti")
