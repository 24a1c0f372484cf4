"""Join of texts whose word n-grams overlap: MinHash bands find them, full n-gram sets decide.

1. Each text gets a MinHash signature, cut into bands.  The numbers of bands
   and rows follow from the similarity and the recall asked for.
2. Texts that share a band are candidates.  Each is tied to the smallest text
   of its band only, so a band with very many texts makes one row a text.
3. The tied texts form candidate groups.  Within a group every pair of texts is
   compared on its full n-gram sets, in square blocks of bounded size, so one
   very large group spreads over many tasks.  A block returns one row a text
   (its number of links and one text it is linked with), never the pairs.
4. Linked texts form the classes.

Equal texts count as one text throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm import words
from kerbside.llm.storage import stored
from kerbside.operators.graph import connected_components, star_edges
from kerbside.session import bounded_broadcast, ensure_checkpoint_dir

BLOCK_NGRAMS = 400_000
BLOCK_TEXTS = 2_000  # a block compares two parts, so its matrices have at most about 16 million pairs


def choose_bands(similarity: float, recall: float, most: int = 256) -> tuple[int, int]:
    """Bands and rows: the most rows a band for which at most ``most`` hashes still reach the recall."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - similarity)) if similarity < 1 else 1, 1)
    for rows in range(2, 33):
        hit = similarity**rows
        bands = math.ceil(math.log(1 - recall) / math.log(1 - hit)) if hit < 1 else 1
        if bands * rows <= most:
            best = (bands, rows)
    return best


def band_hashes(grams: np.ndarray, sizes: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Band hashes (one row a text, all texts with n-grams) of the concatenated n-gram sets."""
    starts = np.cumsum(sizes) - sizes
    factors = np.random.default_rng(11).integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(sizes), bands), np.uint64)
    for band in range(bands):
        h = np.full(len(sizes), band + 1, np.uint64)
        for factor in factors[band * rows : (band + 1) * rows]:
            h = words.mix(h * words.BASE + np.minimum.reduceat(grams * factor, starts))
        out[:, band] = h
    return out


def _bands(n: int, bands: int, rows: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = words.WordCodes()
        for part in words.slices(frames, chars=400_000):
            grams, sizes = words.ngrams(*words.encode(part["text"], codes), n)
            full = sizes > 0
            if full.any():
                hashes = band_hashes(grams, sizes[full], bands, rows)
                yield pd.DataFrame(
                    {"text_id": np.repeat(part["text_id"].to_numpy()[full], bands), "band": hashes.ravel().view(np.int64)}
                )

    return run


def _ngram_sets(n: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = words.WordCodes()
        for part in words.slices(frames):
            grams, sizes = words.ngrams(*words.encode(part["text"], codes), n)
            sets = [np.unique(x) for x in np.split(grams, np.cumsum(sizes)[:-1])]
            yield pd.DataFrame(
                {
                    "text_key": part["text_key"],
                    "label": part["label"],
                    "n": [len(x) for x in sets],
                    "grams": [x.tobytes() for x in sets],
                }
            )

    return run


def similar(sets: list[np.ndarray], similarity: float, columns: int = 8192) -> np.ndarray:
    """Boolean matrix of the pairs of sets with at least this Jaccard similarity."""
    size = np.array([len(x) for x in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), size)
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(column, minlength=len(values)) > 1  # the others are in no intersection
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), columns):
        a, b = np.searchsorted(column, [first, first + columns])
        has = np.zeros((len(sets), columns), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        common += has @ has.T
    both = size[:, None] + size[None, :] - common
    return common >= similarity * both - 1e-4


def _compare(similarity: float):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        linked = similar([np.frombuffer(x, np.uint64) for x in frame["grams"]], similarity)
        np.fill_diagonal(linked, False)
        if frame["i"].iat[0] != frame["j"].iat[0]:  # pairs within one part are compared in that part's own block
            part = frame["part"].to_numpy()
            linked &= part[:, None] != part[None, :]
        links = linked.sum(1)
        label, before = np.arange(len(frame)), None
        while before is None or (label != before).any():
            before = label
            label = np.minimum(label, np.where(linked, label[None, :], len(frame)).min(1))
        keys = frame["text_key"].to_numpy()
        has = links > 0
        return pd.DataFrame({"src": keys[has], "dst": keys[label[has]], "links": links[has]})

    return run


def text_key() -> Column:
    """MD5 of the text, or NULL if it has no words."""
    return F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.md5("text"))


def ngram_jaccard_join(
    docs: DataFrame,
    n: int = 5,
    similarity: float = 0.8,
    recall: float = 0.99999,
    block_ngrams: int = BLOCK_NGRAMS,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Class of each document under similarity of its word n-grams, and its number of links.

    Returns ``doc_id``, ``text_key`` (MD5 of the text), ``class_id`` (the
    smallest ``doc_id`` of the class), ``class_key`` (the class's smallest text
    key), ``first_key`` (the text key of the document ``class_id``), ``n_links`` (other texts with a Jaccard similarity of at least
    ``similarity``) and ``n_copies`` (rows with this very text), one row per
    input row.  Pairs below the threshold are never linked; a pair at the
    threshold is found with probability ``recall``, closer ones more surely.

    Texts of fewer than ``n`` words have one n-gram, all their words.  NULL
    texts and texts without words are alone: their ``class_id`` is their own
    ``doc_id`` and their counts are 0 links and 1 copy.  Repeated rows are
    copies.  In a class whose rows have no ``doc_id``, ``class_id`` is NULL.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", "text")
    worded = rows.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    texts = worded.select(F.xxhash64("text").alias("text_id"), "text")
    bands = texts.mapInPandas(_bands(n, *choose_bands(similarity, recall)), "text_id long, band long").checkpoint()
    groups = connected_components(star_edges(bands, "text_id", "band"))

    sets = (
        texts.join(groups.withColumnRenamed("node", "text_id"), on="text_id")
        .select("text", "label", F.md5("text").alias("text_key"))
        .mapInPandas(_ngram_sets(n), "text_key string, label long, n long, grams binary")
        .dropDuplicates(["text_key"])
        .checkpoint()
    )
    blocks = F.greatest(F.sum("n") / block_ngrams, F.count("*") / block_texts)
    parts = sets.groupBy("label").agg(F.ceil(blocks).cast("int").alias("parts"))
    pairs = (
        sets.join(parts, on="label")
        .withColumn("part", F.pmod(F.xxhash64("text_key"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("label", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "text_key", "grams")
    )
    # Dealt out by block: the join above leaves whole groups together, which a large one would not survive.
    pairs = pairs.repartition("label", "i", "j")
    links = pairs.groupBy("label", "i", "j").applyInPandas(_compare(similarity), "src string, dst string, links long").checkpoint()
    classes = connected_components(links).select(F.col("node").alias("text_key"), F.col("label").alias("class_key"))

    keyed = rows.select("doc_id", text_key().alias("text_key"))
    copies = keyed.filter("text_key IS NOT NULL").groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"))
    found = (
        copies.join(classes, on="text_key", how="left")
        .join(links.groupBy(F.col("src").alias("text_key")).agg(F.sum("links").alias("n_links")), on="text_key", how="left")
        .withColumn("class_key", F.coalesce("class_key", "text_key"))
    )
    first = F.min(F.struct(F.col("first_id").isNull().alias("last"), "first_id", "text_key"))
    smallest = found.groupBy("class_key").agg(first.alias("first")).select(
        "class_key", F.col("first.first_id").alias("class_id"), F.col("first.text_key").alias("first_key")
    )
    found = found.join(smallest, on="class_key").withColumnRenamed("text_key", "_key")
    # Rows without words match nothing; a key of their own spreads them over the tasks.
    return keyed.join(
        found, F.coalesce("text_key", F.concat(F.lit("#"), F.col("doc_id").cast("string"))) == F.col("_key"), "left"
    ).select(
        "doc_id",
        "text_key",
        F.when(F.col("text_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        "class_key",
        "first_key",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
    )


def one_of_each_class(docs: DataFrame, n: int = 5, similarity: float = 0.8) -> DataFrame:
    """Rows of ``docs`` with one document left of each class of near copies, the one with the smallest ``doc_id``.

    Rows without words stay.  Of repeated rows one stays.
    """
    found = stored(ngram_jaccard_join(docs, n, similarity).select("doc_id", "text_key", "class_id", "first_key"))
    first = F.col("text_key").isNull() | (F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("first_key")))
    names = F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")
    copies = found.filter(~first).select(*names).distinct()
    repeated = found.filter(first & F.col("text_key").isNotNull()).groupBy(*names).count().filter("count > 1").drop("count")
    keyed = docs.withColumn("_text_key", text_key())
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key"))
    kept = keyed.join(bounded_broadcast(copies, 200_000), same, "left_anti")
    if not repeated.isEmpty():
        repeated = stored(repeated)
        once = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "_text_key"])
        kept = kept.join(repeated, same, "left_anti").union(once)
    return kept.drop("_text_key")
