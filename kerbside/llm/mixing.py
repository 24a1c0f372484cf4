"""Mix sources to target weights without sorting.

Every document has a hash, and a source's part of the mix is the documents
whose hash lies below a threshold.  Sizes are summed by source and hash bucket;
the running sums show in which bucket the source's budget runs out, and only
that bucket is split further, until one document is left in it.  A larger
budget moves the threshold up, so the smaller mix is always part of the larger
one.  Sources that must appear more than once are taken whole as often as the
target holds them, and by threshold for the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.session import ensure_checkpoint_dir

WORDS = r"[^\x20\x09-\x0D]+"
BITS = 12


def targets(sizes: dict[str | None, int], weights: tuple[float, ...], share: float, most: float) -> dict[str | None, float]:
    """Budget of each source: the total by weight, none above ``most`` times its size.

    Weights repeat over the sources in code-point order, NULL last.  What a
    capped source leaves is shared out again among the others.
    """
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    open_, left, out = [s for s in ordered if sizes[s]], share * sum(sizes.values()), dict.fromkeys(ordered, 0.0)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit >= most * sizes[s]]
        for s in full or open_:
            out[s] = float(most * sizes[s]) if full else weight[s] * unit
        left -= sum(out[s] for s in full)
        open_ = [s for s in open_ if s not in full] if full else []
    return out


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and the hash that decides, for each document."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"), mix_hash())


def mix_hash():
    """63-bit hash of a document; only equal rows share it."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).alias("mix_hash")


def mix_plan(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2
) -> DataFrame:
    """One row a source: ``source_size``, ``target``, ``repeats`` and ``threshold``.

    The mix takes every document of the source ``repeats`` times and those
    with a ``mix_hash`` below ``threshold`` once more.  ``sizes`` is a result of
    ``sized``; it is read several times, so it should be stored.  The per-source
    totals (one row a source) are worked out on the driver.
    """
    spark = sizes.sparkSession
    total = {r[0]: r[1] for r in sizes.groupBy("source").agg(F.sum("size")).collect()}
    plan = {}
    state = []
    for source, target in targets(total, weights, share, most).items():
        repeats = min(int(target // total[source]), most) if total[source] else 0
        left = target - repeats * total[source]
        plan[source] = [source, total[source], target, repeats, 0]
        if left > 0 and repeats < most:
            state.append((source, 0, float(left)))
    shift = 63
    while state:
        now = spark.createDataFrame(state, "source string, prefix long, left double").withColumnRenamed("source", "_s")
        before, shift = shift, max(0, shift - BITS)
        inside = sizes.join(F.broadcast(now), F.col("source").eqNullSafe(F.col("_s"))).filter(
            (F.lit(before) == 63) | (F.shiftright("mix_hash", min(before, 62)) == F.col("prefix"))
        )
        buckets = inside.groupBy("source", "left", F.shiftright("mix_hash", shift).alias("bucket")).agg(
            F.sum("size").alias("size"), F.min("mix_hash").alias("low"), F.max("mix_hash").alias("high")
        )
        running = Window.partitionBy("source").orderBy("bucket")
        edge = (
            buckets.withColumn("upto", F.sum("size").over(running))
            .filter(F.col("upto") > F.col("left"))
            .groupBy("source")
            .agg(F.min(F.struct("bucket", "upto", "size", "low", "high", "left")).alias("e"))
            .select("source", "e.*")
            .collect()
        )
        state = []
        for r in edge:
            left = r["left"] - (r["upto"] - r["size"])
            if r["low"] == r["high"] or not shift:  # a single document: take it if that comes nearer
                plan[r["source"]][4] = r["low"] + (2 * left >= r["size"] and left > 0)
            else:
                state.append((r["source"], r["bucket"], float(left)))
    return spark.createDataFrame(
        [tuple(p) for p in plan.values()], "source string, source_size long, target double, repeats int, threshold long"
    )


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with the number of times that the mix takes them, as ``mix_copies``."""
    p = F.broadcast(plan.withColumnRenamed("source", "_source"))  # one row a source
    copies = F.col("repeats") + (F.col("mix_hash") < F.col("threshold")).cast("int")
    return rows.join(p, F.col("source").eqNullSafe(F.col("_source"))).withColumn("mix_copies", copies)


def mix_sizes(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """What the mix takes of each document, one row per input row.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (the source's budget in words) and ``taken`` (words taken,
    repeats counted).  The mix has ``share`` times all words, split by weight,
    no source above ``most`` times its size.  NULL and empty texts have size 0;
    NULL is a source of its own.  Equal rows are taken or left together.  The
    result depends on the rows only, not on their order or partitions.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = sized(docs).checkpoint()
    return _with_plan(sizes, mix_plan(sizes, weights, share, most)).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("mix_copies")).alias("taken")
    )


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """The mixed documents themselves: rows of ``docs``, each as often as the mix takes it."""
    ensure_checkpoint_dir(docs.sparkSession)
    columns = docs.columns
    plan = mix_plan(sized(docs).checkpoint(), weights, share, most)
    return (
        _with_plan(docs.select(F.struct(*columns).alias("_row"), "source", mix_hash()), plan)
        .filter("mix_copies > 0")
        .withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("mix_copies"))))
        .select("_row.*")
    )
