"""Document fingerprints by winnowing, in built-in Spark functions only.

A text's words are hashed in runs of ``k``, and of every ``window`` runs in a
row the smallest hash is kept, the rightmost one among equals.  Two texts that
share ``window + k - 1`` words in a row therefore share a kept hash.  Each kept
value holds the hash in its upper 40 bits and the place in its lower 24 bits,
counted backwards, so that a plain minimum prefers the rightmost.

Words longer than eight characters are cut into pieces, which also makes
fingerprints of scripts that put no spaces between words.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACES = (1 << 24) - 1
PIECE = r"[^\x20\x09-\x0D]{1,8}"


def winnow(text: Column, k: int = 3, window: int = 8) -> Column:
    """Kept values of a text, in order; an empty array for one without words."""
    codes = F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), lambda word: F.xxhash64(word))

    def placed(hashes: list[Column], i: Column) -> Column:
        return F.xxhash64(*hashes).bitwiseAND(F.lit(~PLACES)).bitwiseOR(F.lit(PLACES) - F.pmod(i, F.lit(PLACES + 1)))

    def kept(c: Column) -> Column:
        # Beyond the end, get() gives NULL, which the hash skips: a short text has one shorter run.
        places = F.sequence(F.lit(0), F.greatest(F.size(c) - k, F.lit(0)))
        runs = F.transform(places, lambda i: placed([F.get(c, i + j) for j in range(k)], i))
        return F.when(F.size(c) == 0, F.array().cast("array<long>")).otherwise(_minima(runs, window))

    return _named(codes, kept)


def _named(value: Column, use) -> Column:
    """``use`` of an array that is worked out once, however often ``use`` names it."""
    return F.flatten(F.transform(F.array(value), lambda v: use(v)))


def _minima(values: Column, window: int) -> Column:
    """Distinct minima of all runs of ``window`` values; of all values if there are fewer."""

    def paired(low: Column, step: int) -> Column:  # minima over two runs, ``step`` apart; least() skips what is missing
        rest = F.slice(low, step + 1, F.greatest(F.size(low) - step, F.lit(0)))
        return F.zip_with(low, rest, lambda a, b: F.least(a, b))

    size, low = 1, values
    while size < window:
        step = min(size, window - size)
        low = _named(low, partial(paired, step=step))
        size += step
    return _named(low, lambda v: F.array_distinct(F.slice(v, 1, F.greatest(F.size(v) - window + 1, F.lit(1)))))


def hashes(kept: Column) -> Column:
    """The distinct hashes of kept values, without their places."""
    return F.array_distinct(F.transform(kept, lambda v: F.shiftright(v, 24)))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two hash sets; two empty ones are alike."""
    common = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(common / (F.size(a) + F.size(b) - common))


def as_text(kept: Column) -> Column:
    """Kept values as ``hash@place`` in hexadecimal, separated by spaces; the place counts from 0."""
    return F.array_join(
        F.transform(
            kept,
            lambda v: F.concat(
                F.hex(F.shiftrightunsigned(v, 24)), F.lit("@"), F.hex(F.lit(PLACES) - v.bitwiseAND(F.lit(PLACES)))
            ),
        ),
        " ",
    )


def fingerprints(docs: DataFrame, k: int = 3, window: int = 8) -> DataFrame:
    """``doc_id``, ``text`` (NULL as empty) and ``kept``, the winnowed values, one row per input row."""
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return text.withColumn("kept", winnow(F.col("text"), k, window))


def with_next(rows: DataFrame, columns: list[str], ranges: int | None = None) -> DataFrame:
    """Rows with the ``columns`` of the next row by ``doc_id`` in the struct ``next``; the last row gets the first.

    The rows are cut into ranges of ``doc_id`` of about equal size, and each
    range also holds a copy of the row that follows it, so no task sees more
    than its range.  Rows without ``doc_id`` come last; equal ``doc_id`` are
    ordered by a hash of the text.
    """
    spark = rows.sparkSession
    ranges = ranges or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("inf")))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.xxhash64("text").alias("text_id"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = sorted(set(rows.select(F.col("doc_id").cast("double").alias("d")).approxQuantile("d", shares, 0.2 / ranges)))
    nth = F.size(F.filter(F.lit(cuts or [0.0]).cast("array<double>"), lambda c: c <= place))
    keyed = rows.withColumn("_range", nth).withColumn("_order", order)
    firsts = sorted(keyed.groupBy("_range").agg(F.min("_order").alias("first")).collect())  # one row a range
    guests = [(r["_range"], firsts[i - 1]["_range"], *r["first"][1:]) for i, r in enumerate(firsts)]
    table = spark.createDataFrame(guests, "_range int, _before int, _id long, _text_id long")
    starts = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_order.text_id") == F.col("_text_id"))
    # Even slots hold a range's own rows, the odd ones after them the row that follows the range.
    own, guest = F.col("_range") * 2, F.col("_before") * 2 + 1
    dealt = keyed.join(F.broadcast(table), on="_range").select(
        *rows.columns, "_order", F.explode(F.when(starts, F.array(own, guest)).otherwise(F.array(own))).alias("_slot")
    )
    within = Window.partitionBy(F.shiftright("_slot", 1)).orderBy("_slot", "_order")
    return (
        dealt.withColumn("next", F.lead(F.struct(*columns)).over(within))
        .filter(F.col("_slot") % 2 == 0)
        .select(*rows.columns, "next")
    )


def edited_likeness(docs: DataFrame, k: int = 3, window: int = 8) -> DataFrame:
    """How fingerprints follow an edit: each text against one whose end comes from the next document.

    The last quarter of the text's characters is replaced by as many from the
    start of the next document (all of them if it has fewer).  Returns
    ``doc_id``, ``n_chars``, ``edited`` (the edited text), ``kept``,
    ``edited_kept``, ``near_edited`` and ``near_next``, the likeness to the
    edited text's and the next document's fingerprint.
    """
    rows = with_next(fingerprints(docs, k, window), ["text", "kept"])
    n = F.length("text")
    cut = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - cut), F.substring(F.col("next.text"), F.lit(1), cut))
    return (
        rows.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "kept", F.col("next.kept").alias("next_kept"))
        .withColumn("edited_kept", winnow(F.col("edited"), k, window))
        .withColumn("_own", hashes(F.col("kept")))
        .withColumn("near_edited", likeness(F.col("_own"), hashes(F.col("edited_kept"))))
        .withColumn("near_next", likeness(F.col("_own"), hashes(F.col("next_kept"))))
        .drop("_own", "next_kept")
    )
