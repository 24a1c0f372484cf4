"""Neighbour values along per-key event sequences, safe for hot keys.

Stay matching needs, for every gate event, the previous and next event of the
same plate and the latest Entry before it.  A plain
``Window.partitionBy(plate)`` sends all events of a plate to one task, and one
plate (a shuttle, or a placeholder such as an empty plate) can hold a large
share of all events.  Here each key's sequence is cut into buckets (for gate
events: the event day) so a hot key spreads over many tasks.  Values that cross
a bucket border come from a per-bucket summary that is small (one row per key
and bucket) and is itself sequenced per key.  Results are exact: identical to a
single window over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY = "_seq_key"
_KEY_NULL = "_seq_key_is_null"
_BUCKET = "_seq_bucket"
_MIN_INT = -(2**31)


def day_bucket(ts: Column | str) -> Column:
    """Bucket of a timestamp ordering column: its day number, NULL times first."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(F.unix_date(F.to_date(c)), F.lit(_MIN_INT))


def sequence_neighbors(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    bucket: Column,
    lead: Sequence[str] = (),
    lag: Sequence[str] = (),
    carry: Sequence[str] = (),
    position: str | None = None,
) -> DataFrame:
    """Add neighbour columns along each ``key`` sequence ordered by ``order``.

    * ``next_<c>`` for ``c`` in ``lead``: ``c`` on the following row, NULL on the last row;
    * ``prev_<c>`` for ``c`` in ``lag``: ``c`` on the preceding row, NULL on the first row;
    * ``last_<c>`` for ``c`` in ``carry``: latest non-NULL ``c`` at or before the row;
    * ``position`` (when named): a struct that orders the rows of a key and is
      unique even among identical rows, for comparing places in a sequence.

    ``key`` is a string column; NULL keys form one sequence.  ``order`` columns
    sort ascending with NULLs first and must order rows totally within a key.
    ``bucket`` must be a non-NULL integer that never decreases along ``order``.
    """
    order = list(order)
    parts = [_KEY_NULL, _KEY, _BUCKET]
    d = (
        df.withColumn(_KEY_NULL, F.col(key).isNull())
        .withColumn(_KEY, F.coalesce(F.col(key), F.lit("")))
        .withColumn(_BUCKET, bucket)
    )
    w = Window.partitionBy(*parts).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in lead:
        d = d.withColumn(f"next_{c}", F.lead(c).over(w))
    for c in lag:
        d = d.withColumn(f"prev_{c}", F.lag(c).over(w))
    for c in carry:
        d = d.withColumn(f"last_{c}", F.last(c, ignorenulls=True).over(running))
    if position:
        d = d.withColumn(position, F.struct(F.col(_BUCKET).alias("bucket"), F.row_number().over(w).alias("row")))
    if lead:
        d = d.withColumn("_seq_has_next", F.lead(F.lit(True)).over(w).isNotNull())
    if lag:
        d = d.withColumn("_seq_has_prev", F.lag(F.lit(True)).over(w).isNotNull())

    # One summary row per key and bucket: its first row, last row and latest
    # non-NULL carried values, then the neighbouring buckets' values.
    okey = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    aggs = []
    if lead:
        aggs.append(F.min_by(F.struct(*lead), okey).alias("_first"))
    if lag:
        aggs.append(F.max_by(F.struct(*lag), okey).alias("_last"))
    for c in carry:
        aggs.append(F.max(F.when(F.col(c).isNotNull(), F.struct(okey.alias("k"), F.col(c).alias("v")))).alias(f"_lastnn_{c}"))
    summary = df.withColumn(_KEY_NULL, F.col(key).isNull()).withColumn(
        _KEY, F.coalesce(F.col(key), F.lit(""))
    ).withColumn(_BUCKET, bucket).groupBy(*parts).agg(*aggs)
    bw = Window.partitionBy(_KEY_NULL, _KEY).orderBy(_BUCKET)
    before = bw.rowsBetween(Window.unboundedPreceding, -1)
    cols = list(parts)
    if lead:
        summary = summary.withColumn("_next_first", F.lead("_first").over(bw))
        cols.append("_next_first")
    if lag:
        summary = summary.withColumn("_prev_last", F.lag("_last").over(bw))
        cols.append("_prev_last")
    for c in carry:
        summary = summary.withColumn(f"_carry_{c}", F.last(F.col(f"_lastnn_{c}")["v"], ignorenulls=True).over(before))
        cols.append(f"_carry_{c}")

    d = d.join(summary.select(*cols), on=parts, how="left")
    for c in lead:
        d = d.withColumn(f"next_{c}", F.when(F.col("_seq_has_next"), F.col(f"next_{c}")).otherwise(F.col("_next_first")[c]))
    for c in lag:
        d = d.withColumn(f"prev_{c}", F.when(F.col("_seq_has_prev"), F.col(f"prev_{c}")).otherwise(F.col("_prev_last")[c]))
    for c in carry:
        d = d.withColumn(f"last_{c}", F.coalesce(F.col(f"last_{c}"), F.col(f"_carry_{c}")))
    helpers = [c for c in d.columns if c.startswith("_seq_") or c in ("_next_first", "_prev_last")]
    helpers += [f"_carry_{c}" for c in carry]
    return d.drop(*helpers)
