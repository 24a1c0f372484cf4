"""Incremental gate results that recompute only from where new events can change them.

Gate pairs and stays are read from each plate's event sequence, and a result
(keyed by its Entry) depends only on its Entry and the events after it.  A new
event can therefore change only results whose Entry is at or after the plate's
latest *anchor* before the new event: the previous Entry-or-payment for pairs,
the previous Entry for stays.  Each micro-batch:

1. stores its events under (plate bucket, batch id), sorted by month so later
   reads skip older row groups, and one row for each (bucket, plate, month) it
   brought, with the times of the first event and the latest anchor;
2. finds, per touched plate, the month ``m0`` of the latest anchor before its
   earliest new event, from those rows alone;
3. recomputes the results of the touched plates from their new events and their
   earlier ones of months >= ``m0``, writes them under (bucket, batch id) and
   logs that this batch now covers the plate's months >= ``m0``.

Readers keep, per plate and month, the results of the latest batch covering
them, so results a late event changed are replaced even when they vanished.
Plates without new events are neither read again nor rewritten, whatever
bucket they share.  On-time events touch only the current month; a late event
reaches back only to its plate's previous anchor.  A plate holding a large
share of all events is recomputed over those recent months only, never over its
whole history; its earlier events are looked up month by month, and the recompute
itself spreads each plate over day buckets, so no task holds all of them.  A
replayed batch rewrites its own folders, so nothing is counted twice; no event
is dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from kerbside.sources.sinks import read_or_empty
from kerbside.streaming.incremental import plate_partition

BUCKET, MONTH, BATCH = "_bucket", "_month", "_batch"
PLATE = [BUCKET, "_null", "_plate"]
_MIN_INT = -(2**31)
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
EVENTS_A_TASK = 250_000  # bounds the memory of a task, whatever the size of a batch
COVERAGE_SCHEMA = StructType(
    [
        StructField("_null", BooleanType()),
        StructField("_plate", StringType()),
        StructField("_from", IntegerType()),
        StructField(BUCKET, IntegerType()),
        StructField(BATCH, LongType()),
    ]
)


def month_cell(ts: str) -> Column:
    """Month of an event time as months since year 0; NULL times come first."""
    c = F.col(ts)
    return F.coalesce(F.year(c) * 12 + F.month(c) - 1, F.lit(_MIN_INT))


def _plate_columns(key: str) -> list[Column]:
    """A plate as two columns that are never NULL, so that plates join."""
    return [F.col(key).isNull().alias("_null"), F.coalesce(F.col(key), F.lit("")).alias("_plate")]


def _overwrite(df: DataFrame, path: str, *partitions: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


class SuffixRecompute:
    """foreachBatch handler maintaining per-Entry gate results from stored events.

    Events are ordered by ``time`` first (ascending, NULLs first),
    ``is_anchor`` marks the events before which results cannot change, and
    ``recompute`` maps stored events to results whose ``result_key`` and
    ``result_time`` are the plate and time of the result's Entry.
    """

    def __init__(
        self,
        state: str,
        schema: StructType,
        key: str,
        time: str,
        is_anchor: Column,
        recompute: Callable[[DataFrame], DataFrame],
        result_key: str,
        result_time: str,
        partitions: int,
    ):
        self.events_path = f"{state}/events"
        self.months_path = f"{state}/months"
        self.result_path = f"{state}/results"
        self.coverage_path = f"{state}/coverage"
        self.schema = schema
        self.key, self.time = key, time
        self.is_anchor = is_anchor
        self.recompute = recompute
        self.result_key, self.result_time = result_key, result_time
        self.partitions = partitions

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (
            batch.withColumn(BUCKET, plate_partition(self.key, self.partitions))
            .withColumn(MONTH, month_cell(self.time))
            .withColumn(BATCH, F.lit(batch_id).cast("long"))
        )
        # Touched buckets are at most the number of buckets, a small bounded list.
        seen = Observation()
        rows = rows.observe(seen, F.count(F.lit(1)).alias("events"), F.collect_set(BUCKET).alias("touched"))
        _overwrite(rows.sortWithinPartitions(BUCKET, BATCH, MONTH), self.events_path, BUCKET, BATCH)
        size, touched = seen.get["events"], seen.get["touched"]
        if not size:
            return
        # From here on the batch is read from where it was stored, only the columns that a step needs.
        events_schema = StructType(
            self.schema.fields
            + [StructField(MONTH, IntegerType()), StructField(BUCKET, IntegerType()), StructField(BATCH, LongType())]
        )
        events = spark.read.schema(events_schema).parquet(self.events_path)
        before = spark.conf.get(SHUFFLE_PARTITIONS)
        spark.conf.set(SHUFFLE_PARTITIONS, str(max(int(before), size // EVENTS_A_TASK)))
        try:
            self._apply(events, batch_id, touched)
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS, before)

    def _apply(self, events: DataFrame, batch_id: int, touched: list[int]) -> None:
        spark, new = events.sparkSession, events.filter(F.col(BATCH) == batch_id)
        plate = _plate_columns(self.key)
        months = new.groupBy(BUCKET, BATCH, MONTH, *plate).agg(
            F.min(self.time).alias("_first"),
            F.count_if(self.is_anchor).alias("_anchors"),
            F.max(F.when(self.is_anchor, F.col(self.time))).alias("_anchor"),
        )
        _overwrite(months, self.months_path, BUCKET, BATCH)
        months = spark.read.schema(months.schema).parquet(self.months_path).filter(F.col(BUCKET).isin(touched))

        first_new = (
            months.filter(F.col(BATCH) == batch_id).groupBy(*PLATE).agg(F.min("_first").alias("_t0"), F.min(MONTH).alias("_from"))
        )
        coverage, stored = first_new, new.select(*self.schema.names)
        earlier = events.filter((F.col(BATCH) < batch_id) & F.col(BUCKET).isin(touched))
        if not earlier.isEmpty():
            # The month of the latest stored anchor before a plate's earliest new event.
            months = months.filter(F.col(BATCH) < batch_id)
            before = (
                months.filter(F.col("_anchors") > 0)
                .join(first_new, on=PLATE)
                .filter(F.col("_anchor").isNull() | (F.col("_anchor") < F.col("_t0")))
                .groupBy(*PLATE)
                .agg(F.max(MONTH).alias("_ma"))
            )
            # The earlier of the two months, or the other one if one is NULL.
            coverage = first_new.join(before, on=PLATE, how="left").withColumn("_from", F.least("_ma", "_from"))
            reached = (
                months.select(*PLATE, MONTH).distinct().join(coverage, on=PLATE).filter(F.col(MONTH) >= F.col("_from")).select(*PLATE, MONTH)
            )
            again = earlier.select("*", *plate).join(reached, on=[*PLATE, MONTH], how="left_semi")
            stored = stored.unionByName(again.select(*self.schema.names))
        result = self.recompute(stored)
        result = (
            result.withColumn(BUCKET, plate_partition(self.result_key, self.partitions))
            .withColumn(MONTH, month_cell(self.result_time))
            .withColumn(BATCH, F.lit(batch_id).cast("long"))
        )
        _overwrite(result, self.result_path, BUCKET, BATCH)
        # Last, so that readers keep the earlier results until these are there.
        coverage = coverage.select("_null", "_plate", "_from", BUCKET, F.lit(batch_id).cast("long").alias(BATCH))
        _overwrite(coverage, self.coverage_path, BUCKET, BATCH)

    def read(self, spark, schema: StructType) -> DataFrame:
        """The maintained results: per plate and month those of the latest batch covering them."""
        full = StructType(
            schema.fields
            + [StructField(MONTH, IntegerType()), StructField(BUCKET, IntegerType()), StructField(BATCH, LongType())]
        )
        results = read_or_empty(spark, self.result_path, full).select("*", *_plate_columns(self.result_key))
        coverage = read_or_empty(spark, self.coverage_path, COVERAGE_SCHEMA)
        first, last = coverage.agg(F.min(BATCH), F.max(BATCH)).first()
        if first == last:  # no batch has replaced results of another
            return results.filter(F.col(BATCH) == last).select(*schema.names)
        latest = (
            results.select(*PLATE, MONTH)
            .distinct()
            .join(coverage, on=PLATE)
            .filter(F.col("_from") <= F.col(MONTH))
            .groupBy(*PLATE, MONTH)
            .agg(F.max(BATCH).alias(BATCH))
        )
        return results.join(latest, on=[*PLATE, MONTH, BATCH], how="left_semi").select(*schema.names)
