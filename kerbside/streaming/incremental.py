"""Keep a derived table current while its input arrives as a stream, late rows included.

Results such as gate pairs, stays or monthly KPIs depend on every input row of
their key (a plate, a month), and a late row can change results already
published.  So each micro-batch:

1. stores its raw rows under ``(partition, batch id)``.  A replayed batch
   (after a crash) overwrites exactly its own folders, so nothing is counted
   twice;
2. recomputes the result of the partitions the batch touched from all stored
   rows of those partitions, and overwrites those result partitions.  Each
   recomputed partition also gets a marker row, so a partition whose result
   became empty is still replaced.

No watermark is used and no row is ever dropped for lateness.  The batch
result is a pure function of the stored rows, so the final table is the same
whatever the arrival order or batch split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType, _parse_datatype_string

PART = "_part"
BATCH = "_batch"
MARKER = "_marker"


def plate_partition(plate: Column | str, partitions: int) -> Column:
    """Partition of a plate for incremental recomputation: a hash bucket, NULL plates included."""
    c = F.col(plate) if isinstance(plate, str) else plate
    return F.pmod(F.xxhash64(c), F.lit(partitions)).cast("int")


class PartitionedRecompute:
    """foreachBatch handler that maintains ``result_path`` from rows stored at ``rows_path``.

    ``part_of_row`` gives a stored row's partition, ``part_of_result`` a result
    row's partition (the same value for the same key), and ``recompute`` maps
    all stored rows of some partitions to their results.
    """

    def __init__(
        self,
        rows_path: str,
        result_path: str,
        row_schema: StructType,
        part_of_row: Column,
        part_of_result: Column,
        recompute: Callable[[DataFrame], DataFrame],
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.rows_path = rows_path
        self.result_path = result_path
        self.row_schema = row_schema
        self.part_of_row = part_of_row
        self.part_of_result = part_of_result
        self.recompute = recompute
        self.prepare = prepare

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.prepare(batch) if self.prepare else batch
        # The batch is used several times below; keep it for the handler's run.
        rows = (
            rows.withColumn(PART, self.part_of_row)
            .withColumn(BATCH, F.lit(batch_id).cast("long"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            self._apply(rows)
        finally:
            rows.unpersist()

    def _apply(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        # The touched partitions are at most the number of partitions, a small bounded list.
        touched = [r[0] for r in rows.select(PART).distinct().collect()]
        if not touched:
            return
        (
            rows.repartition(PART)  # one file a partition
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PART, BATCH)
            .parquet(self.rows_path)
        )
        stored_schema = StructType(
            self.row_schema.fields + [StructField(PART, rows.schema[PART].dataType), StructField(BATCH, LongType())]
        )
        stored = spark.read.schema(stored_schema).parquet(self.rows_path).filter(F.col(PART).isin(touched))
        result = self.recompute(stored.drop(PART, BATCH))
        result = result.withColumn(PART, self.part_of_result).withColumn(MARKER, F.lit(False))
        markers = spark.createDataFrame([(p,) for p in touched], StructType([rows.schema[PART]]))
        marker_rows = markers.select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in result.schema.fields if f.name not in (PART, MARKER)],
            F.col(PART),
            F.lit(True).alias(MARKER),
        )
        (
            result.unionByName(marker_rows)
            .repartition(PART)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PART)
            .parquet(self.result_path)
        )


def read_result(spark, path: str, schema: StructType, part_type: str) -> DataFrame:
    """The maintained table without its bookkeeping columns; empty before the first batch."""
    from kerbside.sources.sinks import read_or_empty

    full = StructType(
        schema.fields + [StructField(MARKER, BooleanType()), StructField(PART, _parse_datatype_string(part_type))]
    )
    df = read_or_empty(spark, path, full)
    return df.filter(~F.coalesce(F.col(MARKER), F.lit(False))).select(*[f.name for f in schema.fields])
