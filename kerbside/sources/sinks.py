"""Table sinks.  Every write is idempotent, so a retried or repeated job cannot
double rows: tables are replaced whole, by partition, or appended per chunk only
after the chunk's keys are checked against what is already stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Materialize ``df`` as the table at ``path``, replacing earlier contents; returns a read of it."""
    # Static: partitions that the new contents lack go too, whatever the session's setting.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; other partitions stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished; Spark marks it last."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def create_empty_table(spark: SparkSession, path: str, schema: StructType | str, partition_by: list[str] | None = None) -> DataFrame:
    """Create an empty table with ``schema`` at ``path`` unless a table is already there."""
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_or_empty(spark, path, empty.schema)


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the table at ``path`` with ``schema``; an empty frame when nothing is stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_chunks(df: DataFrame, path: str, key: str, chunk_col: str, schema: StructType | str, run: Column) -> None:
    """Append ``df`` to the table at ``path`` one chunk at a time, skipping stored keys.

    ``chunk_col`` numbers the chunks.  Each chunk is written only with the
    ``key`` values not yet in the table, so a restart after a crash resumes
    where it stopped and never writes a key twice.  ``run`` tells this run's
    stored rows from those of other runs, which may hold the same keys.
    """
    spark = df.sparkSession
    chunks = [r[0] for r in df.select(chunk_col).distinct().orderBy(chunk_col).collect()]
    for chunk in chunks:
        stored = read_or_empty(spark, path, schema).filter(run).select(key)
        part = df.filter(F.col(chunk_col) == chunk).drop(chunk_col).join(stored, on=key, how="left_anti")
        part.write.mode("append").parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query for SQL users of this session without storing it."""
    df.createOrReplaceTempView(name)
    return df


def preview(df: DataFrame, n: int, *order: str) -> DataFrame:
    """The first ``n`` rows in ``order``: a bounded look at a result (top-n per task, then merged)."""
    return df.orderBy(*order).limit(n)
