"""Row numbers over tables of any size, with no group or table sorted in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.storage import stored
from kerbside.session import bounded_broadcast


def numbered(df: DataFrame, groups: list[str], order: list[Column]) -> DataFrame:
    """``df`` with ``place``, each row's number from 0 within its group, and ``size``, the rows of the group.

    The rows are written in order, range by range.  A row's number is then its
    number in its file, moved by what earlier files hold of the group; that
    takes one row a file and group.  NULL is a group of its own.  The order
    should leave no ties between different rows.  ``df`` must not have columns
    named ``place``, ``size``, ``in_file`` or ``at``.
    """
    keys = [F.col(g).asc_nulls_first() for g in groups] + order
    rows = stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys)).select(
        "*", F.col("_metadata.file_name").alias("in_file"), F.col("_metadata.row_index").alias("at")
    )
    group = Window.partitionBy(*groups)
    runs = (
        rows.groupBy("in_file", *groups)
        .agg(F.min("at").alias("first"), F.count("*").alias("n"))
        # File names start with the number of their range.
        .withColumn("shift", F.sum("n").over(group.orderBy("in_file")) - F.col("n") - F.col("first"))
        .withColumn("size", F.sum("n").over(group))
        .select(*(F.col(c).alias(f"run_{c}") for c in ["in_file", *groups]), "shift", "size")
    )
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"run_{c}")) for c in ["in_file", *groups]))
    return rows.join(bounded_broadcast(runs), same).select(
        *df.columns, (F.col("at") + F.col("shift")).alias("place"), "size"
    )
