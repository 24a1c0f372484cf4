"""Load transactions into a star schema whose dimensions grow with them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.session import bounded_broadcast
from kerbside.sources.sinks import read_or_empty

UNKNOWN_KEY = -1


def with_new_members(dimension: DataFrame, key: str, identity: list[Column], wanted: DataFrame, path: str) -> DataFrame:
    """``dimension`` with a new member for each row of ``wanted`` that it lacks.

    ``identity`` names what makes two members the same; ``wanted`` has the other
    columns of the dimension, one row a member.  New members are appended to
    the table at ``path`` and found there again by later runs.  Tasks give out
    keys on their own, above all present ones and with gaps between tasks.
    """
    spark = dimension.sparkSession
    members = dimension.unionByName(read_or_empty(spark, path, dimension.schema))
    present = members.select(*(c.alias(f"_{i}") for i, c in enumerate(identity)))
    same = reduce(Column.__and__, (c.eqNullSafe(F.col(f"_{i}")) for i, c in enumerate(identity)))
    last = members.agg(F.greatest(F.max(key), F.lit(0))).first()[0]
    new = wanted.join(present, same, "left_anti").withColumn(key, F.lit(last + 1) + F.monotonically_increasing_id())
    new.select(*dimension.columns).write.mode("append").parquet(path)
    return dimension.unionByName(read_or_empty(spark, path, dimension.schema))


def look_up(rows: DataFrame, members: DataFrame, key: str, identity: list[Column], wanted: list[Column], name: str) -> DataFrame:
    """``rows`` with ``name``, the smallest ``key`` of the members equal to ``wanted``; the unknown member's if one is blank."""
    ids = [f"_{i}" for i in range(len(identity))]
    keys = members.groupBy(*(c.alias(i) for c, i in zip(identity, ids))).agg(F.min(key).alias("_key"))
    same = reduce(Column.__and__, (c == F.col(i) for c, i in zip(wanted, ids)))
    blank = reduce(Column.__or__, (F.coalesce(c == "", F.lit(True)) for c in wanted))
    joined = rows.join(bounded_broadcast(keys), same, "left")
    return joined.withColumn(name, F.when(blank, F.lit(UNKNOWN_KEY).cast("bigint")).otherwise(F.col("_key"))).drop("_key", *ids)
