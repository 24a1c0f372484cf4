"""Merge what several feeds report about the same stay of a car."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside import constants as C
from kerbside.functions.columns import canonical_plate
from kerbside.operators.sequence import day_bucket


def running_max(df: DataFrame, parts: list[str], at: str, value: str, name: str, earlier_only: bool = False) -> DataFrame:
    """Add ``name``: the largest ``value`` of the key's rows up to this row's time ``at``.

    ``parts`` names the key and the day of ``at``.  With ``earlier_only`` the row
    itself does not count, and of rows with equal times those that come before
    it in some order do.  A small table carries the maximum from day to day, so
    a key with a large share of all rows spreads over many tasks.
    """
    order = Window.partitionBy(*parts).orderBy(at)
    frame = order.rowsBetween(Window.unboundedPreceding, -1) if earlier_only else order.rangeBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(parts[0]).orderBy(parts[1]).rowsBetween(Window.unboundedPreceding, -1)
    days = df.groupBy(*parts).agg(F.max(value).alias("_reached"))
    carried = days.select(*parts, F.max("_reached").over(before).alias("_carried"))
    joined = df.withColumn("_inside", F.max(value).over(frame)).join(carried, on=parts, how="left")
    return joined.select(*df.columns, F.greatest("_inside", "_carried").alias(name))


def merged_start(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Distinct rows of ``df`` with ``merged_start``: the start of the merged interval that each belongs to.

    Intervals of a key merge when they share a moment, ends included, directly
    or through others.  A row opens a new interval when it starts after every
    earlier row has ended.  Neither ``key`` nor ``start`` may be NULL.
    """
    parts = [key, "_day"]
    # Dealt out once; the steps that follow keep to that.
    rows = df.withColumn("_day", day_bucket(start)).repartition(*parts).distinct()
    reached = running_max(rows, parts, start, end, "_until", earlier_only=True)
    opened = reached.withColumn("_opened", F.when(F.col("_until").isNull() | (F.col(start) > F.col("_until")), F.col(start)))
    return running_max(opened, parts, start, "_opened", "merged_start").select(*df.columns, "merged_start")


def comparable_plate(plate: Column | str) -> Column:
    """Plate without white space in upper case; NULL for blanks and placeholders."""
    p = canonical_plate(plate)
    return F.when(~p.isin("", *C.PLATE_PLACEHOLDERS) & ~p.startswith("0"), p)


def consolidated_stays(transactions: DataFrame) -> DataFrame:
    """One row per stay of a car from all records that overlap in time, with revenue per source system.

    Records without a usable plate, without a start or end, or ending before
    they start are left out; repeated records count once.
    """
    records = transactions.withColumn("license_plate_number", comparable_plate("license_plate_number")).filter(
        F.col("license_plate_number").isNotNull() & (F.col("exit_date") >= F.col("entry_date"))
    )
    stays = merged_start(records, "license_plate_number", "entry_date", "exit_date")
    lot, source = F.col("parking_lot_location"), F.col("source_system_name")

    def revenue(name: str) -> Column:
        return F.coalesce(F.sum(F.when(source == name, F.col("revenue"))), F.lit(0)).cast("decimal(28,2)")

    return stays.groupBy(F.col("license_plate_number").alias("plate"), F.col("merged_start").alias("entry_date")).agg(
        F.max("exit_date").alias("exit_date"),
        F.min_by(lot, F.struct(F.col("entry_date"), lot.isNull(), lot)).alias("parking_lot_location"),
        F.count(F.lit(1)).alias("records"),
        F.size(F.collect_set(source)).cast("bigint").alias("sources"),
        revenue(C.BOOKING_SOURCE).alias("booking_revenue"),
        revenue(C.VALET_SOURCE).alias("valet_revenue"),
        revenue(C.GATE_SOURCE).alias("gate_revenue"),
    )
