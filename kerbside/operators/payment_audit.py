"""Gate stays that left without a payment or a booking, and what they would have cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.columns import canonical_plate
from kerbside.operators.consolidation import running_max
from kerbside.operators.sequence import day_bucket
from kerbside.session import bounded_broadcast

#: What stays have in common that should cost the same, closest first.
LEVELS = (("_lot", "_hours"), ("_hours",), ("_all",))
LEAST_OTHERS = 3


def _usable(start: str, end: str) -> Column:
    return (F.col("_plate") != "") & (F.col(end) >= F.col(start))


def with_status(stays: DataFrame, bookings: DataFrame) -> DataFrame:
    """Add ``status``: ``paid``, else ``booked`` if a booking of the plate shares a moment with the stay, else ``unpaid``.

    A booking overlaps a stay if, among those that start before the stay ends,
    the latest end is not before the stay's start.  So both are put in one
    order of time and no pairs of bookings and stays are formed.
    """
    rows = stays.withColumn("_plate", canonical_plate("license_plate_number"))
    open_ = F.col("revenue").isNull() & F.coalesce(_usable("entry_time", "exit_time"), F.lit(False))
    booked = bookings.withColumn("_plate", canonical_plate("carreg")).filter(_usable("startdate", "enddate"))
    events = (
        rows.filter(open_)
        .select("_plate", F.col("exit_time").alias("_at"), F.struct(*stays.columns).alias("_stay"))
        .unionByName(booked.select("_plate", F.col("startdate").alias("_at"), F.col("enddate").alias("_end")), allowMissingColumns=True)
        .withColumn("_day", day_bucket("_at"))
    )
    reached = running_max(events, ["_plate", "_day"], "_at", "_end", "_until").filter(F.col("_stay").isNotNull())
    checked = reached.select("_stay.*", F.when(F.col("_until") >= F.col("_stay.entry_time"), "booked").otherwise("unpaid").alias("status"))
    others = rows.filter(~open_).select(*stays.columns, F.when(F.col("revenue").isNotNull(), "paid").otherwise("unpaid").alias("status"))
    return checked.unionByName(others)


def _usual(rows: DataFrame, level: tuple[str, ...]) -> DataFrame:
    """Median fee of each group, and the two that it can become once one stay is left out.

    Fees are counted by amount first, so a group of any size is a few rows.
    """
    amounts = rows.filter(F.col("revenue") > 0).groupBy(*level, "revenue").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*level)
    upto = amounts.withColumn("_upto", F.sum("n").over(group.orderBy("revenue"))).withColumn("_n", F.sum("n").over(group))
    at = lambda rank: F.min(F.when(F.col("_upto") >= rank, F.col("revenue")))
    middle = F.ceil((F.col("_n") - 1) / 2)
    medians = upto.groupBy(*level).agg(
        F.max("_n").alias("_n"), at(F.ceil(F.col("_n") / 2)).alias("_median"), at(middle).alias("_lower"), at(middle + 1).alias("_upper")
    )
    return medians.select(*(F.col(c).alias(f"of{c}") for c in level), "_n", "_median", "_lower", "_upper")


def with_expected_fee(stays: DataFrame) -> DataFrame:
    """Add ``expected_fee``: the median of what other stays of as many started hours paid, in the same lot if enough did.

    A stay's own payment is left out: the median of the others is the value
    below or above the middle, depending on the side that the stay is on.
    """
    hours = F.greatest(F.ceil(F.col("duration_in_mins") / 60), F.lit(1))
    lot = F.coalesce(F.upper(F.trim("parking_lot_location")), F.lit(""))
    rows = learned = stays.withColumns({"_lot": lot, "_hours": F.coalesce(hours, F.lit(-1)), "_all": F.lit(0)})
    own = F.coalesce(F.col("revenue") > 0, F.lit(False))
    fees = []
    for i, level in enumerate(LEVELS):
        usual = bounded_broadcast(_usual(learned, level))
        same = [F.col(c) == F.col(f"of{c}") for c in level]
        others = F.col("_n") - own.cast("int")
        fee = F.when(~own, F.col("_median")).when(F.col("revenue") > F.col("_lower"), F.col("_lower")).otherwise(F.col("_upper"))
        rows = rows.join(usual, same, "left").withColumn(f"_fee{i}", F.when(others >= (1 if level == LEVELS[-1] else LEAST_OTHERS), fee))
        rows = rows.drop("_n", "_median", "_lower", "_upper", *(f"of{c}" for c in level))
        fees.append(f"_fee{i}")
    return rows.select(*stays.columns, F.coalesce(*fees).cast("double").alias("expected_fee"))
