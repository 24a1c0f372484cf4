"""Monthly revenue, transaction, plate and customer KPIs per reported lot.

Distinct counts are computed by first reducing to one row per (month, plate)
or (month, customer) with a flag per lot, then summing the flags.  That keeps
each shuffle keyed by a high-cardinality key and avoids expanding every fact
row once per distinct aggregate; revenue and counts ride along with the plate
reduction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside import constants as C
from kerbside.functions.columns import key_month
from kerbside.session import bounded_broadcast

LOT = "carparklocation"
# Type of a sum of money: a single-level sum of decimal(18,2) in Spark.
MONEY_SUM = "decimal(28,2)"


def reported_lots(dim_lot: DataFrame) -> DataFrame:
    """The lot dimension restricted to the four reported lots; broadcast after a size check."""
    return bounded_broadcast(dim_lot.filter(F.col(LOT).isin(*C.REPORTED_LOT_NAMES)))


def attach_lot(fact: DataFrame, lots: DataFrame) -> DataFrame:
    """Inner join of fact rows to their lot, adding location and data source."""
    return fact.join(lots, fact["fk_parkingattributes"] == lots["pk_parkingattributes"], "inner").drop(
        "pk_parkingattributes"
    )


def kpi_rows(fact: DataFrame, dim_lot: DataFrame) -> DataFrame:
    """Fact rows of the reported lots without an error code, with their exit month.

    A NULL error code is not '' and is dropped; refunds stay.  A NULL or
    invalid exit key gives a NULL month, which forms its own report row.
    """
    kept = fact.filter(F.col("errorcode") == "").select(
        "fk_parkingattributes", "fk_exitdate", "revenue", "plateno", "fk_parkingcustomer"
    )
    return attach_lot(kept, reported_lots(dim_lot).select("pk_parkingattributes", LOT)).select(
        key_month("fk_exitdate").alias("snapshot_month"),
        F.col(LOT),
        "revenue",
        "plateno",
        "fk_parkingcustomer",
    )


def _is(lot: str) -> Column:
    return F.col(LOT) == lot


def _join_month(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    r = right.withColumnRenamed("snapshot_month", "_m")
    return left.join(r, left["snapshot_month"].eqNullSafe(r["_m"]), how).drop("_m")


def _distinct_by_lot(rows: DataFrame, key: str, prefix: str, total: str, suffix: str) -> DataFrame:
    per_key = rows.filter(F.col(key).isNotNull()).groupBy("snapshot_month", key).agg(
        *[F.max(_is(lot).cast("int")).alias(p) for lot, p in C.REPORTED_LOTS]
    )
    return per_key.groupBy("snapshot_month").agg(
        *[F.sum(p).cast("bigint").alias(f"{prefix}{p}{suffix}") for _, p in C.REPORTED_LOTS],
        F.count(F.lit(1)).alias(total),
    )


def wide_kpis(rows: DataFrame) -> DataFrame:
    """One row per month: revenue, transactions, distinct plates and distinct customers per lot and in total.

    Revenue and counts are first summed per (month, plate) together with the
    per-lot plate flags, so one shuffle serves both; partial sums combine
    exactly (a sum is NULL only when all its inputs are).  Customers need their
    own (month, customer) reduction.
    """
    per_plate = rows.groupBy("snapshot_month", "plateno").agg(
        *[F.sum(F.when(_is(lot), F.col("revenue")).otherwise(F.lit(0))).alias(f"{p}_revenue") for lot, p in C.REPORTED_LOTS],
        F.sum("revenue").alias("total_revenue"),
        *[F.count_if(_is(lot)).alias(f"{p}_txn_count") for lot, p in C.REPORTED_LOTS],
        F.count(F.lit(1)).alias("total_txn_count"),
        *[F.max(_is(lot).cast("int")).alias(f"_{p}") for lot, p in C.REPORTED_LOTS],
    )
    has_plate = F.col("plateno").isNotNull()
    monthly = per_plate.groupBy("snapshot_month").agg(
        *[F.sum(f"{p}_revenue").cast(MONEY_SUM).alias(f"{p}_revenue") for _, p in C.REPORTED_LOTS],
        F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
        *[F.sum(f"{p}_txn_count").cast("bigint").alias(f"{p}_txn_count") for _, p in C.REPORTED_LOTS],
        F.sum("total_txn_count").cast("bigint").alias("total_txn_count"),
        *[
            F.coalesce(F.sum(F.when(has_plate, F.col(f"_{p}"))), F.lit(0)).cast("bigint").alias(f"distinct_{p}_plateno")
            for _, p in C.REPORTED_LOTS
        ],
        F.count_if(has_plate).alias("total_distinct_plateno"),
    )
    customers = _distinct_by_lot(
        rows, "fk_parkingcustomer", "distinct_", "total_distinct_parkingcustomers", "_parkingcustomer"
    )
    out = _join_month(monthly, customers)
    for c in [f"distinct_{p}_parkingcustomer" for _, p in C.REPORTED_LOTS] + ["total_distinct_parkingcustomers"]:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("bigint")))
    return out.select(*WIDE_KPI_COLUMNS)


WIDE_KPI_COLUMNS = (
    ["snapshot_month"]
    + [f"{p}_revenue" for _, p in C.REPORTED_LOTS]
    + ["total_revenue"]
    + [f"{p}_txn_count" for _, p in C.REPORTED_LOTS]
    + ["total_txn_count"]
    + [f"distinct_{p}_plateno" for _, p in C.REPORTED_LOTS]
    + ["total_distinct_plateno"]
    + [f"distinct_{p}_parkingcustomer" for _, p in C.REPORTED_LOTS]
    + ["total_distinct_parkingcustomers"]
)

# Averages follow the snapshot's historical column order.
AVERAGE_ORDER = ("t2_valet", "t1_valet", "t1_plaza", "t2_plaza")


_SUMS = [f"{p}_revenue" for _, p in C.REPORTED_LOTS] + ["total_revenue"] + [f"{p}_txn_count" for _, p in C.REPORTED_LOTS] + ["total_txn_count"]
_FLAGS = [f"in_{p}" for _, p in C.REPORTED_LOTS]


def kpi_partials(rows: DataFrame) -> DataFrame:
    """What each plate and each customer adds to a month's KPIs; partials of several batches merge.

    One row per month and plate with its revenue, transactions and lots, and
    one per month and customer with its lots.  ``of`` tells them apart and ``key``
    is the plate or customer; transactions without a plate have one row, those
    without a customer none.
    """
    flags = [F.max(_is(lot)).alias(f"in_{p}") for lot, p in C.REPORTED_LOTS]
    sums = [F.sum(F.when(_is(lot), F.col("revenue")).otherwise(F.lit(0))).cast(MONEY_SUM).alias(f"{p}_revenue") for lot, p in C.REPORTED_LOTS]
    counts = [F.count_if(_is(lot)).alias(f"{p}_txn_count") for lot, p in C.REPORTED_LOTS]
    plates = rows.groupBy("snapshot_month", F.lit("plate").alias("of"), F.col("plateno").alias("key")).agg(
        *sums, F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"), *counts, F.count(F.lit(1)).alias("total_txn_count"), *flags
    )
    customers = (
        rows.filter(F.col("fk_parkingcustomer").isNotNull())
        .groupBy("snapshot_month", F.lit("customer").alias("of"), F.col("fk_parkingcustomer").cast("string").alias("key"))
        .agg(*flags)
    )
    return plates.unionByName(customers, allowMissingColumns=True)


def merged_totals(partials: DataFrame, *groups: str) -> DataFrame:
    """Sums and distinct counts of partials by ``groups``, among them the month and ``of``; each key counts once."""
    keys = partials.groupBy(*groups, "key").agg(*[F.sum(c).alias(c) for c in _SUMS], *[F.max(c).alias(c) for c in _FLAGS])
    known = F.col("key").isNotNull()
    return keys.groupBy(*groups).agg(
        *[F.sum(c).cast(MONEY_SUM if c.endswith("revenue") else "bigint").alias(c) for c in _SUMS],
        *[F.count_if(known & F.col(c)).alias(c) for c in _FLAGS],
        F.count_if(known).alias("in_any"),
    )


def kpis_of_totals(totals: DataFrame) -> DataFrame:
    """The wide KPIs, one row per month, from totals of disjoint sets of keys."""
    def distinct(flag: str, of: str, name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("of") == of, F.col(flag))), F.lit(0)).cast("bigint").alias(name)

    out = totals.groupBy("snapshot_month").agg(
        *[F.sum(c).cast(MONEY_SUM if c.endswith("revenue") else "bigint").alias(c) for c in _SUMS],
        *[distinct(f"in_{p}", "plate", f"distinct_{p}_plateno") for _, p in C.REPORTED_LOTS],
        distinct("in_any", "plate", "total_distinct_plateno"),
        *[distinct(f"in_{p}", "customer", f"distinct_{p}_parkingcustomer") for _, p in C.REPORTED_LOTS],
        distinct("in_any", "customer", "total_distinct_parkingcustomers"),
    )
    return out.select(*WIDE_KPI_COLUMNS)


def long_kpis(rows: DataFrame) -> DataFrame:
    """One row per month and lot that has kept rows: count, revenue, distinct plates and customers.

    Counts and revenue are summed per (month, lot, plate) first, so the same
    shuffle also yields the distinct plates; customers take their own reduction.
    """
    keys = ["snapshot_month", LOT]
    per_plate = rows.groupBy(*keys, "plateno").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("r"))
    additive = per_plate.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("txn_count"),
        F.sum("r").cast(MONEY_SUM).alias("revenue"),
        F.count_if(F.col("plateno").isNotNull()).alias("distinct_plates"),
    )
    customers = (
        rows.filter(F.col("fk_parkingcustomer").isNotNull())
        .select(*keys, "fk_parkingcustomer")
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("distinct_customers"))
    )
    o = customers.withColumnRenamed("snapshot_month", "_m").withColumnRenamed(LOT, "_l")
    out = additive.join(o, additive["snapshot_month"].eqNullSafe(o["_m"]) & (additive[LOT] == o["_l"]), "left")
    return out.drop("_m", "_l").select(
        "snapshot_month",
        F.col(LOT).alias("parking_lot_location"),
        "txn_count",
        "revenue",
        "distinct_plates",
        F.coalesce("distinct_customers", F.lit(0).cast("bigint")).alias("distinct_customers"),
    )


def valued_sample(history: DataFrame, values: DataFrame) -> DataFrame:
    """Sample rows joined to vehicle values on the exact plate text; several values per plate multiply rows."""
    v = values.select(F.col("license_plate_number"), F.col("clean_market_value"))
    return history.join(v, history["plateno"] == v["license_plate_number"], "inner").select(
        key_month("fk_entrydate").alias("snapshot_month"), F.col(LOT), "clean_market_value"
    )


def sample_value_averages(history: DataFrame, values: DataFrame) -> DataFrame:
    """Mean sampled vehicle value per entry month, one column per reported lot."""
    lot_prefix = dict((p, lot) for lot, p in C.REPORTED_LOTS)
    return valued_sample(history, values).groupBy("snapshot_month").agg(
        *[
            F.avg(F.when(_is(lot_prefix[p]), F.col("clean_market_value"))).alias(
                f"{p}_sample_avg_vehicle_retail_value"
            )
            for p in AVERAGE_ORDER
        ]
    )


def monthly_snapshot(rows: DataFrame, history: DataFrame, values: DataFrame) -> DataFrame:
    """Wide KPIs by exit month with the sampled mean values of the same month as entry month."""
    out = _join_month(wide_kpis(rows), sample_value_averages(history, values))
    return out.orderBy("snapshot_month")
