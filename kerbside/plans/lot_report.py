"""From the raw feeds to the monthly report per lot, in one run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import constants as C
from kerbside.functions.columns import canonical_plate, month_start, outer_trim
from kerbside.operators import sampling, vehicles
from kerbside.plans.enrichment import LAST_RUN, look_up_missing
from kerbside.plans.warehouse import star_schema_load
from kerbside.session import bounded_broadcast, table_path
from kerbside.sources.sinks import replace_table


def lot_sample(rows: DataFrame) -> DataFrame:
    """The monthly sample of each lot: paid transactions with a plate, valet ones from bookings only, up to the lot's quota."""
    lot, source = F.col("lot"), F.col("source_system_name")
    eligible = rows.filter(
        F.col("plate").isNotNull()
        & F.col("entry_date").isNotNull()
        & (F.col("revenue") > 0)
        & (~lot.isin(*C.VALET_LOTS) | (source == C.BOOKING_SOURCE))
    ).withColumn("month", month_start("entry_date"))
    key = F.md5(F.concat_ws("|", "plate", F.date_format("entry_date", "yyyy-MM-dd"), source))
    return sampling.quota_sample(eligible.select("lot", "month", "plate", "entry_date", "source_system_name"), lot, C.MONTHLY_QUOTAS, key, within=[F.col("month")])


def feeds_to_lot_report(spark: SparkSession, root: str, as_of: dt.date = LAST_RUN) -> DataFrame:
    """Load the feeds into the star schema, sample, look up and value vehicles, and report each lot's months.

    Returns a row per reported lot and exit month: transactions, revenue,
    distinct plates, and the sample that entered in that month with its mean
    vehicle value.  Lookups are saved before the report and never repeated.
    """
    name = F.upper(outer_trim("parking_lot_location"))
    lot = F.coalesce(*(F.when(name == known.upper(), F.lit(known)) for known in C.REPORTED_LOT_NAMES))
    plate = canonical_plate("license_plate_number")
    rows = (
        star_schema_load(spark, root)
        .withColumns({"lot": lot, "plate": F.when(~plate.isin("", "NONE"), plate)})
        .filter(F.col("lot").isNotNull())
    )
    sample = replace_table(lot_sample(rows), table_path(spark, "silver", "lot_sample"))
    _, ledger = look_up_missing(spark, root, sample, "lots", as_of)
    values = vehicles.vehicle_values(ledger).groupBy(canonical_plate("license_plate_number").alias("plate")).agg(
        F.avg("clean_market_value").alias("value")
    )
    sampled = (
        sample.join(values, on="plate", how="left")
        .groupBy(F.col("lot").alias("_lot"), F.col("month").alias("_month"))
        .agg(F.count(F.lit(1)).alias("sampled"), F.count("value").alias("valued"), F.avg("value").alias("avg_vehicle_value"))
    )
    # Summed by plate first, which also counts the plates and spreads a lot over many tasks.
    by_plate = rows.groupBy("lot", month_start("exit_date").alias("snapshot_month"), "plate").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("r"))
    months = by_plate.groupBy("lot", "snapshot_month").agg(
        F.sum("n").alias("txn_count"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.count("plate").alias("distinct_plates"),
    )
    same = (F.col("lot") == F.col("_lot")) & (F.col("snapshot_month") == F.col("_month"))
    report = months.join(bounded_broadcast(sampled), same, "left").select(
        "snapshot_month",
        F.col("lot").alias("parking_lot_location"),
        "txn_count",
        "revenue",
        "distinct_plates",
        F.coalesce("sampled", F.lit(0)).cast("bigint").alias("sampled"),
        F.coalesce("valued", F.lit(0)).cast("bigint").alias("valued"),
        "avg_vehicle_value",
    )
    return replace_table(report, table_path(spark, "gold", "lot_report"))
