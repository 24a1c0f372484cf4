"""The star schema of parking transactions: facts, lots and plates."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.columns import canonical_plate, outer_trim
from kerbside.operators import star
from kerbside.plans.transactions import parking_transactions
from kerbside.session import table_path
from kerbside.sources.sinks import replace_table
from kerbside.sources.tables import read_table

FACT_COLUMNS = (
    "transaction_id",
    "fk_parkingattributes",
    "fk_parkingplatedata",
    "fk_entrydate",
    "fk_exitdate",
    "transaction_date",
    "revenue",
    "entry_date",
    "exit_date",
    "license_plate_number",
    "parking_lot_location",
    "source_system_name",
)


def star_path(spark: SparkSession, root: str, table: str) -> str:
    """Table of the star schema loaded from the input folder ``root``."""
    return table_path(spark, "gold", f"star-{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:12]}/{table}")


def _name(c: str) -> Column:
    return F.upper(outer_trim(c))


def _day_key(c: str) -> Column:
    return F.date_format(c, "yyyyMMdd").cast("int")


def star_schema_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the unified transactions as facts with lot, plate and date keys.

    Lots (with their source) and plates that the dimensions lack become new
    members first, and keep their keys in later runs.  Writes ``fact_parking``,
    ``dim_lot`` and ``dim_plate``; returns the facts, one row a transaction.
    """
    rows = parking_transactions(spark, root)
    lots, plates = read_table(spark, root, "dim_lot"), read_table(spark, root, "dim_plate")

    lot, lot_id = [_name("parking_lot_location"), _name("source_system_name")], [_name("carparklocation"), _name("datasourcename")]
    wanted = (
        rows.groupBy(*(c.alias(f"_{i}") for i, c in enumerate(lot)))
        .agg(F.min(outer_trim("parking_lot_location")).alias("carparklocation"), F.min("source_system_name").alias("datasourcename"))
        .filter((F.col("_0") != "") & (F.col("_1") != ""))
        .select("carparklocation", "datasourcename")
    )
    lots = star.with_new_members(lots, "pk_parkingattributes", lot_id, wanted, star_path(spark, root, "new_lots"))
    lots = replace_table(lots, star_path(spark, root, "dim_lot"))

    plate, plate_id = [canonical_plate("license_plate_number")], [canonical_plate("plateno")]
    wanted = rows.select(plate[0].alias("plateno"), F.lit(None).cast("string").alias("platestate")).filter(F.col("plateno") != "").distinct()
    plates = star.with_new_members(plates, "pk_parkingplatedata", plate_id, wanted, star_path(spark, root, "new_plates"))
    plates = replace_table(plates, star_path(spark, root, "dim_plate"))

    facts = star.look_up(rows, lots, "pk_parkingattributes", lot_id, lot, "fk_parkingattributes")
    facts = star.look_up(facts, plates, "pk_parkingplatedata", plate_id, plate, "fk_parkingplatedata").withColumns(
        {
            "fk_entrydate": _day_key("entry_date"),
            "fk_exitdate": _day_key("exit_date"),
            "transaction_id": F.monotonically_increasing_id(),
        }
    )
    return replace_table(facts.select(*FACT_COLUMNS), star_path(spark, root, "fact_parking"))
