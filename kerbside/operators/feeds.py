"""Conform the booking, valet and gate feeds to the seven-column transaction layout."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside import constants as C
from kerbside.operators.gate import TRANSACTION_COLUMNS, pair_entry_payment


def conform_bookings(bookings: DataFrame) -> DataFrame:
    """Pre-booked stays; the transaction date is the booking date."""
    return bookings.select(
        F.col("bookingdate").alias("transaction_date"),
        F.col("paymenttotal").alias("revenue"),
        F.col("startdate").alias("entry_date"),
        F.col("enddate").alias("exit_date"),
        F.col("carreg").alias("license_plate_number"),
        F.col("carpark_desc").alias("parking_lot_location"),
        F.lit(C.BOOKING_SOURCE).alias("source_system_name"),
    )


def conform_valet(valet: DataFrame) -> DataFrame:
    """Valet stays; the departure is both transaction and exit date, the lot is the arrival kiosk."""
    return valet.select(
        F.col("Departure").alias("transaction_date"),
        F.col("Amount").alias("revenue"),
        F.col("Arrival").alias("entry_date"),
        F.col("Departure").alias("exit_date"),
        F.col("License").alias("license_plate_number"),
        F.col("ArrivalKiosk").alias("parking_lot_location"),
        F.lit(C.VALET_SOURCE).alias("source_system_name"),
    )


def union_feeds(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name; a stay reported by two feeds appears twice."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def parking_transactions(bookings: DataFrame, valet: DataFrame, gate_events: DataFrame) -> DataFrame:
    """One row per booking, per valet ticket and per gate Entry directly followed by a payment."""
    gate = pair_entry_payment(gate_events)
    return union_feeds(conform_bookings(bookings), conform_valet(valet), gate).select(*TRANSACTION_COLUMNS)
