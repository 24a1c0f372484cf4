"""Gate events to stays and transactions.

Gate and pay stations report single events (Entry, Rejection, Transaction,
Exit, ...).  These operators order each plate's events and turn them into
stays or entry/payment pairs.  Events are ordered by time, then by the source
id ``movement_id``; type, amount and lot break any remaining tie, so every
plate's sequence has one defined order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside import constants as C
from kerbside.functions.columns import is_valid_plate, minutes_crossed
from kerbside.operators.sequence import day_bucket, sequence_neighbors

TRANSACTION_COLUMNS = (
    "transaction_date",
    "revenue",
    "entry_date",
    "exit_date",
    "license_plate_number",
    "parking_lot_location",
    "source_system_name",
)
STAY_COLUMNS = (
    "license_plate_number",
    "parking_lot_location",
    "source_system_name",
    "entry_time",
    "exit_time",
    "revenue",
    "duration_in_mins",
)

# Stay pattern E(R*T?)?X?: the (previous, current) label pairs allowed inside a stay.
STRICT_STEPS = ("ER", "RR", "ET", "RT", "EX", "RX", "TX")
# With a late payment also accepted, a Transaction may follow the Exit.
LATE_PAYMENT_STEPS = STRICT_STEPS + ("XT",)


def valid_plates(events: DataFrame, plate: str = "PlateNo") -> DataFrame:
    """Drop events whose plate is NULL, '', '#' or starts with '0'."""
    return events.filter(is_valid_plate(plate))


def entry_and_payment(events: DataFrame) -> DataFrame:
    """Keep only Entry and Transaction events, as the transaction code does before sequencing."""
    return events.filter(F.col("MovementTypeDesig").isin(C.ENTRY, C.TRANSACTION))


# Events of a plate are ordered by time, then source id; type, amount and lot
# break the remaining ties, so only fully identical events share a place.
GATE_ORDER = ("Time", "movement_id", "MovementTypeDesig", "Amount", "CarparkDesig")


def _gate_order() -> list[Column]:
    return [F.col(c) for c in GATE_ORDER]


def _with_next(events: DataFrame) -> DataFrame:
    return sequence_neighbors(
        events, "PlateNo", _gate_order(), day_bucket("Time"), lead=("Time", "MovementTypeDesig", "Amount")
    )


def _as_transaction(seq: DataFrame, *extra: Column) -> DataFrame:
    """A gate event and its successor in the seven-column transaction layout."""
    return seq.select(
        F.col("next_Time").alias("transaction_date"),
        F.col("next_Amount").alias("revenue"),
        F.col("Time").alias("entry_date"),
        F.col("next_Time").alias("exit_date"),
        F.col("PlateNo").alias("license_plate_number"),
        F.col("CarparkDesig").alias("parking_lot_location"),
        F.lit(C.GATE_SOURCE).alias("source_system_name"),
        *extra,
    )


def _entry_then_payment(seq: DataFrame) -> DataFrame:
    return seq.filter((F.col("MovementTypeDesig") == C.ENTRY) & (F.col("next_MovementTypeDesig") == C.TRANSACTION))


def next_movement(events: DataFrame) -> DataFrame:
    """Every Entry or Transaction event with the time, type and amount of the plate's next such event.

    NULL plates form one sequence.  The next-event columns are NULL on a
    plate's last event.
    """
    seq = _with_next(entry_and_payment(events))
    return _as_transaction(seq, F.col("next_MovementTypeDesig").alias("next_movement_type"))


def pair_entry_payment(events: DataFrame) -> DataFrame:
    """Each Entry whose next Entry-or-Transaction event is a Transaction, as one gate transaction.

    The lot comes from the Entry; time and amount of the payment become the
    transaction and exit date and the revenue.
    """
    return _as_transaction(_entry_then_payment(_with_next(entry_and_payment(events))))


def match_adjacent_pair(events: DataFrame) -> DataFrame:
    """Entry immediately followed by Transaction in the unfiltered event sequence of a plate.

    Any event in between (Rejection, Exit, an unknown type) breaks the pair.
    """
    return _as_transaction(_entry_then_payment(_with_next(events)))


def paired_stays(events: DataFrame) -> DataFrame:
    """Entry followed directly by a payment, after removing duplicate events, with stay minutes.

    Duplicates are events equal in lot, plate, amount, type and time, whatever
    their source id.  Among equal times an Entry sorts before a Transaction,
    then the smaller amount, then the lot.
    """
    distinct = entry_and_payment(
        events.select("CarparkDesig", "PlateNo", "Amount", "MovementTypeDesig", "Time").distinct()
    )
    type_rank = F.when(F.col("MovementTypeDesig") == C.ENTRY, F.lit(0)).otherwise(F.lit(1))
    seq = sequence_neighbors(
        distinct,
        "PlateNo",
        [F.col("Time"), type_rank, F.col("Amount"), F.col("CarparkDesig")],
        day_bucket("Time"),
        lead=("Time", "MovementTypeDesig", "Amount"),
    )
    pairs = seq.filter((F.col("MovementTypeDesig") == C.ENTRY) & (F.col("next_MovementTypeDesig") == C.TRANSACTION))
    return pairs.select(
        F.col("PlateNo").alias("license_plate_number"),
        F.col("CarparkDesig").alias("parking_lot_location"),
        F.lit(C.GATE_SOURCE).alias("source_system_name"),
        F.col("Time").alias("entry_time"),
        F.col("next_Time").alias("exit_time"),
        F.col("next_Amount").alias("revenue"),
        minutes_crossed("Time", "next_Time").alias("duration_in_mins"),
    )


def label_movements(events: DataFrame) -> DataFrame:
    """Per event: the entry time, exit time and revenue it contributes to a stay."""
    t = F.col("MovementTypeDesig")
    return events.select(
        "movement_id",
        F.col("PlateNo").alias("license_plate_number"),
        F.col("CarparkDesig").alias("parking_lot_location"),
        t.alias("movement_type"),
        F.col("Time").alias("event_time"),
        F.when(t == C.ENTRY, F.col("Time")).alias("entry_time"),
        F.when(t.isin(C.TRANSACTION, C.EXIT), F.col("Time")).alias("exit_time"),
        F.when(t == C.TRANSACTION, F.col("Amount")).alias("revenue"),
    )


def _label(t: Column) -> Column:
    return (
        F.when(t == C.ENTRY, F.lit("E"))
        .when(t == C.REJECTION, F.lit("R"))
        .when(t == C.TRANSACTION, F.lit("T"))
        .when(t == C.EXIT, F.lit("X"))
        .otherwise(F.lit("O"))
    )


def match_stays(events: DataFrame, late_payment: bool = False) -> DataFrame:
    """Stays matched by the gate pattern Entry, optional Rejections and payment, optional Exit.

    Only valid plates take part.  Scanning a plate's events in order, every
    Entry starts a stay, which is the longest run of following events that fits
    ``E(R*T?)?X?``; events outside stays are skipped.  With ``late_payment`` a
    payment after the Exit also belongs to the stay (``E R* (T X? | X T?)``).
    Stays with neither payment nor Exit are dropped.  Exit time is the Exit's,
    else the payment's; revenue is the payment's amount, NULL without one.

    Every Entry starts a stay, so each event belongs to the stay of the latest
    Entry at or before it.  Inside a stay the longest fitting run is the prefix
    before the first event whose (previous, current) labels are not an allowed
    step; in that prefix the payment and the Exit are the stay's first ones.
    """
    steps = LATE_PAYMENT_STEPS if late_payment else STRICT_STEPS
    ordered = _gate_order()
    # Each Entry marks its stay; later rows carry the latest mark.  Exact
    # duplicate Entries share a mark, which gives the same stays: the first
    # copy alone never holds a payment or an Exit.
    labelled = (
        valid_plates(events)
        .withColumn("_label", _label(F.col("MovementTypeDesig")))
        .withColumn(
            "_stay",
            F.when(
                F.col("_label") == "E",
                F.struct(
                    F.col("Time").alias("t"), F.col("movement_id").alias("id"), F.col("CarparkDesig").alias("lot")
                ),
            ),
        )
    )
    carried = sequence_neighbors(
        labelled, "PlateNo", ordered, day_bucket("Time"), lag=("_label",), carry=("_stay",), position="_pos"
    )
    step = F.concat(F.col("prev__label"), F.col("_label"))
    pos = F.col("_pos")
    in_stay = carried.filter(F.col("last__stay").isNotNull()).withColumn(
        "_illegal", (F.col("_label") != "E") & ~F.coalesce(step.isin(*steps), F.lit(False))
    )
    per_stay = in_stay.groupBy("PlateNo", "last__stay").agg(
        F.min(F.when(F.col("_illegal"), pos)).alias("cut"),
        F.min(
            F.when(F.col("_label") == "T", F.struct(pos.alias("p"), F.col("Time").alias("t"), F.col("Amount").alias("amount")))
        ).alias("pay"),
        F.min(F.when(F.col("_label") == "X", F.struct(pos.alias("p"), F.col("Time").alias("t")))).alias("exit"),
    )

    def before_cut(p: Column) -> Column:
        return F.col("cut").isNull() | (p < F.col("cut"))

    stays = per_stay.select(
        F.col("PlateNo").alias("license_plate_number"),
        F.col("last__stay")["lot"].alias("parking_lot_location"),
        F.lit(C.GATE_SOURCE).alias("source_system_name"),
        F.col("last__stay")["t"].alias("entry_time"),
        F.when(before_cut(F.col("pay")["p"]), F.col("pay")).alias("pay"),
        F.when(before_cut(F.col("exit")["p"]), F.col("exit")).alias("exit"),
    ).filter(F.col("pay").isNotNull() | F.col("exit").isNotNull())
    exit_time = F.when(F.col("exit").isNotNull(), F.col("exit")["t"]).otherwise(F.col("pay")["t"])
    return stays.select(
        "license_plate_number",
        "parking_lot_location",
        "source_system_name",
        "entry_time",
        exit_time.alias("exit_time"),
        F.col("pay")["amount"].alias("revenue"),
        minutes_crossed(F.col("entry_time"), exit_time).alias("duration_in_mins"),
    )

