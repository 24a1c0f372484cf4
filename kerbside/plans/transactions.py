"""Queries over the feeds: the unified transaction table, gate pairs, stays and
feed checks.  Each query takes a session and the folder holding the input
tables and returns a DataFrame; queries whose job publishes a table also write
it below the session's shared folder.

The ``*_SQL`` constants state the same results in plain SQL over tables named
as the inputs; the tests compare each query with its statement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from kerbside import constants as C
from kerbside.functions.columns import canonical_plate, is_valid_plate
from kerbside.operators import consolidation, feeds, gate, payment_audit
from kerbside.session import bounded_broadcast, table_path
from kerbside.sources.sinks import replace_table
from kerbside.sources.tables import read_table


def _gate(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gate_movements")


def unified_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The seven-column union of the three feeds, without writing it."""
    return feeds.parking_transactions(
        read_table(spark, root, "car_bookings"), read_table(spark, root, "valet_tickets"), _gate(spark, root)
    )


def parking_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Union of booking, valet and gate feeds; replaces the parking transaction table."""
    return replace_table(unified_transactions(spark, root), table_path(spark, "silver", "parking_transaction"))


def consolidated_stays(spark: SparkSession, root: str) -> DataFrame:
    """One record per real stay, merged from what booking, valet and gate feeds report about a car at one time."""
    return consolidation.consolidated_stays(parking_transactions(spark, root))


def next_movement(spark: SparkSession, root: str) -> DataFrame:
    """Every Entry or Transaction event with the plate's next such event (NULL on the last)."""
    return gate.next_movement(_gate(spark, root))


def paired_stays(spark: SparkSession, root: str) -> DataFrame:
    """Entry directly followed by a payment after removing duplicate events, with stay minutes."""
    return gate.paired_stays(_gate(spark, root))


def adjacent_entry_payment(spark: SparkSession, root: str) -> DataFrame:
    """Entry immediately followed by a Transaction in the unfiltered event sequence."""
    return gate.match_adjacent_pair(_gate(spark, root))


def match_stays(spark: SparkSession, root: str) -> DataFrame:
    """Stays matched by Entry, optional Rejections and payment, optional Exit."""
    return gate.match_stays(_gate(spark, root))


def match_stays_late_payment(spark: SparkSession, root: str) -> DataFrame:
    """Stays as in ``match_stays``, also keeping a payment made after the Exit."""
    return gate.match_stays(_gate(spark, root), late_payment=True)


def gate_payment_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each gate stay with whether it was paid, booked or neither, and what such a stay usually costs."""
    stays = gate.match_stays(_gate(spark, root), late_payment=True)
    stays = replace_table(stays, table_path(spark, "silver", "gate_stay"))
    audited = payment_audit.with_expected_fee(payment_audit.with_status(stays, read_table(spark, root, "car_bookings")))
    return audited.drop("duration_in_mins")


def label_movements(spark: SparkSession, root: str) -> DataFrame:
    """Each gate event with the entry time, exit time and revenue it contributes."""
    return gate.label_movements(_gate(spark, root))


def plate_event_history(spark: SparkSession, root: str, plate: str = "EXP4417") -> DataFrame:
    """All gate events of one plate (exact text), ordered by time, then id (then type, amount, lot)."""
    ev = _gate(spark, root)
    return ev.filter(F.col("PlateNo") == plate).orderBy(*gate.GATE_ORDER)


def first_plates_events(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """All gate events of the first ``n`` distinct plates in binary order: a bounded working subset."""
    ev = _gate(spark, root)
    plates = ev.select("PlateNo").filter(F.col("PlateNo").isNotNull()).distinct().orderBy("PlateNo").limit(n)
    return ev.join(bounded_broadcast(plates), on="PlateNo", how="left_semi").select(*ev.columns)


def transactions_by_source_month(spark: SparkSession, root: str) -> DataFrame:
    """Rows, revenue and distinct plates per source system and transaction month."""
    t = unified_transactions(spark, root)
    return t.groupBy("source_system_name", F.trunc(F.to_date("transaction_date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("revenue").alias("revenue"),
        F.count_distinct("license_plate_number").alias("distinct_plates"),
    )


def stay_duration_by_lot_month(spark: SparkSession, root: str) -> DataFrame:
    """Matched stays per lot and entry month: paid share, mean and longest minutes, revenue."""
    s = gate.match_stays(_gate(spark, root))
    return s.groupBy("parking_lot_location", F.trunc(F.to_date("entry_time"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("stays"),
        F.count("revenue").alias("paid_stays"),
        F.avg("duration_in_mins").alias("avg_minutes"),
        F.max("duration_in_mins").alias("max_minutes"),
        F.sum("revenue").alias("revenue"),
    )


def approx_stay_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of stay minutes per lot (rank error about 1/accuracy)."""
    s = gate.match_stays(_gate(spark, root))
    q = F.percentile_approx("duration_in_mins", [0.5, 0.9], accuracy)
    return s.groupBy("parking_lot_location").agg(F.count(F.lit(1)).alias("stays"), q.alias("_q")).select(
        "parking_lot_location",
        "stays",
        F.col("_q")[0].alias("p50_minutes"),
        F.col("_q")[1].alias("p90_minutes"),
    )


def _hour_index(ts: Column) -> Column:
    """Hours since 1970-01-01 00:00 of a zone-less timestamp."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(ts)


def lot_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Cars on site per lot and hour, from matched gate stays, for capacity planning.

    A stay occupies every hour from its entry hour to its exit hour, both
    included.  Each stay adds +1 at its entry hour and -1 after its exit hour;
    the deltas are summed per (lot, hour) inside each task before the shuffle,
    and a running total over a dense hour grid per lot gives the occupancy.
    The grid grows with the time span covered, not with the number of stays.
    Stays without an entry or exit time, or ending before they start, are left out.
    """
    stays = gate.match_stays(_gate(spark, root)).filter(
        F.col("entry_time").isNotNull() & F.col("exit_time").isNotNull() & (F.col("exit_time") >= F.col("entry_time"))
    )
    lot, start, end = F.col("parking_lot_location"), _hour_index(F.col("entry_time")), _hour_index(F.col("exit_time"))
    deltas = stays.select(
        lot.alias("lot"),
        F.explode(
            F.array(
                F.struct(start.alias("h"), F.lit(1).alias("d"), F.lit(1).alias("a")),
                F.struct((end + 1).alias("h"), F.lit(-1).alias("d"), F.lit(0).alias("a")),
            )
        ).alias("e"),
    )
    per_hour = deltas.groupBy("lot", F.col("e.h").alias("h")).agg(
        F.sum("e.d").alias("delta"), F.sum("e.a").alias("arrivals")
    )
    span = per_hour.groupBy("lot").agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    grid = span.select("lot", F.explode(F.sequence("lo", "hi")).alias("h"))
    # Stays without a lot are a group of their own.
    found = per_hour.select(F.col("lot").alias("_lot"), F.col("h").alias("_h"), "delta", "arrivals")
    dense = grid.join(found, F.col("lot").eqNullSafe(F.col("_lot")) & (F.col("h") == F.col("_h")), "left").drop("_lot", "_h")
    w = Window.partitionBy("lot").orderBy("h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    occ = dense.withColumn("cars_on_site", F.sum(F.coalesce("delta", F.lit(0))).over(w))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("h") / 24).cast("int"))
    return occ.filter(F.col("cars_on_site") > 0).select(
        F.col("lot").alias("parking_lot_location"),
        day.alias("day"),
        F.pmod(F.col("h"), F.lit(24)).cast("int").alias("hour"),
        F.col("cars_on_site").cast("bigint").alias("cars_on_site"),
        F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals"),
    )


def gate_booking_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each booking row with whether the gate feed shows a matched stay for it.

    A booking is seen at the gate when a matched gate stay has the same plate
    (white space removed, upper-cased) and enters on the booking's start day.
    Unseen bookings point at no-shows or plates the gate camera misread.
    Gate stays are reduced to distinct (plate, day) pairs before the join, so
    a plate with very many stays does not multiply booking rows.
    """
    bookings = read_table(spark, root, "car_bookings")
    stays = gate.match_stays(_gate(spark, root))
    seen = (
        stays.select(canonical_plate("license_plate_number").alias("plate"), F.to_date("entry_time").alias("day"))
        .filter(F.col("day").isNotNull())
        .distinct()
        .withColumn("seen_at_gate", F.lit(True))
    )
    keyed = bookings.select(
        "bookingref",
        canonical_plate("carreg").alias("plate"),
        F.to_date("startdate").alias("day"),
        F.col("carpark_desc").alias("parking_lot_location"),
    )
    joined = keyed.join(seen, on=["plate", "day"], how="left")
    return joined.select(
        "bookingref",
        F.col("plate").alias("license_plate_number"),
        F.col("day").alias("entry_day"),
        "parking_lot_location",
        F.coalesce("seen_at_gate", F.lit(False)).alias("seen_at_gate"),
    )


def _movement_reasons(ev: DataFrame) -> DataFrame:
    """Gate events grouped by identical content, with the reason of the first copy and the copy count."""
    grouped = ev.groupBy(*ev.columns).agg(F.count(F.lit(1)).alias("copies"))
    reason = (
        F.when(~is_valid_plate("PlateNo"), F.lit("invalid_plate"))
        .when(~F.coalesce(F.col("MovementTypeDesig").isin(*C.STAY_MOVEMENT_TYPES), F.lit(False)), F.lit("unknown_type"))
        .otherwise(F.lit("ok"))
    )
    return grouped.withColumn("reason", reason)


def _expand_copies(grouped: DataFrame) -> DataFrame:
    """One row per event copy with its reason: the first copy of a usable event is 'ok', later ones 'duplicate'."""
    cols = [c for c in grouped.columns if c not in ("copies", "reason")]
    firsts = grouped.filter(F.col("reason") == "ok").select(*cols, "reason")
    repeats = grouped.select(
        *cols,
        F.when(F.col("reason") == "ok", F.lit("duplicate")).otherwise(F.col("reason")).alias("reason"),
        F.when(F.col("reason") == "ok", F.col("copies") - 1).otherwise(F.col("copies")).alias("_n"),
    ).filter(F.col("_n") > 0)
    expanded = repeats.select(*cols, "reason", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_i")).drop("_i")
    return firsts.unionByName(expanded)


def validated_movements(events: DataFrame) -> DataFrame:
    """Every gate event with its reason: invalid_plate, unknown_type, duplicate (a later copy) or ok."""
    return _expand_copies(_movement_reasons(events))


def movement_validation(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per validation reason; unusable events are written to a quarantine table.

    The counts are observed on the grouped events while the quarantine table is
    written, so the events are read and grouped once.
    """
    grouped = _movement_reasons(_gate(spark, root))
    reason, copies = F.col("reason"), F.col("copies")
    obs = Observation("movement_reasons")
    observed = grouped.observe(
        obs,
        F.count_if(reason == "ok").alias("ok"),
        F.coalesce(F.sum(F.when(reason == "ok", copies - 1)), F.lit(0)).alias("duplicate"),
        F.coalesce(F.sum(F.when(reason == "invalid_plate", copies)), F.lit(0)).alias("invalid_plate"),
        F.coalesce(F.sum(F.when(reason == "unknown_type", copies)), F.lit(0)).alias("unknown_type"),
    )
    replace_table(_expand_copies(observed).filter(reason != "ok"), table_path(spark, "quarantine", "gate_movements"))
    counts = obs.get
    rows = [(r, int(counts[r])) for r in ("ok", "duplicate", "invalid_plate", "unknown_type") if counts[r]]
    return spark.createDataFrame(rows, "reason STRING, rows BIGINT")


def cross_feed_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """(plate, entry day) pairs reported by two or more source systems."""
    t = unified_transactions(spark, root)
    keyed = t.select(
        canonical_plate("license_plate_number").alias("plate"),
        F.to_date("entry_date").alias("entry_day"),
        "source_system_name",
    ).filter(F.col("plate").isNotNull() & (F.col("plate") != ""))
    return (
        keyed.groupBy("plate", "entry_day")
        .agg(F.count_distinct("source_system_name").alias("sources"))
        .filter(F.col("sources") >= 2)
    )


def heavy_hitter_plates(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Plates holding at least ``share`` of all gate events, with their row counts.

    Counts are exact: a per-plate count is combined inside each task before the
    shuffle, so it costs one small aggregate.  The total is a scalar subquery.
    """
    ev = _gate(spark, root)
    total = ev.select(F.count(F.lit(1))).scalar()
    counts = ev.filter(F.col("PlateNo").isNotNull()).groupBy("PlateNo").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") >= total * F.lit(share)).select(
        F.col("PlateNo").alias("plateno"), F.col("n").cast("double").alias("estimated_rows")
    )


_GATE_ORDER = 'ORDER BY "Time" ASC NULLS FIRST, movement_id ASC NULLS FIRST, "MovementTypeDesig" ASC NULLS FIRST, "Amount" ASC NULLS FIRST, "CarparkDesig" ASC NULLS FIRST'

NEXT_MOVEMENT_SQL = f"""
SELECT lead("Time") OVER w AS transaction_date, lead("Amount") OVER w AS revenue, "Time" AS entry_date,
       lead("Time") OVER w AS exit_date, "PlateNo" AS license_plate_number, "CarparkDesig" AS parking_lot_location,
       'SKIDATA' AS source_system_name, lead("MovementTypeDesig") OVER w AS next_movement_type
FROM gate_movements WHERE "MovementTypeDesig" IN ('Entry', 'Transaction')
WINDOW w AS (PARTITION BY "PlateNo" {_GATE_ORDER})
"""

PARKING_TRANSACTIONS_SQL = """
WITH nm AS (
  SELECT "Time", "PlateNo", "CarparkDesig", "MovementTypeDesig",
         lead("Time") OVER w AS nt, lead("Amount") OVER w AS na, lead("MovementTypeDesig") OVER w AS ntype
  FROM gate_movements WHERE "MovementTypeDesig" IN ('Entry', 'Transaction')
  WINDOW w AS (PARTITION BY "PlateNo" ORDER BY "Time" ASC NULLS FIRST, movement_id ASC NULLS FIRST, "MovementTypeDesig" ASC NULLS FIRST, "Amount" ASC NULLS FIRST, "CarparkDesig" ASC NULLS FIRST)
)
SELECT bookingdate AS transaction_date, paymenttotal AS revenue, startdate AS entry_date, enddate AS exit_date,
       carreg AS license_plate_number, carpark_desc AS parking_lot_location, 'CHAUNTRY' AS source_system_name
FROM car_bookings
UNION ALL
SELECT "Departure", "Amount", "Arrival", "Departure", "License", "ArrivalKiosk", 'FLASH_VALET' FROM valet_tickets
UNION ALL
SELECT nt, na, "Time", nt, "PlateNo", "CarparkDesig", 'SKIDATA' FROM nm
WHERE "MovementTypeDesig" = 'Entry' AND ntype = 'Transaction'
"""

CONSOLIDATED_STAYS_SQL = f"""
WITH t AS (
  SELECT DISTINCT * REPLACE (upper(regexp_replace(license_plate_number, '\\s+', '', 'g')) AS license_plate_number)
  FROM ({PARKING_TRANSACTIONS_SQL}) x WHERE exit_date >= entry_date
), v AS (
  SELECT * FROM t WHERE license_plate_number NOT IN ('', '#', 'TBC', 'UNKNOWN', 'NONE') AND NOT starts_with(license_plate_number, '0')
), f AS (
  SELECT *, max(exit_date) OVER (PARTITION BY license_plate_number ORDER BY entry_date, exit_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until
  FROM v
), s AS (
  SELECT *, max(CASE WHEN until IS NULL OR entry_date > until THEN entry_date END)
              OVER (PARTITION BY license_plate_number ORDER BY entry_date) AS stay
  FROM f
)
SELECT license_plate_number AS plate, stay AS entry_date, max(exit_date) AS exit_date,
       first(parking_lot_location ORDER BY entry_date, parking_lot_location NULLS LAST) AS parking_lot_location,
       count(*) AS records, count(DISTINCT source_system_name) AS sources,
       coalesce(sum(revenue) FILTER (WHERE source_system_name = 'CHAUNTRY'), 0) AS booking_revenue,
       coalesce(sum(revenue) FILTER (WHERE source_system_name = 'FLASH_VALET'), 0) AS valet_revenue,
       coalesce(sum(revenue) FILTER (WHERE source_system_name = 'SKIDATA'), 0) AS gate_revenue
FROM s GROUP BY 1, 2
"""

ADJACENT_ENTRY_PAYMENT_SQL = """
WITH nm AS (
  SELECT "Time", "PlateNo", "CarparkDesig", "MovementTypeDesig",
         lead("Time") OVER w AS nt, lead("Amount") OVER w AS na, lead("MovementTypeDesig") OVER w AS ntype
  FROM gate_movements
  WINDOW w AS (PARTITION BY "PlateNo" ORDER BY "Time" ASC NULLS FIRST, movement_id ASC NULLS FIRST, "MovementTypeDesig" ASC NULLS FIRST, "Amount" ASC NULLS FIRST, "CarparkDesig" ASC NULLS FIRST)
)
SELECT nt AS transaction_date, na AS revenue, "Time" AS entry_date, nt AS exit_date,
       "PlateNo" AS license_plate_number, "CarparkDesig" AS parking_lot_location, 'SKIDATA' AS source_system_name
FROM nm WHERE "MovementTypeDesig" = 'Entry' AND ntype = 'Transaction'
"""

PAIRED_STAYS_SQL = """
WITH d AS (
  SELECT DISTINCT "CarparkDesig", "PlateNo", "Amount", "MovementTypeDesig", "Time" FROM gate_movements
), nm AS (
  SELECT *, lead("Time") OVER w AS nt, lead("Amount") OVER w AS na, lead("MovementTypeDesig") OVER w AS ntype
  FROM d WHERE "MovementTypeDesig" IN ('Entry', 'Transaction')
  WINDOW w AS (PARTITION BY "PlateNo" ORDER BY "Time" ASC NULLS FIRST,
               CASE WHEN "MovementTypeDesig" = 'Entry' THEN 0 ELSE 1 END,
               "Amount" ASC NULLS FIRST, "CarparkDesig" ASC NULLS FIRST)
)
SELECT "PlateNo" AS license_plate_number, "CarparkDesig" AS parking_lot_location, 'SKIDATA' AS source_system_name,
       "Time" AS entry_time, nt AS exit_time, na AS revenue,
       date_diff('minute', date_trunc('minute', "Time"), date_trunc('minute', nt)) AS duration_in_mins
FROM nm WHERE "MovementTypeDesig" = 'Entry' AND ntype = 'Transaction'
"""


def _match_stays_sql(steps: tuple[str, ...]) -> str:
    allowed = ", ".join(f"'{s}'" for s in steps)
    return f"""
WITH ev AS (
  SELECT *, CASE "MovementTypeDesig" WHEN 'Entry' THEN 'E' WHEN 'Rejection' THEN 'R'
            WHEN 'Transaction' THEN 'T' WHEN 'Exit' THEN 'X' ELSE 'O' END AS lab
  FROM gate_movements
  WHERE "PlateNo" IS NOT NULL AND "PlateNo" NOT IN ('', '#') AND NOT starts_with("PlateNo", '0')
), seq AS (
  SELECT *, row_number() OVER w AS rn, lag(lab) OVER w AS prev_lab
  FROM ev WINDOW w AS (PARTITION BY "PlateNo" ORDER BY "Time" ASC NULLS FIRST, movement_id ASC NULLS FIRST, "MovementTypeDesig" ASC NULLS FIRST, "Amount" ASC NULLS FIRST, "CarparkDesig" ASC NULLS FIRST)
), stay AS (
  SELECT *, sum(CASE WHEN lab = 'E' THEN 1 ELSE 0 END)
              OVER (PARTITION BY "PlateNo" ORDER BY rn ROWS UNBOUNDED PRECEDING) AS sid
  FROM seq
), flagged AS (
  SELECT *, CASE WHEN lab = 'E' OR coalesce(prev_lab || lab IN ({allowed}), false) THEN 0 ELSE 1 END AS bad
  FROM stay WHERE sid > 0
), kept AS (
  SELECT *, max(bad) OVER (PARTITION BY "PlateNo", sid ORDER BY rn ROWS UNBOUNDED PRECEDING) AS cut
  FROM flagged
), agg AS (
  SELECT "PlateNo", sid,
         arg_min_null("CarparkDesig", rn) FILTER (WHERE lab = 'E') AS lot,
         arg_min_null("Time", rn) FILTER (WHERE lab = 'E') AS entry_time,
         count(*) FILTER (WHERE lab = 'T') AS n_t,
         count(*) FILTER (WHERE lab = 'X') AS n_x,
         arg_min_null("Time", rn) FILTER (WHERE lab = 'T') AS t_time,
         arg_min_null("Amount", rn) FILTER (WHERE lab = 'T') AS t_amount,
         arg_min_null("Time", rn) FILTER (WHERE lab = 'X') AS x_time
  FROM kept WHERE cut = 0 GROUP BY "PlateNo", sid
)
SELECT "PlateNo" AS license_plate_number, lot AS parking_lot_location, 'SKIDATA' AS source_system_name,
       entry_time, CASE WHEN n_x > 0 THEN x_time ELSE t_time END AS exit_time,
       CASE WHEN n_t > 0 THEN t_amount END AS revenue,
       date_diff('minute', date_trunc('minute', entry_time),
                 date_trunc('minute', CASE WHEN n_x > 0 THEN x_time ELSE t_time END)) AS duration_in_mins
FROM agg WHERE n_t > 0 OR n_x > 0
"""


MATCH_STAYS_SQL = _match_stays_sql(gate.STRICT_STEPS)
MATCH_STAYS_LATE_PAYMENT_SQL = _match_stays_sql(gate.LATE_PAYMENT_STEPS)

STAY_STATUS_SQL = f"""
SELECT s.* EXCLUDE (duration_in_mins),
       CASE WHEN revenue IS NOT NULL THEN 'paid'
            WHEN EXISTS (SELECT 1 FROM car_bookings b
                         WHERE upper(regexp_replace(b.carreg, '\\s+', '', 'g')) = upper(regexp_replace(s.license_plate_number, '\\s+', '', 'g'))
                           AND b.carreg <> '' AND b.enddate >= b.startdate AND s.exit_time >= s.entry_time
                           AND b.startdate <= s.exit_time AND b.enddate >= s.entry_time) THEN 'booked'
            ELSE 'unpaid' END AS status
FROM ({MATCH_STAYS_LATE_PAYMENT_SQL}) s
"""

LABEL_MOVEMENTS_SQL = """
SELECT movement_id, "PlateNo" AS license_plate_number, "CarparkDesig" AS parking_lot_location,
       "MovementTypeDesig" AS movement_type, "Time" AS event_time,
       CASE WHEN "MovementTypeDesig" = 'Entry' THEN "Time" END AS entry_time,
       CASE WHEN "MovementTypeDesig" IN ('Transaction', 'Exit') THEN "Time" END AS exit_time,
       CASE WHEN "MovementTypeDesig" = 'Transaction' THEN "Amount" END AS revenue
FROM gate_movements
"""

PLATE_EVENT_HISTORY_SQL = """
SELECT * FROM gate_movements WHERE "PlateNo" = 'EXP4417' ORDER BY "Time" ASC NULLS FIRST, movement_id ASC NULLS FIRST, "MovementTypeDesig" ASC NULLS FIRST, "Amount" ASC NULLS FIRST, "CarparkDesig" ASC NULLS FIRST
"""

FIRST_PLATES_EVENTS_SQL = """
SELECT g.* FROM gate_movements g
WHERE g."PlateNo" IN (SELECT DISTINCT "PlateNo" FROM gate_movements WHERE "PlateNo" IS NOT NULL
                      ORDER BY "PlateNo" LIMIT 100)
"""

TRANSACTIONS_BY_SOURCE_MONTH_SQL = f"""
SELECT source_system_name, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       count(*) AS txn_count, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue, count(DISTINCT license_plate_number) AS distinct_plates
FROM ({PARKING_TRANSACTIONS_SQL}) t
GROUP BY ALL
"""

STAY_DURATION_BY_LOT_MONTH_SQL = f"""
SELECT parking_lot_location, CAST(date_trunc('month', entry_time) AS DATE) AS month, count(*) AS stays,
       count(revenue) AS paid_stays, avg(duration_in_mins) AS avg_minutes, max(duration_in_mins) AS max_minutes,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
FROM ({MATCH_STAYS_SQL}) s GROUP BY ALL
"""

MOVEMENT_VALIDATION_SQL = """
WITH g AS (
  SELECT *, count(*) AS copies,
         CASE WHEN "PlateNo" IS NULL OR "PlateNo" IN ('', '#') OR starts_with("PlateNo", '0') THEN 'invalid_plate'
              WHEN "MovementTypeDesig" IS NULL
                   OR "MovementTypeDesig" NOT IN ('Entry', 'Rejection', 'Transaction', 'Exit') THEN 'unknown_type'
              ELSE 'ok' END AS reason
  FROM gate_movements GROUP BY ALL
)
SELECT reason, sum(copies)::BIGINT AS rows FROM g WHERE reason <> 'ok' GROUP BY reason
UNION ALL SELECT 'ok', count(*) FROM g WHERE reason = 'ok' HAVING count(*) > 0
UNION ALL SELECT 'duplicate', (sum(copies) - count(*))::BIGINT FROM g WHERE reason = 'ok'
          HAVING sum(copies) - count(*) > 0
"""

CROSS_FEED_DUPLICATES_SQL = f"""
SELECT upper(regexp_replace(license_plate_number, '\\s+', '', 'g')) AS plate, CAST(entry_date AS DATE) AS entry_day,
       count(DISTINCT source_system_name) AS sources
FROM ({PARKING_TRANSACTIONS_SQL}) t
WHERE license_plate_number IS NOT NULL AND upper(regexp_replace(license_plate_number, '\\s+', '', 'g')) <> ''
GROUP BY ALL HAVING count(DISTINCT source_system_name) >= 2
"""

HEAVY_HITTER_PLATES_SQL = """
SELECT "PlateNo" AS plateno, CAST(count(*) AS DOUBLE) AS estimated_rows FROM gate_movements
WHERE "PlateNo" IS NOT NULL GROUP BY "PlateNo"
HAVING count(*) >= 0.01 * (SELECT count(*) FROM gate_movements)
"""

GATE_BOOKING_RECONCILIATION_SQL = f"""
WITH seen AS (
  SELECT DISTINCT upper(regexp_replace(license_plate_number, '\\s+', '', 'g')) AS plate, CAST(entry_time AS DATE) AS day
  FROM ({MATCH_STAYS_SQL}) s WHERE entry_time IS NOT NULL
)
SELECT b.bookingref, upper(regexp_replace(b.carreg, '\\s+', '', 'g')) AS license_plate_number,
       CAST(b.startdate AS DATE) AS entry_day, b.carpark_desc AS parking_lot_location,
       EXISTS (SELECT 1 FROM seen WHERE seen.plate = upper(regexp_replace(b.carreg, '\\s+', '', 'g'))
               AND seen.day = CAST(b.startdate AS DATE)) AS seen_at_gate
FROM car_bookings b
"""
