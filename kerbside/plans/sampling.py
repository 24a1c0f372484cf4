"""Monthly samples for vehicle lookups, their history table, sample sizes and
the worklists of plates that still need a lookup."""

from __future__ import annotations

import datetime as dt
import logging
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import constants as C
from kerbside.functions.columns import date_from_key, date_key, key_month
from kerbside.operators import reporting, sampling, vehicles
from kerbside.plans.reports import HISTORY_FIRST_RUN, HISTORY_LAST_RUN, VEHICLE_VALUES_SQL, _sample_history_sql
from kerbside.session import bounded_broadcast, table_path
from kerbside.sources.sinks import create_empty_table, replace_partitions, replace_table
from kerbside.sources.tables import read_table

LOG = logging.getLogger("kerbside")

# Run date used when a caller names none: the first of the last month in the data.
DEFAULT_RUN = dt.date(2025, 12, 1)


def history_path(spark: SparkSession, root: str) -> str:
    """Sample history table of the input folder ``root``, partitioned by the month of the run."""
    return f"{table_path(spark, 'bronze', 'monthly_txn_sample')}/{zlib.crc32(root.rstrip('/').encode()):08x}"


def load_log_path(spark: SparkSession, root: str) -> str:
    """Load messages of the samples drawn from the input folder ``root``, one row a run date."""
    return f"{table_path(spark, 'bronze', 'monthly_txn_sample_load_log')}/{zlib.crc32(root.rstrip('/').encode()):08x}"


def _fact_and_lots(spark: SparkSession, root: str):
    return read_table(spark, root, "fact_parking"), read_table(spark, root, "dim_lot")


def monthly_sample(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN, seed: int = 0) -> DataFrame:
    """Draw last month's per-lot sample and replace the run's month in the sample history.

    A rerun in the same month replaces the same partition, so it adds nothing,
    and one that finds no transactions leaves it empty.  Reports ``Inserted <n> rows for [<start>,<end>)`` in the log and
    in the load-log table, one row per run date.
    """
    fact, dim_lot = _fact_and_lots(spark, root)
    sample = sampling.monthly_sample(fact, dim_lot, as_of, seed)
    stored = replace_table(sample, f"{history_path(spark, root)}/run_month={as_of:%Y-%m}")
    start = sampling.add_months(sampling.month_floor(as_of), -1)
    message = sampling.load_message(stored.count(), start, sampling.month_floor(as_of))
    LOG.info(message)
    log = spark.createDataFrame([(as_of, message, root)], "run_date DATE, message STRING, inputs STRING")
    replace_partitions(log, load_log_path(spark, root), ["run_date"])
    return stored.select(*sampling.SAMPLE_COLUMNS)


def empty_sample_table(spark: SparkSession, root: str) -> DataFrame:
    """Create the sample history table, empty and typed like a sample, unless it exists; returns no rows."""
    create_empty_table(spark, history_path(spark, root), sampling.SAMPLE_SCHEMA, partition_by=["import_date"])
    return spark.createDataFrame([], sampling.SAMPLE_SCHEMA)


def pooled_month_sample(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN, seed: int = 0) -> DataFrame:
    """The monthly sample with both valet lots pooled (Valet 333, Plaza 1 333, Plaza 2 334).

    Creates the sample history table first when it is absent.
    """
    create_empty_table(spark, history_path(spark, root), sampling.SAMPLE_SCHEMA, partition_by=["import_date"])
    fact, dim_lot = _fact_and_lots(spark, root)
    return sampling.pooled_month_sample(fact, dim_lot, as_of, seed)


def _values(spark: SparkSession, root: str) -> DataFrame:
    return vehicles.vehicle_values(read_table(spark, root, "plate_lookups"))


def balanced_worklist(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN, seed: int = 0) -> DataFrame:
    """This month's even sample of (plate, lot) across valet and both plazas, minus valued plates.

    Distinct (lot, plate, entry date, source) tuples of the month are capped
    per stratum, then projected to (plate, lot); plates that already have a
    vehicle value are removed after the cap, with no top-up.
    """
    fact, dim_lot = _fact_and_lots(spark, root)
    start = sampling.month_floor(as_of)
    end = sampling.add_months(start, 1)
    lots = bounded_broadcast(dim_lot.select("pk_parkingattributes", reporting.LOT, "datasourcename"))
    rows = reporting.attach_lot(sampling.entry_key_between(fact, start, end), lots)
    tuples = rows.select(
        reporting.LOT, "plateno", date_from_key("fk_entrydate").alias("entry_date"), "datasourcename"
    ).distinct()
    lot = F.col(reporting.LOT)
    stratum = (
        F.when(lot.isin(*C.VALET_LOTS) & (F.col("datasourcename") == C.BOOKING_DATASOURCE), F.lit("Valet"))
        .when(lot == "Terminal 1 Parking Plaza", lot)
        .when(lot == "Terminal 2 Parking Plaza", lot)
    )
    key = F.md5(
        F.concat_ws(
            "|",
            F.lit(str(seed)),
            lot,
            F.coalesce(F.col("plateno"), F.lit("")),
            F.date_format("entry_date", "yyyy-MM-dd"),
            F.col("datasourcename"),
        )
    )
    quotas = {"Valet": C.BALANCED_CAP, "Terminal 1 Parking Plaza": C.BALANCED_CAP, "Terminal 2 Parking Plaza": C.BALANCED_CAP}
    capped = sampling.quota_sample(tuples, stratum, quotas, [key, F.col("plateno").asc_nulls_first()])
    pairs = capped.select(F.col("plateno").alias("license_plate_number"), reporting.LOT).distinct()
    valued = _values(spark, root).select("license_plate_number").distinct()
    return pairs.join(valued, on="license_plate_number", how="left_anti")


def lot_population(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN) -> DataFrame:
    """Mean monthly transactions per reported lot over the 12 months before the run month."""
    fact, dim_lot = _fact_and_lots(spark, root)
    end = sampling.month_floor(as_of)
    start = sampling.add_months(end, -12)
    rows = reporting.attach_lot(
        sampling.entry_key_between(fact, start, end),
        reporting.reported_lots(dim_lot).select("pk_parkingattributes", reporting.LOT),
    )
    monthly = rows.groupBy(F.col(reporting.LOT).alias("parking_lot_location"), key_month("fk_entrydate").alias("m")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return monthly.groupBy("parking_lot_location").agg(
        F.count(F.lit(1)).alias("active_months"), F.avg("n").alias("avg_monthly_txns")
    )


def sample_size(population: Column, z: float = 1.96, margin: float = 0.05, p: float = 0.5) -> Column:
    """Cochran's sample size with finite-population correction: ``n0 = z^2 p (1 - p) / e^2``, ``n = ceil(n0 / (1 + (n0 - 1) / N))``."""
    n0 = z * z * p * (1 - p) / (margin * margin)
    return F.ceil(F.lit(n0) / (F.lit(1.0) + (F.lit(n0) - F.lit(1.0)) / population)).cast("bigint")


def required_sample_size(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN, z: float = 1.96, margin: float = 0.05, p: float = 0.5
) -> DataFrame:
    """Per-lot sample size for the lot's mean monthly transactions."""
    pop = lot_population(spark, root, as_of)
    return pop.select(
        "parking_lot_location",
        F.col("avg_monthly_txns").alias("population"),
        sample_size(F.col("avg_monthly_txns"), z, margin, p).alias("sample_size"),
    )


def sample_coverage(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN, seed: int = 0) -> DataFrame:
    """Per lot of one month's sample: sampled rows, rows whose plate already has a value, and the share."""
    fact, dim_lot = _fact_and_lots(spark, root)
    sample = sampling.monthly_sample(fact, dim_lot, as_of, seed)
    valued = _values(spark, root).select(F.col("license_plate_number").alias("plateno")).distinct()
    flagged = sample.join(valued.withColumn("_v", F.lit(1)), on="plateno", how="left")
    return flagged.groupBy(reporting.LOT).agg(
        F.count(F.lit(1)).alias("sampled"),
        F.count("_v").alias("valued"),
        (F.count("_v") / F.count(F.lit(1))).alias("valued_share"),
    )


def estimated_value_by_lot(
    spark: SparkSession,
    root: str,
    first_run: dt.date = HISTORY_FIRST_RUN,
    last_run: dt.date = HISTORY_LAST_RUN,
    seed: int = 0,
) -> DataFrame:
    """Sample mean vehicle value per lot and entry month with a 95% confidence half-width."""
    fact, dim_lot = _fact_and_lots(spark, root)
    history = sampling.sample_history(fact, dim_lot, first_run, last_run, seed)
    joined = reporting.valued_sample(history, _values(spark, root))
    stats = joined.groupBy(reporting.LOT, F.col("snapshot_month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("clean_market_value").alias("mean_value"),
        F.stddev_samp("clean_market_value").alias("sd_value"),
    )
    sd = F.when(F.col("n") >= 2, F.col("sd_value"))
    return stats.select(
        reporting.LOT,
        "month",
        "n",
        "mean_value",
        sd.alias("sd_value"),
        (F.lit(1.96) * sd / F.sqrt(F.col("n"))).alias("ci95_half_width"),
    )


def worklist_plates(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN, seed: int = 0) -> DataFrame:
    """Sample rows of the run whose plate text was never sent to the vehicle service.

    Plates are compared as stored; repeats and NULL plates stay.
    """
    fact, dim_lot = _fact_and_lots(spark, root)
    sample = sampling.monthly_sample(fact, dim_lot, as_of, seed)
    seen = read_table(spark, root, "plate_lookups").select(F.col("plate").alias("plateno")).distinct()
    return sample.join(seen, on="plateno", how="left_anti").select(F.col("plateno").alias("license_plate_number"))


def lookup_worklist(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN, seed: int = 0) -> DataFrame:
    """Plates sampled for this run that were never sent to the vehicle service."""
    return worklist_plates(spark, root, as_of, seed)


_MONTHLY_SAMPLE_SQL = _sample_history_sql(DEFAULT_RUN, DEFAULT_RUN)

MONTHLY_SAMPLE_SQL = f"""
SELECT transaction_id, fk_parkingattributes, fk_parkingcustomer, fk_entrydate, fk_exitdate, plateno, revenue,
       errorcode, carparklocation, datasourcename, import_date
FROM ({_MONTHLY_SAMPLE_SQL}) s
"""

POOLED_MONTH_SAMPLE_SQL = f"""
SELECT * EXCLUDE (stratum, rk, quota) FROM (
  SELECT f.*, d.carparklocation, d.datasourcename, DATE '{DEFAULT_RUN.isoformat()}' AS import_date,
         CASE WHEN d.carparklocation IN ('Terminal 1 Valet', 'Terminal 2 Valet') THEN 'Valet' ELSE d.carparklocation END AS stratum,
         CASE WHEN d.carparklocation IN ('Terminal 1 Valet', 'Terminal 2 Valet') THEN 333
              WHEN d.carparklocation = 'Terminal 1 Parking Plaza' THEN 333
              WHEN d.carparklocation = 'Terminal 2 Parking Plaza' THEN 334 END AS quota,
         row_number() OVER (PARTITION BY CASE WHEN d.carparklocation IN ('Terminal 1 Valet', 'Terminal 2 Valet')
                                              THEN 'Valet' ELSE d.carparklocation END
                            ORDER BY md5('0:' || CAST(f.transaction_id AS VARCHAR))) AS rk
  FROM fact_parking f JOIN dim_lot d ON d.pk_parkingattributes = f.fk_parkingattributes
  WHERE f.fk_entrydate >= {date_key(sampling.add_months(DEFAULT_RUN, -1))} AND f.fk_entrydate < {date_key(DEFAULT_RUN)}
    AND f.revenue > 0 AND f.plateno <> 'None'
    AND (d.carparklocation NOT IN ('Terminal 1 Valet', 'Terminal 2 Valet') OR d.datasourcename = 'chauntry')
    AND d.carparklocation IN ('Terminal 1 Valet', 'Terminal 2 Valet', 'Terminal 1 Parking Plaza', 'Terminal 2 Parking Plaza')
) s WHERE rk <= quota
"""

BALANCED_WORKLIST_SQL = f"""
WITH t AS (
  SELECT DISTINCT d.carparklocation, f.plateno,
         CAST(strptime(CAST(f.fk_entrydate AS VARCHAR), '%Y%m%d') AS DATE) AS entry_date, d.datasourcename
  FROM fact_parking f JOIN dim_lot d ON d.pk_parkingattributes = f.fk_parkingattributes
  WHERE f.fk_entrydate >= {date_key(DEFAULT_RUN)} AND f.fk_entrydate < {date_key(sampling.add_months(DEFAULT_RUN, 1))}
), s AS (
  SELECT *, CASE WHEN carparklocation IN ('Terminal 1 Valet', 'Terminal 2 Valet') AND datasourcename = 'chauntry' THEN 'Valet'
                 WHEN carparklocation IN ('Terminal 1 Parking Plaza', 'Terminal 2 Parking Plaza') THEN carparklocation END AS stratum
  FROM t
), r AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY
      md5('0|' || carparklocation || '|' || coalesce(plateno, '') || '|' || strftime(entry_date, '%Y-%m-%d') || '|' || datasourcename),
      plateno NULLS FIRST) AS rk
  FROM s WHERE stratum IS NOT NULL
), p AS (SELECT DISTINCT plateno AS license_plate_number, carparklocation FROM r WHERE rk <= 333)
SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM ({VEHICLE_VALUES_SQL}) v WHERE v.license_plate_number = p.license_plate_number)
"""

LOT_POPULATION_SQL = f"""
WITH m AS (
  SELECT d.carparklocation AS parking_lot_location,
         date_trunc('month', strptime(CAST(f.fk_entrydate AS VARCHAR), '%Y%m%d')) AS m, count(*) AS n
  FROM fact_parking f JOIN dim_lot d ON d.pk_parkingattributes = f.fk_parkingattributes
  WHERE d.carparklocation IN ({", ".join(f"'{n}'" for n in C.REPORTED_LOT_NAMES)})
    AND f.fk_entrydate >= {date_key(sampling.add_months(DEFAULT_RUN, -12))} AND f.fk_entrydate < {date_key(DEFAULT_RUN)}
  GROUP BY 1, 2
)
SELECT parking_lot_location, count(*) AS active_months, avg(n) AS avg_monthly_txns FROM m GROUP BY 1
"""

REQUIRED_SAMPLE_SIZE_SQL = f"""
SELECT parking_lot_location, avg_monthly_txns AS population,
       CAST(ceil(384.16 / (1 + (384.16 - 1) / avg_monthly_txns)) AS BIGINT) AS sample_size
FROM ({LOT_POPULATION_SQL}) p
"""

SAMPLE_COVERAGE_SQL = f"""
WITH s AS ({MONTHLY_SAMPLE_SQL}), v AS (SELECT DISTINCT license_plate_number FROM ({VEHICLE_VALUES_SQL}) x)
SELECT s.carparklocation, count(*) AS sampled, count(v.license_plate_number) AS valued,
       count(v.license_plate_number) / count(*) AS valued_share
FROM s LEFT JOIN v ON v.license_plate_number = s.plateno GROUP BY 1
"""

ESTIMATED_VALUE_BY_LOT_SQL = f"""
WITH h AS ({_sample_history_sql(HISTORY_FIRST_RUN, HISTORY_LAST_RUN)}), v AS ({VEHICLE_VALUES_SQL}),
j AS (
  SELECT h.carparklocation, CAST(date_trunc('month', strptime(CAST(h.fk_entrydate AS VARCHAR), '%Y%m%d')) AS DATE) AS month,
         v.clean_market_value
  FROM h JOIN v ON v.license_plate_number = h.plateno
)
SELECT carparklocation, month, count(*) AS n, avg(clean_market_value) AS mean_value,
       CASE WHEN count(*) >= 2 THEN stddev_samp(clean_market_value) END AS sd_value,
       CASE WHEN count(*) >= 2 THEN 1.96 * stddev_samp(clean_market_value) / sqrt(count(*)) END AS ci95_half_width
FROM j GROUP BY 1, 2
"""

LOOKUP_WORKLIST_SQL = f"""
SELECT plateno AS license_plate_number FROM ({MONTHLY_SAMPLE_SQL}) s
WHERE plateno IS NULL OR plateno NOT IN (SELECT plate FROM plate_lookups)
"""
