"""Customers, their plates and what they drive: value-based segments, customer
profiles, households and the customer-driven lookup worklists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.columns import value_band
from kerbside.operators import graph, reporting, segmentation, vehicles
from kerbside.plans.reports import VEHICLE_VALUES_SQL
from kerbside.session import bounded_broadcast, table_path
from kerbside.sources.sinks import replace_table
from kerbside.sources.tables import read_table


def _values(spark: SparkSession, root: str) -> DataFrame:
    return vehicles.vehicle_values(read_table(spark, root, "plate_lookups"))


def valued_fact(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with their lot and every vehicle value of their exact plate text."""
    fact = read_table(spark, root, "fact_parking")
    lots = bounded_broadcast(read_table(spark, root, "dim_lot").select("pk_parkingattributes", reporting.LOT))
    v = _values(spark, root).select("license_plate_number", "make", "model", "clean_market_value")
    with_lot = reporting.attach_lot(fact, lots)
    return with_lot.join(v, with_lot["plateno"] == v["license_plate_number"], "inner")


def valued_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Each fact transaction with the market value of its plate; several values per plate multiply rows."""
    return valued_fact(spark, root).select(
        "transaction_id", reporting.LOT, "plateno", "revenue", "make", "model", "clean_market_value"
    )


def vehicle_segments(spark: SparkSession, root: str) -> DataFrame:
    """Valued transactions per lot, make and value band: count, revenue and mean value."""
    v = valued_transactions(spark, root)
    return v.groupBy(reporting.LOT, "make", value_band("clean_market_value").alias("value_band")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("revenue").alias("revenue"),
        F.avg("clean_market_value").alias("mean_value"),
    )


def _customer_plates(spark: SparkSession, root: str, customers: DataFrame) -> DataFrame:
    bridge = read_table(spark, root, "bridge_customer_plate")
    plates = read_table(spark, root, "dim_plate").select("pk_parkingplatedata", "plateno")
    links = customers.join(bridge, customers["pk_parkingcustomer"] == bridge["fk_parkingcustomer"], "inner")
    return links.join(plates, links["fk_parkingplatedata"] == plates["pk_parkingplatedata"], "inner")


def customer_vehicle_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per linked customer: distinct plates, how many have a value, their mean value, and the lifetime value."""
    customers = read_table(spark, root, "dim_customer")
    links = (
        _customer_plates(spark, root, customers)
        .select("pk_parkingcustomer", "customerltv", "pk_parkingplatedata", "plateno")
        .distinct()
    )
    values = _values(spark, root).select(F.col("license_plate_number").alias("plateno"), "clean_market_value")
    valued_plates = values.select("plateno").distinct().withColumn("_valued", F.lit(1))
    per_plate = links.join(valued_plates, on="plateno", how="left")
    counts = per_plate.groupBy("pk_parkingcustomer", "customerltv").agg(
        F.count(F.lit(1)).alias("plates"), F.count("_valued").alias("valued_plates")
    )
    means = links.join(values, on="plateno", how="inner").groupBy("pk_parkingcustomer").agg(
        F.avg("clean_market_value").alias("mean_value")
    )
    return counts.join(means, on="pk_parkingcustomer", how="left").select(
        "pk_parkingcustomer", "customerltv", "plates", "valued_plates", "mean_value"
    )


def customer_lot_value_segments(spark: SparkSession, root: str) -> DataFrame:
    """Customers per (most-used lot, value band of their mean vehicle value)."""
    v = valued_fact(spark, root).filter(F.col("fk_parkingcustomer").isNotNull())
    per_lot = v.groupBy("fk_parkingcustomer", reporting.LOT).agg(F.count(F.lit(1)).alias("n"))
    main = per_lot.groupBy("fk_parkingcustomer").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col(reporting.LOT).alias("lot")))["lot"].alias("main_lot")
    )
    mean = v.groupBy("fk_parkingcustomer").agg(F.avg("clean_market_value").alias("m"))
    both = main.join(mean, on="fk_parkingcustomer", how="inner")
    return both.groupBy("main_lot", value_band("m").alias("value_band")).agg(F.count(F.lit(1)).alias("customers"))


def customer_behavior_segments(spark: SparkSession, root: str, segments: int = 5) -> DataFrame:
    """Each known customer's parking habits, payments and vehicle value, and the segment of similar customers.

    Writes the measures as the table ``customer_measures``.
    """
    measures = segmentation.customer_measures(
        read_table(spark, root, "fact_parking"), read_table(spark, root, "dim_lot"), _values(spark, root)
    )
    return segmentation.segment_customers(replace_table(measures, table_path(spark, "gold", "customer_measures")), segments)


def loyal_plate_worklist(spark: SparkSession, root: str, min_ltv: int = 10000, min_count: int = 20) -> DataFrame:
    """Unattempted plates of high-value customers with many transactions.

    Every customer-plate link counts: a plate's transactions are counted once
    per link.  Plates without transactions fall into one NULL group, as a left
    join does.  Links and transactions are each counted per plate before the
    join, so a plate with many owners and many transactions never fans out.
    """
    customers = read_table(spark, root, "dim_customer").filter(F.col("customerltv") >= min_ltv)
    links = _customer_plates(spark, root, customers).select("plateno")
    seen = read_table(spark, root, "plate_lookups").select(F.col("plate").alias("plateno")).distinct()
    fresh = links.join(seen, on="plateno", how="left_anti")
    link_counts = fresh.groupBy("plateno").agg(F.count(F.lit(1)).alias("links"))
    fact_counts = (
        read_table(spark, root, "fact_parking")
        .filter(F.col("plateno").isNotNull())
        .groupBy(F.col("plateno").alias("fact_plateno"))
        .agg(F.count(F.lit(1)).alias("txns"))
    )
    joined = link_counts.join(fact_counts, link_counts["plateno"] == fact_counts["fact_plateno"], "left")
    rows = F.col("links") * F.coalesce(F.col("txns"), F.lit(1))
    return (
        joined.groupBy(F.col("fact_plateno").alias("plateno"))
        .agg(F.sum(rows).alias("txn_count"))
        .filter(F.col("txn_count") >= min_count)
    )


def unvalued_customer_plates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct plates of customers' transactions that have no vehicle value yet (NULL kept once)."""
    customers = read_table(spark, root, "dim_customer").select(F.col("pk_parkingcustomer").alias("fk_parkingcustomer"))
    fact = read_table(spark, root, "fact_parking").select("fk_parkingcustomer", "plateno")
    plates = fact.join(customers, on="fk_parkingcustomer", how="left_semi").select(
        F.col("plateno").alias("license_plate_number")
    ).distinct()
    valued = _values(spark, root).select("license_plate_number").distinct()
    return plates.join(valued, on="license_plate_number", how="left_anti")


def customer_plate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Households: customers connected through shared plates, directly or through chains.

    ``group_id`` is the smallest customer key of the connected component and
    ``group_size`` the number of customers in it.
    """
    bridge = read_table(spark, root, "bridge_customer_plate")
    labels = graph.bipartite_components(bridge, "fk_parkingcustomer", "fk_parkingplatedata")
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, on="group_id", how="inner").select("fk_parkingcustomer", "group_id", "group_size")


VALUED_TRANSACTIONS_SQL = f"""
SELECT f.transaction_id, d.carparklocation, f.plateno, f.revenue, v.make, v.model, v.clean_market_value
FROM fact_parking f JOIN dim_lot d ON d.pk_parkingattributes = f.fk_parkingattributes
JOIN ({VEHICLE_VALUES_SQL}) v ON v.license_plate_number = f.plateno
"""

_BAND_SQL = (
    "CASE WHEN {v} < 20000 THEN 'under_20k' WHEN {v} < 40000 THEN '20k_40k' "
    "WHEN {v} < 70000 THEN '40k_70k' ELSE '70k_plus' END"
)

VEHICLE_SEGMENTS_SQL = f"""
SELECT carparklocation, make, {_BAND_SQL.format(v="clean_market_value")} AS value_band, count(*) AS transactions,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue, avg(clean_market_value) AS mean_value
FROM ({VALUED_TRANSACTIONS_SQL}) t GROUP BY ALL
"""

CUSTOMER_VEHICLE_PROFILE_SQL = f"""
WITH l AS (
  SELECT DISTINCT c.pk_parkingcustomer, c.customerltv, p.pk_parkingplatedata, p.plateno
  FROM dim_customer c JOIN bridge_customer_plate b ON b.fk_parkingcustomer = c.pk_parkingcustomer
  JOIN dim_plate p ON p.pk_parkingplatedata = b.fk_parkingplatedata
), v AS ({VEHICLE_VALUES_SQL})
SELECT l.pk_parkingcustomer, l.customerltv, count(*) AS plates,
       count(*) FILTER (WHERE l.plateno IN (SELECT license_plate_number FROM v)) AS valued_plates,
       (SELECT avg(v.clean_market_value) FROM l l2 JOIN v ON v.license_plate_number = l2.plateno
        WHERE l2.pk_parkingcustomer = l.pk_parkingcustomer) AS mean_value
FROM l GROUP BY l.pk_parkingcustomer, l.customerltv
"""

CUSTOMER_LOT_VALUE_SEGMENTS_SQL = f"""
WITH t AS (
  SELECT f.fk_parkingcustomer, d.carparklocation, v.clean_market_value
  FROM fact_parking f JOIN dim_lot d ON d.pk_parkingattributes = f.fk_parkingattributes
  JOIN ({VEHICLE_VALUES_SQL}) v ON v.license_plate_number = f.plateno
  WHERE f.fk_parkingcustomer IS NOT NULL
), lots AS (
  SELECT fk_parkingcustomer, carparklocation, count(*) AS n FROM t GROUP BY 1, 2
), main AS (
  SELECT fk_parkingcustomer, arg_min(carparklocation, (-n, carparklocation)) AS main_lot FROM lots GROUP BY 1
), m AS (SELECT fk_parkingcustomer, avg(clean_market_value) AS m FROM t GROUP BY 1)
SELECT main.main_lot, {_BAND_SQL.format(v="m.m")} AS value_band, count(*) AS customers
FROM main JOIN m USING (fk_parkingcustomer) GROUP BY ALL
"""

LOYAL_PLATE_WORKLIST_SQL = """
WITH l AS (
  SELECT p.plateno FROM dim_customer c JOIN bridge_customer_plate b ON b.fk_parkingcustomer = c.pk_parkingcustomer
  JOIN dim_plate p ON p.pk_parkingplatedata = b.fk_parkingplatedata
  WHERE c.customerltv >= 10000
), f AS (
  SELECT l.plateno FROM l LEFT JOIN (SELECT DISTINCT plate FROM plate_lookups) s ON s.plate = l.plateno
  WHERE s.plate IS NULL
)
SELECT fp.plateno, count(*) AS txn_count FROM f LEFT JOIN fact_parking fp ON fp.plateno = f.plateno
GROUP BY fp.plateno HAVING count(*) >= 20
"""

UNVALUED_CUSTOMER_PLATES_SQL = f"""
SELECT DISTINCT f.plateno AS license_plate_number
FROM dim_customer c JOIN fact_parking f ON f.fk_parkingcustomer = c.pk_parkingcustomer
WHERE f.plateno IS NULL OR f.plateno NOT IN (SELECT license_plate_number FROM ({VEHICLE_VALUES_SQL}) v)
"""

CUSTOMER_PLATE_GROUPS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT fk_parkingcustomer AS c, fk_parkingplatedata AS p FROM bridge_customer_plate),
cc(c, r) AS (
  SELECT c, c FROM e
  UNION
  SELECT cc.c, e2.c FROM cc JOIN e e1 ON e1.c = cc.r JOIN e e2 ON e2.p = e1.p
),
g AS (SELECT c, min(r) AS group_id, count(DISTINCT r) AS group_size FROM cc GROUP BY c)
SELECT c AS fk_parkingcustomer, group_id, group_size FROM g
"""

CUSTOMER_MEASURES_SQL = f"""
WITH v AS (
  SELECT upper(regexp_replace(license_plate_number, '\\s+', '', 'g')) AS plate, avg(clean_market_value) AS value
  FROM ({VEHICLE_VALUES_SQL}) x GROUP BY 1
), f AS (
  SELECT *, upper(regexp_replace(plateno, '\\s+', '', 'g')) AS plate,
         CAST(try_strptime(CAST(fk_exitdate AS VARCHAR), '%Y%m%d') AS DATE)
           - CAST(try_strptime(CAST(fk_entrydate AS VARCHAR), '%Y%m%d') AS DATE) AS days,
         CASE WHEN fk_parkingattributes IN (SELECT pk_parkingattributes FROM dim_lot WHERE carparklocation IN ('Terminal 1 Valet', 'Terminal 2 Valet'))
              THEN 1 ELSE 0 END AS valet
  FROM fact_parking WHERE fk_parkingcustomer <> -1
)
SELECT fk_parkingcustomer, count(*) AS transactions, CAST(sum(revenue) AS DOUBLE) / count(revenue) AS mean_revenue,
       avg(days) AS mean_stay_days, avg(valet) AS valet_share, avg(value) AS mean_vehicle_value
FROM f LEFT JOIN v USING (plate) GROUP BY 1
"""
