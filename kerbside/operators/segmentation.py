"""Natural customer segments from how customers park, pay and drive."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside import constants as C
from kerbside.functions.columns import canonical_plate, date_from_key
from kerbside.operators.reporting import LOT
from kerbside.session import bounded_broadcast

UNKNOWN_CUSTOMER = -1
MEASURES = ("transactions", "mean_revenue", "mean_stay_days", "valet_share", "mean_vehicle_value")


def customer_measures(fact: DataFrame, dim_lot: DataFrame, values: DataFrame) -> DataFrame:
    """One row per known customer: transactions, mean revenue and stay, share of valet parking, mean vehicle value.

    Facts are summed by customer and plate first, so a customer or plate with
    many rows moves few of them.
    """
    valet = dim_lot.filter(F.col(LOT).isin(*C.VALET_LOTS)).select(F.col("pk_parkingattributes").alias("fk_parkingattributes")).distinct()
    days = F.datediff(date_from_key("fk_exitdate"), date_from_key("fk_entrydate"))
    by_plate = (
        fact.filter(F.col("fk_parkingcustomer") != UNKNOWN_CUSTOMER)
        .join(bounded_broadcast(valet.withColumn("_valet", F.lit(1))), on="fk_parkingattributes", how="left")
        .groupBy("fk_parkingcustomer", canonical_plate("plateno").alias("plate"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("revenue").alias("revenue"),
            F.count("revenue").alias("paid"),
            F.sum(days).alias("days"),
            F.count(days).alias("dated"),
            F.count("_valet").alias("valet"),
        )
    )
    plate_values = values.groupBy(canonical_plate("license_plate_number").alias("plate")).agg(F.avg("clean_market_value").alias("value"))
    valued = F.when(F.col("value").isNotNull(), F.col("n"))

    def mean(total, count):
        return F.try_divide(F.sum(total).cast("double"), F.sum(count))

    return (
        by_plate.join(plate_values, on="plate", how="left")
        .groupBy("fk_parkingcustomer")
        .agg(
            F.sum("n").alias("transactions"),
            mean("revenue", "paid").alias("mean_revenue"),
            mean("days", "dated").alias("mean_stay_days"),
            mean("valet", "n").alias("valet_share"),
            mean(F.col("value") * F.col("n"), valued).alias("mean_vehicle_value"),
        )
    )


def segment_customers(measures: DataFrame, segments: int = 5, starts: int = 6, seed: int = 0) -> DataFrame:
    """Add ``segment``, the group of most similar customers, by k-means over all customers.

    Measures count by how many standard deviations they lie from the mean, the
    number of transactions by its logarithm; missing and constant ones count as
    average.  Of several runs from different, spread-out starts the tightest is
    kept.  ``measures`` is read many times and should be stored.
    """
    if measures.isEmpty():
        return measures.withColumn("segment", F.lit(None).cast("int"))
    scaled = {m: F.log(m) if m == "transactions" else F.col(m) for m in MEASURES}
    stats = measures.agg(*(f(v).alias(f"{m}_{n}") for m, v in scaled.items() for n, f in (("mean", F.avg), ("sd", F.stddev_pop)))).first()
    z = [
        F.coalesce((v - stats[f"{m}_mean"]) / stats[f"{m}_sd"], F.lit(0.0)) if (stats[f"{m}_sd"] or 0) > 1e-12 else F.lit(0.0)
        for m, v in scaled.items()
    ]
    points = measures.withColumn("_at", array_to_vector(F.array(*z))).persist()
    try:
        models = [KMeans(featuresCol="_at", predictionCol="segment", k=segments, seed=seed + i, maxIter=100, tol=1e-5).fit(points) for i in range(starts)]
    finally:
        points.unpersist()
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(points).drop("_at")
