"""The sample history: reruns replace their month, and creating the table keeps existing rows."""

from pyspark.sql import functions as F

from kerbside.operators import sampling as sampling_ops
from kerbside.plans import sampling
from kerbside.sources.sinks import read_or_empty
from tests.conftest import data_dir


def test_rerun_replaces_the_month_and_logs_the_load(spark):
    root = data_dir("sf0.01")
    first = sampling.monthly_sample(spark, root).count()
    again = sampling.monthly_sample(spark, root).count()
    history = read_or_empty(spark, sampling.history_path(spark, root), sampling_ops.SAMPLE_SCHEMA)
    assert first == again == history.filter(F.col("import_date") == F.lit(sampling.DEFAULT_RUN)).count()
    log = spark.read.parquet(sampling.load_log_path(spark, root))
    messages = [r.message for r in log.filter(F.col("run_date") == F.lit(sampling.DEFAULT_RUN)).collect()]
    assert messages == [f"Inserted {first} rows for [2025-11-01,2025-12-01)"]


def test_runs_of_one_month_replace_each_other_also_when_empty(spark, tmp_path):
    root, other = data_dir("sf0.01"), str(tmp_path)
    for name in ("fact_parking", "dim_lot"):
        table = spark.read.parquet(f"{root}/{name}.parquet")
        (table.limit(0) if name == "fact_parking" else table).write.parquet(f"{other}/{name}.parquet")
    late = sampling.DEFAULT_RUN.replace(day=15)
    sampling.monthly_sample(spark, root)
    rows = sampling.monthly_sample(spark, root, late).count()
    history = read_or_empty(spark, sampling.history_path(spark, root), sampling_ops.SAMPLE_SCHEMA)
    assert rows == history.filter(F.col("run_month") == "2025-12").count() > 0
    assert {r[0] for r in history.filter(F.col("run_month") == "2025-12").select("import_date").distinct().collect()} == {late}
    assert sampling.monthly_sample(spark, other).count() == 0
    assert history.count() >= rows
    table = spark.read.parquet(f"{root}/fact_parking.parquet")
    table.write.mode("overwrite").parquet(f"{other}/fact_parking.parquet")
    assert sampling.monthly_sample(spark, other).count() == rows
    table.limit(0).write.mode("overwrite").parquet(f"{other}/fact_parking.parquet")
    assert sampling.monthly_sample(spark, other).count() == 0


def test_creating_the_table_again_keeps_its_rows(spark):
    root = data_dir("sf0.01")
    sampling.monthly_sample(spark, root)
    before = read_or_empty(spark, sampling.history_path(spark, root), sampling_ops.SAMPLE_SCHEMA).count()
    assert sampling.empty_sample_table(spark, root).count() == 0
    after = read_or_empty(spark, sampling.history_path(spark, root), sampling_ops.SAMPLE_SCHEMA).count()
    assert before == after > 0


def test_quotas_cap_each_lot_and_short_lots_keep_all(spark):
    root = data_dir("sf0.01")
    quotas = {"Terminal 1 Parking Plaza": 3, "Terminal 2 Parking Plaza": 2, "Terminal 1 Valet": 1, "Terminal 2 Valet": 10_000}
    fact = spark.read.parquet(f"{root}/fact_parking.parquet")
    dim = spark.read.parquet(f"{root}/dim_lot.parquet")
    got = {r[0]: r[1] for r in sampling_ops.monthly_sample(fact, dim, sampling.DEFAULT_RUN, 7, quotas).groupBy("carparklocation").count().collect()}
    eligible = {
        r[0]: r[1]
        for r in sampling_ops.monthly_sample(fact, dim, sampling.DEFAULT_RUN, 7, {k: 10_000 for k in quotas})
        .groupBy("carparklocation").count().collect()
    }
    for lot, q in quotas.items():
        assert got.get(lot, 0) == min(q, eligible.get(lot, 0))


def test_sample_is_the_same_under_any_partitioning(spark):
    root = data_dir("sf0.01")
    fact = spark.read.parquet(f"{root}/fact_parking.parquet")
    dim = spark.read.parquet(f"{root}/dim_lot.parquet")
    ids = []
    for parts in (1, 7, 23):
        shuffled = fact.repartition(parts, F.rand(parts))
        sample = sampling_ops.sample_history(shuffled, dim, sampling.DEFAULT_RUN.replace(month=6), sampling.DEFAULT_RUN)
        ids.append(sorted(r[0] for r in sample.select("transaction_id").collect()))
    assert ids[0] == ids[1] == ids[2] and ids[0]
