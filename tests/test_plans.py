"""Physical plans keep the properties the jobs are designed for."""

import contextlib
import io

import pytest

from kerbside.plans import customers, sampling, transactions
from tests.conftest import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_sample_filters_reach_the_scan_and_limit_runs_before_the_shuffle(spark):
    from kerbside.operators import sampling as ops

    root = data_dir("sf0.01")
    df = ops.monthly_sample(
        spark.read.parquet(f"{root}/fact_parking.parquet"), spark.read.parquet(f"{root}/dim_lot.parquet"), sampling.DEFAULT_RUN
    )
    text = plan(df)
    assert "GreaterThanOrEqual(fk_entrydate,20251101)" in text and "LessThan(fk_entrydate,20251201)" in text
    assert text.count("WindowGroupLimit") >= 2
    assert "BroadcastHashJoin" in text


@pytest.mark.parametrize(
    "query",
    [transactions.match_stays, transactions.next_movement,
     customers.vehicle_segments, sampling.balanced_worklist],
)
def test_batch_queries_stay_in_the_jvm(spark, query):
    text = plan(query(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text
