"""Readers, scalar rules and approximate queries against small built inputs or exact answers."""

import math
import os
import tempfile

from pyspark.sql import functions as F

from kerbside.functions.columns import path_segment
from kerbside.plans import sampling, transactions
from kerbside.sources.sinks import preview, publish_view
from tests.conftest import data_dir
from tests.oracle import duck


def test_sample_sizes_follow_cochran(spark):
    lots = spark.createDataFrame([(i, float(n)) for i, n in enumerate((21000, 40000, 940, 850))], "lot int, n double")
    assert [r[0] for r in lots.orderBy("lot").select(sampling.sample_size(F.col("n"))).collect()] == [378, 381, 273, 265]


def test_views_and_previews(spark):
    plates = publish_view(spark.createDataFrame([("B",), ("A",), ("C",)], "plate string"), "some_plates")
    assert spark.sql("SELECT count(*) FROM some_plates").first()[0] == 3
    assert [r.plate for r in preview(plates, 2, "plate").collect()] == ["A", "B"]


def test_path_segment_encoding(spark):
    got = spark.range(1).select(path_segment(F.lit("AB C+*~#/é")).alias("p")).collect()[0].p
    assert got == "AB%20C%2B%2A~%23%2F%C3%A9"


def test_stay_quantiles_within_one_percent_rank(spark):
    root = data_dir("sf0.01")
    stays = transactions.match_stays(spark, root)
    by_lot = {}
    for r in stays.select("parking_lot_location", "duration_in_mins").collect():
        by_lot.setdefault(r[0], []).append(r[1])
    for r in transactions.approx_stay_quantiles(spark, root).collect():
        values = sorted(v for v in by_lot[r.parking_lot_location] if v is not None)
        assert r.stays == len(by_lot[r.parking_lot_location])
        for q, got in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(values))


def test_heavy_hitters_cover_one_percent(spark):
    root = data_dir("sf0.01")
    got = {r.plateno: r.estimated_rows for r in transactions.heavy_hitter_plates(spark, root).collect()}
    con = duck(root)
    total = con.execute("SELECT count(*) FROM gate_movements").fetchone()[0]
    for plate, n in con.execute('SELECT "PlateNo", count(*) FROM gate_movements WHERE "PlateNo" IS NOT NULL GROUP BY 1').fetchall():
        if n >= 0.01 * total:
            assert abs(got[plate] - n) <= 0.01 * n
        if n < 0.005 * total:
            assert plate not in got
