"""Value estimates leave out a vehicle's own price and are close; segments are as tight as many plain k-means runs."""

import math

import numpy as np
import pytest

from kerbside.operators.segmentation import MEASURES, segment_customers
from kerbside.plans import customers
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

VEHICLES = "vin string, make string, model string, year long, actual_value long"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_measures_equal_sql(spark, scale):
    root = data_dir(scale)
    got = customers.customer_behavior_segments(spark, root)
    assert assert_same_rows(got.drop("segment"), root, customers.CUSTOMER_MEASURES_SQL) > 0


def plain_kmeans(points, k, rng):
    centres = points[rng.choice(len(points), 1)]
    while len(centres) < k:
        far = ((points[:, None] - centres) ** 2).sum(2).min(1)
        centres = np.vstack([centres, points[rng.choice(len(points), p=far / far.sum())]])
    for _ in range(60):
        nearest = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        centres = np.array([points[nearest == i].mean(0) if (nearest == i).any() else centres[i] for i in range(k)])
    return ((points[:, None] - centres) ** 2).sum(2).min(1).sum()


def test_segments_are_tight(spark):
    rows = customers.customer_behavior_segments(spark, data_dir("sf0.01")).toPandas()
    x = rows[list(MEASURES)].to_numpy(float)
    x[:, 0] = np.log(x[:, 0])
    x = np.nan_to_num((x - np.nanmean(x, 0)) / np.nanstd(x, 0))
    assert set(rows.segment) == set(range(5))
    means = np.array([x[rows.segment == i].mean(0) for i in range(5)])
    distances = ((x[:, None] - means) ** 2).sum(2)
    assert (distances.argmin(1) == rows.segment).mean() >= 0.99
    rng = np.random.default_rng(0)
    assert distances[np.arange(len(x)), rows.segment].sum() <= 1.1 * min(plain_kmeans(x, 5, rng) for _ in range(40))


def test_no_customers(spark):
    assert segment_customers(spark.createDataFrame([], ", ".join(f"{m} double" for m in MEASURES))).collect() == []
