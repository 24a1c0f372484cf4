"""Households equal the connected components found by a plain union-find."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.classic.dataframe import DataFrame

from kerbside.operators.graph import bipartite_components

# Made-up bridge rows: (customer key, plate key); chains and hubs both occur.
edges = st.lists(st.tuples(st.integers(0, 30), st.integers(100, 130)), min_size=1, max_size=60)


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, p in pairs:
        a, b = find(("c", c)), find(("p", p))
        if a != b:
            parent[a] = b
    groups = {}
    for c, _ in pairs:
        groups.setdefault(find(("c", c)), set()).add(c)
    return {c: min(g) for g in groups.values() for c in g}


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(edges)
def test_components_equal_union_find(spark, pairs):
    df = spark.createDataFrame(pairs, "fk_parkingcustomer BIGINT, fk_parkingplatedata BIGINT")
    got = {r[0]: r[1] for r in bipartite_components(df, "fk_parkingcustomer", "fk_parkingplatedata").collect()}
    assert got == union_find(pairs)


@pytest.mark.parametrize("order", ["random", "descending"])
def test_long_chain_settles_in_few_rounds(spark, order, monkeypatch):
    # Made-up chain of 2,000 customers, each sharing one plate with the next.
    keys = list(range(2000))
    random.Random(7).shuffle(keys) if order == "random" else keys.reverse()
    pairs = [(k, i) for i, k in enumerate(keys)] + [(k, i - 1) for i, k in enumerate(keys) if i]
    df = spark.createDataFrame(pairs, "fk_parkingcustomer BIGINT, fk_parkingplatedata BIGINT")
    cuts = []
    checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(type(df), "checkpoint", lambda self, *a: cuts.append(1) or checkpoint(self, *a))
    got = {r[0]: r[1] for r in bipartite_components(df, "fk_parkingcustomer", "fk_parkingplatedata").collect()}
    assert set(got.values()) == {0} and len(got) == 2000
    assert len(cuts) - 2 < 20
