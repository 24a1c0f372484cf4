"""Shares are even, few documents move when a shard goes, and every row is placed."""

import numpy as np
import pytest

from kerbside.llm.sharding import fill_table, shard_documents, table_size
from tests.llm.texts import ODD, frame


def test_shares_differ_by_one_slot_and_few_move():
    shards = [f"s{i}" for i in range(50)]
    size = table_size(50)
    assert size >= 5_000 and all(size % d for d in range(2, 80))
    before = fill_table(shards, size)
    counts = np.bincount(before, minlength=50)
    assert counts.max() - counts.min() <= 1
    after = fill_table(shards[:-1], size)
    moved = (before != after) & (before != 49)
    assert moved.mean() < 0.05
    with pytest.raises(ValueError):
        fill_table(["a", "a"], 7)


def test_every_row_keeps_its_columns(spark):
    docs = frame(spark, ODD * 3).withColumnRenamed("lang", "slot")
    out = shard_documents(docs, ["a", "b", "c"])
    assert out.columns == ["doc_id", "text", "source", "n_chars", "slot", "shard"] and out.count() == 3 * len(ODD)
    assert shard_documents(frame(spark, []), ["a"]).count() == 0
    twice = {r.doc_id: r.shard for r in out.collect()}
    assert twice == {r.doc_id: r.shard for r in shard_documents(docs.repartition(3), ["a", "b", "c"]).collect()}


def test_rows_without_key_spread(spark):
    docs = spark.createDataFrame([(None, f"s{i}") for i in range(300)], "doc_id long, source string")
    assert shard_documents(docs, ["a", "b", "c"]).select("shard").distinct().count() == 3
