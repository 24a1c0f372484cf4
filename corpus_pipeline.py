"""From raw documents to shards of a training mix, one table after another.

Each stage takes the documents that the one before kept and returns those that
it keeps, with the same columns; the last adds the shard.  ``run`` writes each
result below the shared folder, so a failed run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm.decontamination import without_items
from kerbside.llm.mixing import mix_documents
from kerbside.llm.near_duplicates import one_of_each_class
from kerbside.llm.queries import SHARDS, read
from kerbside.llm.sharding import shard_documents
from kerbside.llm.storage import stored
from kerbside.llm.toxicity import fit_toxicity, toxicity

TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the ``labels`` table, does not reject."""
    machine = fit_toxicity(docs, read(spark, sf_dir, "labels"))
    return docs.filter(toxicity(docs, machine) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact and near copies."""
    return one_of_each_class(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return without_items(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of sources by weight; documents of sources that weigh more may repeat."""
    return mix_documents(docs)


def place_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its shard."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked),
    ("source mix", mix_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of the folder ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
