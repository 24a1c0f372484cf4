"""The text operators over a folder of tables, with production settings."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import fingerprints, language_model, merkle, token_files, words
from kerbside.llm.decontamination import contained_items
from kerbside.llm.mixing import mix_sizes
from kerbside.llm.near_duplicates import ngram_jaccard_join
from kerbside.llm.page_text import extract_main_text
from kerbside.llm.repeated_passages import remove_repeated_passages
from kerbside.llm.resampling import resample
from kerbside.llm.sharding import shard_documents
from kerbside.llm.token_counts import token_count
from kerbside.llm.toxicity import fit_toxicity, toxicity

SHARDS = [f"shard-{i:03d}" for i in range(256)]
END_ID = 2
CONTEXT = 2048


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that no model learns from; rows without ``doc_id`` don't."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold, F.lit(False))


def shard_placement(spark: SparkSession, root: str) -> DataFrame:
    """Shard of every document."""
    docs = read(spark, root, "documents").select("doc_id", "source", "lang", "n_chars")
    return shard_documents(docs, SHARDS).select("doc_id", "source", "slot", "shard")


def _checksums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        frame["ids_crc32"] = [zlib.crc32(np.asarray(x, "<u4").tobytes()) for x in frame["ids"]]
        yield frame.drop(columns="ids")


def token_index(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and list each document's place and checksum."""
    path = token_files.new_token_folder(spark)
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(read(spark, root, "documents"), path, tokenizer, END_ID)
    ids = words.exact_ids(token_files.read_token_files(spark, path))
    return words.exact_ids(ids.mapInPandas(_checksums, "doc_id string, start long, n_tokens long, ids_crc32 long"), dtype="long")


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document after passages of 50 words that an earlier document has."""
    return remove_repeated_passages(read(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of the sources by weight takes of each document."""
    return mix_sizes(read(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    found = contained_items(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select("doc_id", "item_id", "containment")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document and of an edited copy, and how alike they are."""
    return fingerprints.edited_likeness(read(spark, root, "documents")).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("kept")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_kept")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near copies of each document, and its number of links."""
    return ngram_jaccard_join(read(spark, root, "documents")).select("doc_id", "class_id", "n_links", "n_copies")


def text_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of each document under a language model learned from six sevenths of them."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    training = docs.filter(~held_out(7, 2))
    counts = language_model.count_words(training)
    vocabulary = language_model.vocabulary(counts)
    model = language_model.fit_language_model(training, vocabulary)
    return language_model.score_texts(docs, counts, vocabulary, model).select(
        "doc_id",
        held_out(7, 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of four fifths of them."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    machine = fit_toxicity(docs, read(spark, root, "labels").filter(~held_out(5, 0)))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), toxicity(docs, machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page."""
    return extract_main_text(read(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def token_counts(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context of the model."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = read(spark, root, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def manifest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Proof of every document in the Merkle manifest, tried on a copy in which every other document lost its line feeds."""
    docs = read(spark, root, "documents")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    touched = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.lit(False))
    text = F.when(touched, F.replace(F.col("text"), F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select(
        "doc_id", "source", merkle.row_hash(*others, F.col("text")).alias("leaf"), merkle.row_hash(*others, text).alias("presented")
    )
    proofs = merkle.dataset_proofs(leaves, "source", "doc_id", "leaf")
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle.proof_hash(F.col("path")).alias("proof_sha256"),
        merkle.folded(F.col("presented"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_like_draw(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are like those of the benchmark."""
    return resample(read(spark, root, "documents"), read(spark, root, "benchmark"), percent=10, n=1, least_words=20, seed=2024)
