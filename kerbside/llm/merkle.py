"""Merkle manifest of a dataset: one hash that covers every row, and a proof for each row.

Hashes are lowercase hexadecimal SHA-256.  A tree joins every three consecutive
nodes of a level to one of the next until one is left.  Its nodes are kept as
logs in completion order: a node follows its last child, so a subtree is one
run of the log.  How many nodes a subtree has follows from its leaves alone,
and so does the place of every node; a proof reads its siblings from those
places and searches nothing.

Logs are written by builders that work on their own: each takes 81 neighbouring
leaves, whose tree no other leaf reaches into.  The tops of these trees are the
leaves of the next tier, so a tree of any size takes a few tiers, and a source
with most of the rows spreads over many tasks.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from kerbside.llm.ordering import numbered
from kerbside.llm.storage import stored

ARITY = 3
LEVELS = 4
SPAN = ARITY**LEVELS
#: The siblings before and after an ancestor of a leaf, level by level upwards.
PATH = ArrayType(StructType().add("before", StringType()).add("after", StringType()))


def row_hash(*columns: Column) -> Column:
    """Hash of a row: each value as its number of UTF-8 bytes, a colon and the value; ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def in_completion_order(leaves: list[str], levels: int) -> list[str]:
    """Every node of the tree over the leaves, each right after its last child."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(levels + 1)]

    def append(level: int, node: str) -> None:
        log.append(node)
        runs[level].append(node)
        if len(runs[level]) == ARITY and level < levels:
            close(level)

    def close(level: int) -> None:
        run, runs[level] = runs[level], []
        append(level + 1, hashlib.sha256("".join(run).encode()).hexdigest())

    for leaf in leaves:
        append(0, leaf)
    for level in range(levels):
        if runs[level]:
            close(level)
    return log


def place(level: int, index: int, leaves: int) -> int:
    """Place in the log of a level's node number ``index``, for a tree of so many leaves.

    Before it come the nodes that were complete when its first leaf was
    written, then the rest of its own subtree.
    """
    first = index * ARITY**level
    own = min(leaves - first, ARITY**level)
    complete = sum(first // ARITY**t for t in range(LEVELS + 1))
    return complete + sum(-(-own // ARITY**t) for t in range(level + 1)) - 1


@functools.lru_cache(maxsize=1024)
def sibling_places(leaves: int, levels: int) -> list[list[tuple[list[int], list[int]]]]:
    """For every leaf and level upwards: places of the siblings before and after its ancestor."""
    out = []
    for index in range(leaves):
        path = []
        for level in range(levels):
            run = index - index % ARITY
            end = min(run + ARITY, -(-leaves // ARITY**level))
            path.append(([place(level, i, leaves) for i in range(run, index)], [place(level, i, leaves) for i in range(index + 1, end)]))
            index //= ARITY
        out.append(path)
    return out


@F.arrow_udf(ArrayType(StringType()))
def build(leaves: pa.Array, levels: pa.Array) -> pa.Array:
    return pa.array(map(in_completion_order, leaves.to_pylist(), levels.to_pylist()), pa.list_(pa.string()))


@F.arrow_udf(ArrayType(PATH))
def siblings(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    kind = pa.list_(pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
    for logs, leaves, levels in batches:
        for at in range(0, len(logs), 256):  # a proof is larger than its part of the log
            rows = zip(*(x.slice(at, 256).to_pylist() for x in (logs, leaves, levels)))
            yield pa.array(
                [
                    [
                        [{"before": "".join([log[i] for i in a]), "after": "".join([log[i] for i in b])} for a, b in path]
                        for path in sibling_places(n, h)
                    ]
                    for log, n, h in rows
                ],
                kind,
            )


@dataclass
class Forest:
    """Trees over groups of rows: their logs tier by tier, and one row a tree with its ``root``."""

    tiers: list[DataFrame]
    roots: DataFrame


def grow(rows: DataFrame, order: list[Column]) -> Forest:
    """One tree for each ``tree`` of ``rows``, over their ``leaf`` in the given order; ``row`` is kept with it."""
    nodes, tiers, roots = numbered(rows, ["tree"], order), [], []
    levels = functools.reduce(Column.__add__, ((F.col("size") > ARITY**level).cast("int") for level in range(LEVELS)))
    top = F.element_at("log", -1)
    while True:
        kept = ["place", "leaf"] + ["row"] * (not tiers)
        segments = stored(
            nodes.groupBy("tree", "size", F.floor(F.col("place") / SPAN).alias("segment"))
            .agg(F.sort_array(F.collect_list(F.struct(*kept))).alias("members"))
            .withColumn("levels", levels)
            .withColumn("log", build("members.leaf", "levels"))
        )
        roots.append(segments.filter(F.col("size") <= SPAN).select("tree", top.alias("root"), F.lit(len(tiers)).alias("tier")))
        tiers.append(segments)
        nodes = segments.filter(F.col("size") > SPAN).select(
            "tree", F.ceil(F.col("size") / SPAN).alias("size"), F.col("segment").alias("place"), top.alias("leaf")
        )
        if nodes.isEmpty():
            return Forest(tiers, functools.reduce(DataFrame.union, roots))


def prove(forest: Forest, above: DataFrame) -> DataFrame:
    """``leaf``, ``row`` and ``path`` of every row: the siblings from its leaf up.

    ``above`` has a row for each ``tree`` and its ``tier``: the ``path`` that
    goes on from its root, and ``end``, which each row of the tree gets as well.
    """
    upper = None
    for tier in range(len(forest.tiers) - 1, -1, -1):
        ends = above.filter(F.col("tier") == tier).select("tree", F.lit(0).cast("long").alias("place"), "path", "end")
        upper = ends if upper is None else ends.union(upper.select(*ends.columns))
        upper = upper.select(*(F.col(c).alias(f"upper_{c}") for c in upper.columns))
        upper = (
            forest.tiers[tier]
            .select("tree", "segment", "members", siblings("log", F.size("members"), "levels").alias("lower"))
            .join(upper, F.col("tree").eqNullSafe(F.col("upper_tree")) & (F.col("segment") == F.col("upper_place")))
            .select("tree", "upper_path", F.col("upper_end").alias("end"), F.explode(F.arrays_zip("members", "lower")).alias("m"))
            .select("tree", "m.members.*", F.concat("m.lower", "upper_path").alias("path"), "end")
        )
    return upper.select("leaf", "row", "path", "end")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of a proof."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level.before, node, level.after), 256))


def proof_hash(path: Column) -> Column:
    """Hash of all siblings of a proof, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level.before, level.after)), ""), 256)


def dataset_proofs(rows: DataFrame, tree: str, order: str, leaf: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``, the proof that leads from a row's leaf to the root.

    Rows with one value of the column ``tree`` form a tree over their hashes in
    the column ``leaf``, in the order of the column ``order``.  The roots of
    these trees, NULL first and then in byte order, are the leaves of the tree
    that ends in ``root``.  Rows that are equal in ``order`` (NULL comes first)
    are placed by their leaves, and repeated rows are leaves of their own.  A
    dataset without rows has no root.  All columns of ``rows`` travel with the
    leaves, so leave out texts.
    """
    leaves = rows.select(F.col(tree).alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("leaf"), F.struct("*").alias("row"))
    leaves = stored(leaves)  # ranging reads its input twice, and hashing reads whole texts
    trees = grow(leaves, [F.col("key").asc_nulls_first(), F.col("leaf").asc()])
    tops = trees.roots.select(F.lit(0).alias("tree"), F.col("root").alias("leaf"), F.struct("tree", "tier").alias("row"))
    whole = grow(tops, [F.col("row.tree").asc_nulls_first()])
    last = whole.roots.select("tree", "tier", F.array().cast(PATH).alias("path"), F.col("root").alias("end"))
    above = prove(whole, last).select("row.*", "path", F.struct(F.col("leaf").alias("subroot"), F.col("end").alias("root")).alias("end"))
    return prove(trees, stored(above)).select("row.*", "end.*", "path")
