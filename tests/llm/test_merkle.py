"""Roots and proofs equal those of a tree that is built level by level in one list."""

import hashlib

import pytest
from pyspark.sql import functions as F

from kerbside.llm import merkle


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root, and for every leaf its siblings level by level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes), 3):
            for j, node in enumerate(nodes[i : i + 3]):
                for leaf in below[i + j]:
                    paths[leaf].append(("".join(nodes[i : i + j]), "".join(nodes[i + j + 1 : i + 3])))
        below = [sum(below[i : i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


@pytest.mark.parametrize("n", [1, 2, 3, 4, 9, 10, 27, 55, 80, 81])
def test_places_follow_from_subtree_sizes(n):
    leaves, levels = [digest(str(i)) for i in range(n)], next(h for h in range(5) if 3**h >= n)
    log = merkle.in_completion_order(leaves, levels)
    root, paths = plain_tree(leaves)
    assert log[-1] == root
    found = [[("".join(log[i] for i in a), "".join(log[i] for i in b)) for a, b in path] for path in merkle.sibling_places(n, levels)]
    assert found == paths


def test_proofs_of_many_sources(spark):
    # One source holds most rows and needs three tiers of builders; others hold a single row or end just past one.
    sizes = {None: 1, "": 2, "b": 81, "a": 82, "é": 6_562, "z": 4}
    rows = [(7 * i + 2**60, s, digest(f"{s}{i}")) for s, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string").repartition(5)
    proofs = merkle.dataset_proofs(table, "source", "doc_id", "leaf")
    path = F.col("path")
    got = proofs.select("*", merkle.folded(F.col("leaf"), path).alias("end"), merkle.folded(F.lit("other"), path).alias("wrong")).collect()
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for _, source, leaf in rows if source == s]) for s in order]
    root, tops = plain_tree([t[0] for t in trees])
    want = {}
    for s, (subroot, paths), top in zip(order, trees, tops):
        want |= {(leaf): (subroot, root, p + top) for (_, _, leaf), p in zip([r for r in rows if r[1] == s], paths)}
    assert len(got) == len(rows)
    for r in got:
        assert (r.subroot, r.root, [tuple(x) for x in r.path]) == want[r.leaf]
        assert r.end == root and r.wrong != root


def test_odd_rows(spark):
    table = spark.createDataFrame(
        [(None, None, "x"), (None, None, None), (1, "s", "a"), (1, "s", "a"), (1, "s", "b")], "doc_id long, source string, text string"
    )
    leaves = table.withColumns({"leaf": merkle.row_hash(*map(F.col, table.columns)), "place": F.lit("a clashing name")})
    got = merkle.dataset_proofs(leaves, "source", "doc_id", "leaf").withColumn("end", merkle.folded(F.col("leaf"), F.col("path"))).collect()
    assert len(got) == 5 and len({r.root for r in got}) == 1 and all(r.end == r.root for r in got)
    assert {r.leaf for r in got if r.text == "a"} == {digest("1:11:s1:a")} and digest("---") in {r.leaf for r in got}
    assert merkle.dataset_proofs(leaves.limit(0), "source", "doc_id", "leaf").collect() == []
