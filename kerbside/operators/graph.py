"""Connected components of large graphs, such as customers linked through plates.

Every node carries a label, at first its own key.  In each round a node looks
up its label's label, takes the smallest one among its neighbours, and passes
the result on to the node that its old label names.  Chains therefore shrink by
a factor each round, whatever the order of their keys, and the rounds grow with
the logarithm of the longest chain.  Minima are combined inside each task
before the shuffle, so a node with very many edges does not gather them in one
task.  Each round's labels are checkpointed to the shared folder: lineage stays
short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.session import ensure_checkpoint_dir


def star_edges(members: DataFrame, node: str, group: str) -> DataFrame:
    """Edges (src, dst) from each node to the smallest node of every group it belongs to.

    They connect the same nodes as all pairs within the groups would, with one
    edge per membership.
    """
    m = members.select(F.col(node).alias("src"), F.col(group).alias("_g"))
    hubs = m.groupBy("_g").agg(F.min("src").alias("dst"), F.max("src").alias("_last"))
    return m.join(hubs.filter(F.col("dst") < F.col("_last")).drop("_last"), on="_g").select("src", "dst")


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Label (``node``, ``label``) of every node: the smallest node of its component.

    ``edges`` has the columns ``src`` and ``dst`` of one orderable type; their
    direction, repeats and loops don't matter, and rows with a NULL end are
    left out.  ``nodes`` (column ``node``) adds nodes that may have no edge.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    e = e.union(e.select("dst", "src")).toDF("src", "dst").checkpoint()
    own = e.select(F.col("src").alias("node"))
    if nodes is not None:
        own = own.union(nodes.select("node").filter(F.col("node").isNotNull()))
    labels = own.distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        names = labels.select(F.col("node").alias("label"), F.col("label").alias("up"))
        up = labels.join(names, on="label")
        near = e.join(up.select(F.col("node").alias("src"), "up"), on="src").groupBy("dst").agg(F.min("up").alias("near"))
        best = up.join(near, up["node"] == near["dst"], "left").select(
            "node", "label", F.least("up", "near").alias("best")
        )
        told = best.select("node", "label", "best").union(
            best.select(F.col("label").alias("node"), F.lit(None).alias("label"), "best")
        )
        new = (
            told.groupBy("node")
            .agg(F.min("label").alias("old"), F.min("best").alias("label"))
            .checkpoint()
        )
        settled = new.filter(F.col("label") != F.col("old")).isEmpty()
        labels = new.select("node", "label")
        if settled:
            return labels


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every ``left`` node with the smallest ``left`` key of its connected component.

    Returns columns ``left`` and ``group_id``.
    """
    found = connected_components(star_edges(edges, left, right), edges.select(F.col(left).alias("node")))
    return found.select(F.col("node").alias(left), F.col("label").alias("group_id"))
