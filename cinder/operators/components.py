"""Groups of nodes that edges tie together, directly or through other nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.session import cut_lineage


def connected_groups(edges: DataFrame) -> DataFrame:
    """The group of every node of ``edges`` (columns ``a`` and ``b`` of ids).

    Returns (node, root), where root is the smallest id that edges reach from
    the node.  Direction, order and repeats of edges don't matter; an edge from
    a node to itself makes a group of one.  NULL ids are left out.

    Each round hangs the larger neighbours of every node on its smallest one,
    then the smaller ones, until only edges from nodes to their roots remain.
    Long chains halve, so few rounds are needed.
    """
    edges = edges.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    links = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct())
    while True:
        near = links.union(links.select("b", "a")).toDF("node", "near")
        smallest = near.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
        upper = (near.where("near > node").join(smallest, "node")
                 .select(F.col("near").alias("a"), F.col("root").alias("b")).distinct())
        smallest = upper.groupBy("a").agg(F.min("b").alias("root"))
        lower = upper.join(smallest, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        hung = cut_lineage(lower.union(smallest.select("a", "root")).distinct())
        changed = not hung.exceptAll(links).isEmpty()
        links = hung
        if not changed:
            return nodes.join(links.toDF("node", "root"), "node", "left").select("node", F.coalesce("root", "node").alias("root"))
