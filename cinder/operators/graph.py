"""Property graphs as node and edge tables: projection, weighted FastRP
embeddings and one-hop pattern lookups.

An embedding iteration is one join of edges with the current vectors and one
aggregation per node; each iteration is checkpointed so the plan stays short.
Hubs (nodes with very many edges) are handled by partial aggregation and
adaptive skew-join splitting rather than by one task per node.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.session import cut_lineage


def project_graph(nodes: DataFrame, edges: DataFrame, labels: list[str], types: list[str],
                  weight: str = "value") -> tuple[DataFrame, DataFrame]:
    """Keep nodes with the given labels and edges of the given types whose
    two ends are kept nodes; parallel edges stay."""
    kept = nodes.where(F.col("label").isin(labels)).select("party_id", "label", "name")
    ids = kept.select(F.col("party_id").alias("__id"))
    e = edges.where(F.col("link_type").isin(types)).select(
        "link_id", "src_id", "dst_id", F.col(weight).alias("weight"))
    e = (e.join(ids, e["src_id"] == ids["__id"], "left_semi")
         .join(ids, e["dst_id"] == ids["__id"], "left_semi"))
    return kept, e


def graph_summary(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Node and relationship counts of a projection, and NULL weights."""
    n = nodes.agg(F.count(F.lit(1))).collect()[0][0]
    e = edges.agg(F.count(F.lit(1)), F.count_if(F.col("weight").isNull())).collect()[0]
    return nodes.sparkSession.createDataFrame(
        [(n, e[0], e[1])], "node_count bigint, relationship_count bigint, null_weights bigint")


def _initial_component(seed: int, dim: int) -> F.Column:
    """+sqrt(3), 0 or -sqrt(3) with probability 1/6, 2/3, 1/6 from a hash of
    (seed, node, dimension)."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("node"), F.lit(dim)), F.lit(6))
    root3 = math.sqrt(3.0)
    return F.when(u == 0, root3).when(u == 1, -root3).otherwise(0.0)


def fastrp(nodes: DataFrame, edges: DataFrame, dim: int = 4, seed: int = 56,
           iteration_weights: tuple[float, ...] = (0.8, 1.0, 1.0, 1.0),
           directed: bool = False) -> DataFrame:
    """Weighted FastRP embedding of every node as ``(node, embedding)``.

    Start vectors are sparse random projections drawn from a hash; each
    iteration takes the weighted mean of the neighbours' previous vectors and
    L2-normalises it (zero stays zero); the embedding is the weighted sum of
    the iterations.  Parallel edges add their weights; a NULL weight counts
    as 0.  Undirected by default, so both ends propagate.
    """
    comps = [f"c{i}" for i in range(dim)]
    vec = nodes.select(F.col("party_id").alias("node"))
    vec = vec.select("node", *[_initial_component(seed, i).alias(c) for i, c in enumerate(comps)])
    w = edges.select(F.col("src_id").alias("a"), F.col("dst_id").alias("b"),
                     F.coalesce(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)).alias("w"))
    if not directed:
        w = w.unionByName(w.select(F.col("b").alias("a"), F.col("a").alias("b"), "w"))
    w = cut_lineage(w.groupBy("a", "b").agg(F.sum("w").alias("w")))
    emb = vec.select("node", *[F.lit(0.0).alias(f"e{i}") for i in range(dim)])
    for it, weight in enumerate(iteration_weights):
        joined = w.join(vec.withColumnRenamed("node", "b"), "b")
        agg = joined.groupBy("a").agg(
            F.sum("w").alias("__wsum"),
            *[F.sum(F.col("w") * F.col(c)).alias(c) for c in comps])
        norm = F.sqrt(sum((F.col(c) * F.col(c) for c in comps), F.lit(0.0)))
        step = agg.select(F.col("a").alias("node"),
                          *[F.when(norm > 0, F.col(c) / norm).otherwise(0.0).alias(c) for c in comps])
        vec = (vec.select("node").join(step, "node", "left")
               .select("node", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in comps]))
        emb = (emb.join(vec, "node")
               .select("node", *[(F.col(f"e{i}") + F.lit(weight) * F.col(c)).alias(f"e{i}")
                                 for i, c in enumerate(comps)]))
        vec, emb = cut_lineage(vec), cut_lineage(emb)
    return emb.select("node", F.array(*[F.col(f"e{i}") for i in range(dim)]).alias("embedding"))
