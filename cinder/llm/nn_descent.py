"""Near-duplicate embeddings by descent on a neighbour graph.

The graph starts from blocks of vectors that lie on the same side of random
planes.  Each round joins the neighbours of every vector with one another and
keeps the best, until the graph hardly gains.  Edges of the threshold are links.
A list whose last neighbour still links is saturated; it is enlarged to
everything that links reach from it, compared block by block.  An audit compares
a sample with all vectors and calls for more rounds if links are missing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.llm.components import connected_components
from cinder.llm.storage import stored
from cinder.llm.vectors import matrix, unit, usable_vectors
from cinder.session import read_table

NEIGHBOURS, BLOCK, TREES, PLANES = 8, 512, 3, 20
#: A round that adds less than this share to the sum of similarities is the last.
LEAST_GAIN, MOST_ROUNDS = 0.002, 6
AUDITED, LEAST_RECALL, MOST_AUDITS = 200, 0.99, 4
EDGES = "a long, b long, similarity double"
Batches = Iterator[pa.RecordBatch]


def _edges(a: np.ndarray, b: np.ndarray, similarity: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(similarity, pa.float64())],
                                      names=["a", "b", "similarity"])


def _best(ids: np.ndarray, rows: np.ndarray, count: int, threshold: float) -> pa.RecordBatch:
    """Edges from each row to the most similar other rows.

    A row whose edges all reach the threshold may have more links than ``count``;
    it also gets an edge to the least similar row that it links with, so that the
    parts of a dense group don't stay apart."""
    count = min(count, len(ids) - 1)
    if count < 1:
        return _edges(ids[:0], ids[:0], np.zeros(0))
    similarity = rows @ rows.T
    np.fill_diagonal(similarity, -2)
    near = np.argpartition(-similarity, count - 1, axis=1)[:, :count]
    best = np.take_along_axis(similarity, near, 1)
    full = np.flatnonzero(best.min(axis=1) >= threshold)
    far = np.where(similarity[full] >= threshold, similarity[full], 2).argmin(axis=1)
    return _edges(np.concatenate((np.repeat(ids, count), ids[full])), np.concatenate((ids[near].ravel(), ids[far])),
                  np.concatenate((best.ravel(), similarity[full, far])))


def _sides(seed: int) -> Callable[[Batches], Batches]:
    """A number whose bits say on which side of random planes a vector lies."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            rows = matrix(batch["vector"].to_pylist())
            planes = np.random.default_rng(seed).standard_normal((rows.shape[1] if len(rows) else 1, PLANES))
            side = ((rows @ planes > 0) << np.arange(PLANES)).sum(axis=1) if len(rows) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array(side, pa.int64())],
                                             names=["vec_id", "vector", "side"])
    return run


def _neighbours_in_blocks(threshold: float) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                rows = unit(matrix(part["vector"].to_pylist()))
                yield _best(np.asarray(part["vec_id"]), rows, NEIGHBOURS, threshold)
    return run


def _join_neighbours(threshold: float) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            found = [_best(np.array([m["vec_id"] for m in near]), unit(matrix([m["vector"] for m in near])),
                           NEIGHBOURS // 2, threshold) for near in batch["near"].to_pylist()]
            if found:
                table = pa.Table.from_batches(found).group_by(["a", "b"]).aggregate([("similarity", "max")])
                yield from table.rename_columns(["a", "b", "similarity"]).cast(found[0].schema).to_batches()
    return run


def _nearest(edges: DataFrame, count: int) -> DataFrame:
    edges = edges.groupBy("a", "b").agg(F.max("similarity").alias("similarity"))
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("similarity"), "b"))
    return edges.withColumn("place", place).where(F.col("place") <= count).drop("place")


def _start(nodes: DataFrame, first_seed: int, threshold: float) -> DataFrame:
    """Edges within blocks of neighbouring sides, of several sets of planes."""
    parts = max(1, math.ceil(nodes.count() / (8 * BLOCK)))
    edges = None
    for seed in range(first_seed, first_seed + TREES):
        sides = nodes.mapInArrow(_sides(seed), "vec_id long, vector binary, side long")
        dealt = sides.repartitionByRange(parts, "side", "vec_id").sortWithinPartitions("side", "vec_id")
        found = dealt.select("vec_id", "vector").mapInArrow(_neighbours_in_blocks(threshold), EDGES)
        edges = found if edges is None else edges.union(found)
    return stored(edges, "first_edges")


def refine(nodes: DataFrame, edges: DataFrame, threshold: float) -> DataFrame:
    """Descend from ``edges`` to a graph of the nearest neighbours of ``nodes``."""
    graph, total = stored(_nearest(edges, NEIGHBOURS), "graph"), 0.0
    for _ in range(MOST_ROUNDS):
        both = graph.union(graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "similarity"))
        near = _nearest(both, 2 * NEIGHBOURS).join(nodes.withColumnRenamed("vec_id", "b"), "b")
        near = near.groupBy("a").agg(F.collect_list(F.struct(F.col("b").alias("vec_id"), "vector")).alias("near"))
        graph = stored(_nearest(graph.union(near.select("near").mapInArrow(_join_neighbours(threshold), EDGES)), NEIGHBOURS), "graph")
        before, total = total, graph.agg(F.sum(F.col("similarity") + 1)).first()[0] or 0.0
        if total - before <= LEAST_GAIN * total:
            break
    return graph


def _audit(sample: list[tuple[int, bytes]], threshold: float) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        ids, rows = np.array([s[0] for s in sample]), unit(matrix([s[1] for s in sample]))
        for batch in batches:
            if len(batch):
                other = np.asarray(batch["vec_id"])
                similarity = rows @ unit(matrix(batch["vector"].to_pylist())).T
                a, b = np.nonzero((similarity >= threshold) & (ids[:, None] != other))
                yield _edges(ids[a], other[b], similarity[a, b])
    return run


def _count_links(threshold: float) -> Callable[[Batches], Batches]:
    """Links of each left vector to right vectors, which count as often as they occur."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            ids, counts = [], []
            for block in batch["block"].to_pylist():
                left, right = ([m for m in block if m["left"] == side] for side in (True, False))
                if left and right:
                    linked = unit(matrix([m["vector"] for m in left])) @ unit(matrix([m["vector"] for m in right])).T >= threshold
                    ids += [m["vec_id"] for m in left]
                    counts += (linked @ np.array([m["copies"] for m in right])).tolist()
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(counts, pa.int64())], names=["first_id", "links"])
    return run


def _links_within(nodes: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """Number of links of every vector that has any (first_id, links), itself included."""
    sizes = components.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = nodes.join(components.withColumnRenamed("id", "vec_id"), "vec_id").join(sizes, "component")
    own, other = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    entry = ["vec_id", "copies", "vector", "left"]
    left = members.withColumn("left", F.lit(True)).withColumn("i", own).withColumn("j", other)
    right = members.withColumn("left", F.lit(False)).withColumn("j", own).withColumn("i", other)
    blocks = left.unionByName(right).groupBy("component", "i", "j").agg(F.collect_list(F.struct(*entry)).alias("block"))
    return blocks.select("block").mapInArrow(_count_links(threshold), "first_id long, links long").groupBy("first_id").agg(
        F.sum("links").alias("links"))


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Links between vectors whose cosine is at least ``threshold``.

    ``embeddings`` needs vec_id and embedding.  Returns a row per input row:
    vec_id, n_links (other vectors that link with it), component_id (smallest id
    that links reach, its own included) and kept (it is that id).  Equal vectors
    link and are compared once.  Unusable vectors (see ``usable_vectors``) link
    with nothing."""
    vectors = usable_vectors(embeddings)
    classes = vectors.groupBy("digest").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    classes = stored(classes, "vector_classes")
    nodes = stored(vectors.dropDuplicates(["vec_id"]).join(classes, F.col("vec_id") == F.col("first_id"))
                   .select("vec_id", "vector", "copies"), "distinct_vectors")
    points = nodes.drop("copies")
    sample = [tuple(r) for r in points.orderBy(F.xxhash64("vec_id")).limit(AUDITED).collect()]
    edges, components = None, None
    for attempt in range(MOST_AUDITS):
        found = _start(points, attempt * TREES, threshold)
        found = found if edges is None else edges.union(found)
        edges = found.where(F.col("similarity") >= threshold).union(refine(points, found, threshold))
        components = connected_components(edges.where(F.col("similarity") >= threshold))
        if not sample:
            break
        true = points.mapInArrow(_audit(sample, threshold), EDGES)
        place = lambda c: F.coalesce(F.col(f"{c}_component"), F.col(c))
        for c in ("a", "b"):
            true = true.join(components.toDF(c, f"{c}_component"), c, "left")
        if (true.agg(F.avg((place("a") == place("b")).cast("double"))).first()[0] or 1.0) >= LEAST_RECALL:
            break
    links = _links_within(nodes, components, threshold)
    labelled = (classes.join(links, "first_id", "left").join(components.withColumnRenamed("id", "first_id"), "first_id", "left")
                .select("digest", (F.coalesce("links", "copies") - 1).alias("n_links"),
                        F.coalesce("component", "first_id").alias("component_id")))
    found = vectors.join(labelled, "digest").select("vec_id", "n_links", "component_id")
    ids = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"))
    rest = ids.join(vectors.select("vec_id"), "vec_id", "left_anti").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return found.union(rest).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links between all vectors of the table ``embeddings``."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
