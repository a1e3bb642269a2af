"""Approximate nearest neighbours with a navigable small-world graph per shard.

Vectors are dealt to shards of bounded size.  Each shard's hierarchical graph is
stored as one row of flat neighbour arrays.  Blocks of queries search every
shard, and the shards' results are merged.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.llm.storage import in_small_batches, stored
from cinder.llm.vectors import matrix, usable_vectors
from cinder.session import read_table

#: A block of queries is about as large as a shard with its graph, so neither is copied much more often than the other.
SHARD_VECTORS, QUERY_BLOCK = 4096, 8192
#: Neighbours of a new node, and candidates kept while building and searching.
DEGREE, BUILD_WIDTH, SEARCH_WIDTH = 12, 60, 120


class SmallWorld:
    """A hierarchical navigable small-world graph over the rows of a matrix.

    ``links`` has an array per level, a row of neighbours per node, filled up with -1."""

    def __init__(self, rows: np.ndarray, links: np.ndarray | None = None):
        self.rows, self.norms = rows, (rows * rows).sum(axis=1)
        if links is not None:
            self.links = links
            return
        draws = np.random.default_rng(len(rows)).random(len(rows))
        self.top_of = np.minimum((-np.log(1 - draws) / math.log(DEGREE)).astype(int), 5)
        self.top_of[0] = self.top_of.max()
        self.links = np.full((self.top_of.max() + 1, len(rows), 2 * DEGREE), -1, np.int32)
        for node in range(1, len(rows)):
            self._insert(node)

    def _distances(self, query: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return self.norms[nodes] - 2 * (self.rows[nodes] @ query)

    def _search_level(self, query: np.ndarray, starts: list[tuple[float, int]], width: int, level: int) -> list[tuple[float, int]]:
        links = self.links[level]
        seen = np.zeros(len(self.rows) + 1, bool)
        seen[-1] = True  # the filler
        seen[[n for _, n in starts]] = True
        ahead, best = list(starts), [(-d, n) for d, n in starts]
        heapq.heapify(ahead)
        heapq.heapify(best)
        while ahead:
            distance, node = heapq.heappop(ahead)
            if len(best) >= width and distance > -best[0][0]:
                break
            near = links[node]
            near = near[~seen[near]]
            if not len(near):
                continue
            seen[near] = True
            for d, n in zip(self._distances(query, near).tolist(), near.tolist()):
                if len(best) < width:
                    heapq.heappush(best, (-d, n))
                elif d < -best[0][0]:
                    heapq.heapreplace(best, (-d, n))
                else:
                    continue
                heapq.heappush(ahead, (d, n))
        return sorted((-d, n) for d, n in best)

    def _spread(self, nodes: np.ndarray, distances: np.ndarray, most: int) -> np.ndarray:
        """Of candidates by rising distance, those closer to the node than to any chosen before; then the nearest others."""
        rows = self.rows[nodes]
        between = self.norms[nodes][:, None] + self.norms[nodes] - 2 * rows @ rows.T
        open_, chosen = np.ones(len(nodes), bool), []
        for i in range(len(nodes)):
            if open_[i]:
                chosen.append(i)
                if len(chosen) == most:
                    break
                open_ &= between[i] > distances
        if len(chosen) < most:
            others = np.setdiff1d(np.arange(len(nodes)), chosen)
            chosen += others[: most - len(chosen)].tolist()
        return nodes[chosen]

    def _insert(self, node: int) -> None:
        query, top = self.rows[node], self.top_of[node]
        found = [(float(self._distances(query, np.array([0]))[0]), 0)]
        for level in range(len(self.links) - 1, -1, -1):
            if level > top:
                found = self._search_level(query, found[:1], 1, level)
                continue
            found = self._search_level(query, found, BUILD_WIDTH, level)
            nodes = np.array([n for _, n in found])
            chosen = self._spread(nodes, np.array([d for d, _ in found]) + self.norms[node], DEGREE)
            links = self.links[level]
            links[node, : len(chosen)] = chosen
            for other in chosen.tolist():
                free = np.flatnonzero(links[other] < 0)
                if len(free):
                    links[other, free[0]] = node
                    continue
                nodes = np.append(links[other], node)
                distances = self._distances(self.rows[other], nodes) + self.norms[other]
                order = np.argsort(distances, kind="stable")
                kept = self._spread(nodes[order], distances[order], 2 * DEGREE - DEGREE // 3)
                links[other] = -1
                links[other, : len(kept)] = kept

    def nearest(self, query: np.ndarray, count: int) -> np.ndarray:
        """The rows found nearest to ``query``, nearest first."""
        found = [(float(self._distances(query, np.array([0]))[0]), 0)]
        for level in range(len(self.links) - 1, 0, -1):
            found = self._search_level(query, found[:1], 1, level)
        return np.array([n for _, n in self._search_level(query, found, max(SEARCH_WIDTH, count), 0)[:count]])


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, rows in zip(batch["shard"].to_pylist(), batch["rows"].to_pylist()):
            rows = sorted(rows, key=lambda r: r["ids"])
            links = SmallWorld(matrix([r["vector"] for r in rows])).links
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([[r["ids"] for r in rows]], pa.list_(pa.list_(pa.int64()))),
                 pa.array([b"".join(r["vector"] for r in rows)]), pa.array([len(links)], pa.int32()), pa.array([links.tobytes()])],
                names=["shard", "ids", "vectors", "levels", "links"])


def build_index(vectors: DataFrame, same: int) -> tuple[DataFrame, int]:
    """Graphs of all usable ``vectors``, a row per shard, and the number of shards.

    Equal vectors are one node with their ``same`` smallest ids."""
    order = Window.partitionBy("digest").orderBy("vec_id")
    nodes = (vectors.withColumn("place", F.row_number().over(order)).where(F.col("place") <= same)
             .groupBy("digest").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"), F.first("vector").alias("vector")))
    nodes = stored(nodes, "index_nodes")
    shards = max(1, math.ceil(nodes.count() / SHARD_VECTORS))
    dealt = nodes.groupBy(F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard"))
    index = dealt.agg(F.collect_list(F.struct("ids", "vector")).alias("rows")).repartition(shards, "shard").mapInArrow(
        _build, "shard int, ids array<array<long>>, vectors binary, levels int, links binary")
    return stored(index, "index"), shards


def _search(count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                queries = matrix([q["vector"] for q in row["queries"]])
                rows = np.frombuffer(row["vectors"], np.float64).reshape(len(row["ids"]), -1)
                graph = SmallWorld(rows, np.frombuffer(row["links"], np.int32).reshape(row["levels"], len(rows), -1))
                found = []
                for query, vector in zip(row["queries"], queries):
                    nodes = graph.nearest(vector, count + 1)  # one may be the query itself
                    scores = np.sqrt(((rows[nodes] - vector) ** 2).sum(axis=1)).tolist()
                    ids = [(s, i) for s, n in zip(scores, nodes) for i in row["ids"][n] if i != query["vec_id"]]
                    found += [(query["vec_id"], i, s) for s, i in sorted(ids)[:count]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                    names=["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(embeddings: DataFrame, queries: str, count: int = 10) -> DataFrame:
    """The ``count`` nearest other vectors found for each row that meets the SQL condition ``queries``.

    ``embeddings`` needs vec_id and embedding.  Returns query_id, rank (from 1),
    vec_id and score, the Euclidean distance in double precision; ties go to the
    smaller vec_id.  Unusable vectors (see ``usable_vectors``) take no part, so
    an empty table gives an empty result."""
    vectors = usable_vectors(in_small_batches(embeddings))
    index, shards = build_index(vectors, count + 1)
    asked = vectors.where(queries)
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    asked = (asked.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
             .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries")))
    # Both sides are dealt by shard and block, so that each search is joined where it runs.
    deal = lambda side, name, n: (side.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
                                  .repartition(shards * blocks, "shard", "block"))
    found = deal(asked, "shard", shards).join(deal(index, "block", blocks).hint("merge"), ["shard", "block"]).drop(
        "shard", "block").mapInArrow(_search(count), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_search(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours of every hundredth id among all vectors of the table ``embeddings``."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), "vec_id % 100 = 0")
