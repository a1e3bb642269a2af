"""Exact k nearest neighbours by cosine similarity, computed block by block.

Vectors are normalised and cut into B blocks.  Each pair of blocks (i, j) is
one group: the vectors of block i are the queries and those of block j the
candidates, and the group's task keeps the k best candidates of every query,
comparing a few queries at a time with matrix products.  Every vector is copied B times (once as a query per
candidate block and once as a candidate per query block), never once per
pair of vectors; the per-block lists are then merged per vector.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Vectors per block at most, on average; the block count grows with the data.
# Smaller tables are cut into up to SPREAD_BLOCKS blocks of at least SMALL_BLOCK
# vectors, so that several tasks share them.
BLOCK_ROWS, SMALL_BLOCK, SPREAD_BLOCKS = 32_768, 4096, 6
# Similarities that a task holds at once (16 MB of doubles).
HELD_SCORES = 1 << 21
SCORE_DIGITS = 9


def usable_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows with a non-empty vector free of NULLs and of nonzero norm, with
    the vector as doubles and its length."""
    v = F.col(vector).cast("array<double>")
    return (df.select(F.col(key).alias("id"), v.alias("vec"))
            .where(F.col("vec").isNotNull() & (F.size("vec") > 0)
                   & ~F.exists("vec", lambda x: x.isNull() | F.isnan(x)))
            .withColumn("dim", F.size("vec"))
            .withColumn("norm", F.sqrt(F.aggregate("vec", F.lit(0.0), lambda a, x: a + x * x)))
            .where(F.col("norm") > 0))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's k best finite scores, ordered by rounded
    score descending, then by the column's id."""
    k, groups = min(k, len(ids)), 8 * k
    width = len(ids) // groups
    # The k-th best of the maxima of separate groups is no better than the k-th best score.
    tops = scores[:, :groups * width].reshape(len(scores), groups, width).max(axis=2) if width > 1 else scores
    least = np.partition(tops, -k, axis=1)[:, -k, None]
    rows, columns = np.divmod(np.flatnonzero(scores >= least - 10.0 ** -SCORE_DIGITS), len(ids))
    found = scores[rows, columns]
    order = np.lexsort((ids[columns], -np.round(found, SCORE_DIGITS), rows))
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    order = order[(place < k) & np.isfinite(found[order])]
    return rows[order], columns[order]


def _block_top_k(k: int):
    def run(table: pa.Table) -> pa.Table:
        ids, queries = table["id"].to_numpy(), table["side"].to_numpy() == 0
        vectors = np.asarray(table["vec"].combine_chunks().flatten()).reshape(len(ids), -1)
        vectors = vectors / table["norm"].to_numpy()[:, None]
        usable = np.isfinite(vectors).all(axis=1)
        asked, offered = np.flatnonzero(queries & usable), np.flatnonzero(~queries & usable)
        candidates, candidate_ids = vectors[offered], ids[offered]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        step = max(1, HELD_SCORES // max(1, len(offered)))
        for start in range(0, len(asked) if len(offered) else 0, step):
            some = asked[start:start + step]
            scores = vectors[some] @ candidates.T
            if table["qb"][0] == table["cb"][0]:
                scores[ids[some][:, None] == candidate_ids] = -np.inf
            rows, columns = _best(scores, candidate_ids, k)
            found.append((ids[some][rows], candidate_ids[columns], scores[rows, columns]))
        return pa.table([np.concatenate(part) for part in zip(*found)], names=["id", "neighbour_id", "score"])

    return run


def nearest_neighbours(df: DataFrame, key: str, vector: str, k: int) -> DataFrame:
    """Each vector's k most similar other vectors (cosine, exact), as
    ``(id, rank, neighbour_id, score)``; ties after rounding the score to 9
    decimals go to the lower neighbour id."""
    vecs = usable_vectors(df, key, vector)
    n = vecs.count()
    blocks = max(1, math.ceil(n / BLOCK_ROWS), min(SPREAD_BLOCKS, n // SMALL_BLOCK))
    vecs = vecs.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    queries = vecs.select("id", "vec", "norm", "dim", F.col("block").alias("qb"),
                          F.explode(others).alias("cb"), F.lit(0).alias("side"))
    cands = vecs.select("id", "vec", "norm", "dim", F.explode(others).alias("qb"),
                        F.col("block").alias("cb"), F.lit(1).alias("side"))
    pairs = queries.unionByName(cands)
    partial = pairs.groupBy("qb", "cb", "dim").applyInArrow(
        _block_top_k(k), "id long, neighbour_id long, score double")
    rank_w = Window.partitionBy("id").orderBy(F.round("score", SCORE_DIGITS).desc(), "neighbour_id")
    return (partial.withColumn("rank", F.row_number().over(rank_w))
            .where(F.col("rank") <= k)
            .select("id", F.col("rank").cast("int").alias("rank"), "neighbour_id", "score"))
