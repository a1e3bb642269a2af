"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.llm.storage import stored


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a partition by a star around each local component's smallest id."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    pairs = [(x, root(x)) for x in parent]
    pairs = [(x, r) for x, r in pairs if x != r]
    yield pa.RecordBatch.from_arrays(
        [pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every id that occurs in ``links`` (columns a, b of 64-bit ids).

    Returns (id, component), where component is the smallest id that links
    reach.  Links of an id to itself and repeated links change nothing; an id
    without any other link is not returned.  An empty table gives an empty one.

    Each partition first contracts its own links.  Then every id's larger and
    smaller neighbours are hung in turn on the smallest neighbour, until all
    links point from an id (a) to its component (b).
    """
    links = links.where("a <> b").select("a", "b")
    stars = stored(links.mapInArrow(_stars, "a long, b long"), "stars")
    while True:
        both = stars.union(stars.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.join(least, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        contracted = stored(small.select("a", F.col("m").alias("b"))
                            .union(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                            .distinct(), "stars")
        open_ends = contracted.select(F.col("b").alias("a")).join(contracted, "a", "left_semi").limit(1).count()
        repeated = contracted.groupBy("a").count().where("count > 1").limit(1).count()
        stars = contracted
        if not open_ends and not repeated:
            return stars.union(stars.select("b", "b").distinct()).toDF("id", "component")
