"""Embedding columns as fixed-length binary vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.llm.storage import stored


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch["vector"]
        values = np.asarray(column.flatten(), np.float64) + 0.0  # one form of zero
        ends = np.cumsum(np.diff(np.asarray(column.offsets)))
        vectors = [values[a:b].tobytes() for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(vectors, pa.binary())], names=["vec_id", "vector"])


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Written table (vec_id, vector, digest) of the rows whose embedding can be compared.

    Vectors are little-endian doubles.  Left out are null ids, embeddings that
    are null, zero or hold null or non-finite values, and those of another
    length than most."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("vector"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists(values, lambda x: x != 0)))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("vector") == (lengths["length"] if lengths else 0))
    packed = rows.mapInArrow(_packed, "vec_id long, vector binary")
    return stored(packed.withColumn("digest", F.md5("vector")), "vectors")


def matrix(vectors: list[bytes]) -> np.ndarray:
    """Rows of doubles from binary vectors."""
    return np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
