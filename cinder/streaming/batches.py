"""Idempotent micro-batch processing.

A micro-batch may be delivered twice (after a failure, before its commit was
recorded).  Output written per batch therefore goes to a ``batch_id``
partition that a replay overwrites, never appends to, and anything the batch
compares against is read from earlier batches only.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.session import path_exists


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the ``batch_id`` partition of ``path``, replacing that
    partition if the batch is replayed."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id``, or None before the first."""
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("batch_id") < batch_id)


def handoff(fn: Callable[[DataFrame, int], DataFrame], path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch handler that stores ``fn(batch, batch_id)`` under its
    batch id, idempotently."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(fn(batch, batch_id), path, batch_id)

    return handle


def total_batches(spark: SparkSession, path: str, keys: list[str], sums: list[str]) -> DataFrame:
    """Totals of what :func:`handoff` stored for all batches, one row per key."""
    return spark.read.parquet(path).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def archive_new_records(key: list[str], path: str,
                        ranges: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A foreachBatch handler that appends each record once.

    Copies inside the batch are dropped, and records already stored by an
    earlier batch are removed with an anti-join.  ``ranges`` are key columns
    used to prune the archive read: only stored rows whose group has the
    batch's key range are compared.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(key)
        stored = earlier_batches(spark, path, batch_id)
        if stored is not None:
            stored = stored.select(*key)
            if ranges:
                group_cols = [c for c in key if c not in ranges]
                bounds = fresh.groupBy(*group_cols).agg(
                    *[F.min(c).alias(f"__lo_{c}") for c in ranges],
                    *[F.max(c).alias(f"__hi_{c}") for c in ranges])
                cond = [stored[c] == bounds[c] for c in group_cols] + \
                       [stored[c].between(bounds[f"__lo_{c}"], bounds[f"__hi_{c}"]) for c in ranges]
                stored = stored.join(bounds, on=cond, how="left_semi")
            fresh = fresh.join(stored, on=key, how="left_anti")
        write_batch(fresh, path, batch_id)

    return handle
