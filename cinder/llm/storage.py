"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.session import run_path

#: A table of ids is sent to every executor only up to this many rows (16 MB of 64-bit pairs).
BROADCAST_ROWS = 1_000_000
#: A key is hot if it has more than one in so many rows; there can't be more hot keys than that.
HOT_SHARE = 1000


#: Bytes of a batch that Spark hands to Python; batches of long texts would else take much memory on both sides.
BATCH_BYTES = 4 << 20


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after bounding the bytes of Arrow batches for the session."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the written table, which
    later steps read instead of computing it again and which outlives executors."""
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(ids: DataFrame, rows: int) -> DataFrame:
    """``ids`` marked for broadcasting if ``rows``, its counted size, allows it."""
    return F.broadcast(ids) if rows <= BROADCAST_ROWS else ids


def with_counted(rows: DataFrame, table: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Inner join of ``rows``, ``total`` in number, with a table of distinct keys.

    The table's column n says how many rows have a key.  Hot keys are sent to
    the rows instead of gathering their rows in one task; the others are joined
    alike at every size."""
    hot = F.col("n") > max(1, total / HOT_SHARE)
    few = F.broadcast(table.where(hot))
    rest = rows.join(few.select(keys), keys, "left_anti").join(table.where(~hot).hint("merge"), keys)
    return rows.join(few, keys).unionByName(rest)
