"""Replaying a table as a bounded, ordered stream.

The rows are numbered in the requested order and written as a sequence of
files, one after another, so that a file stream reading one file per trigger
delivers them in order.  Consumers still receive ``seq`` and sort by it inside
a micro-batch.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.operators.prefix import dense_sequence
from cinder.streaming.batches import write_batch

# Rows per replayed file (one micro-batch each).
REPLAY_CHUNK_ROWS = 500


def replay_in_order(df: DataFrame, order: list[str], folder: str,
                    chunk_rows: int = REPLAY_CHUNK_ROWS) -> DataFrame:
    """Number ``df`` by ``order`` into ``seq`` (1..n), write it in chunks of
    ``chunk_rows`` and return a stream that reads one chunk per trigger."""
    spark = df.sparkSession
    numbered = dense_sequence(df, order).withColumn(
        "__chunk", F.floor((F.col("seq") - 1) / chunk_rows).cast("long"))
    numbered = numbered.persist()
    try:
        total = numbered.count()
        schema = numbered.drop("__chunk").schema
        chunks = (total + chunk_rows - 1) // chunk_rows
        for chunk in range(chunks):
            # written one after another so that file times follow the order
            (numbered.where(F.col("__chunk") == chunk).drop("__chunk").coalesce(1)
             .sortWithinPartitions("seq")
             .write.mode("append").parquet(folder))
        if chunks == 0:
            spark.createDataFrame([], schema).write.mode("append").parquet(folder)
    finally:
        numbered.unpersist()
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder)


def text_lines_handler(lines: str, table: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler writing one JSON text line per record, plus the
    records as a table, both keyed by batch id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        ordered = batch.orderBy("seq")
        (ordered.select(F.to_json(F.struct(*batch.columns), {"ignoreNullFields": "false"})
                        .alias("value"))
         .coalesce(1).write.mode("overwrite").text(f"{lines}/batch_id={batch_id}"))
        write_batch(batch, table, batch_id)

    return handle
