"""Running aggregates over long ordered groups without one task per group.

A window ordered inside a group sends the whole group to one task; a Kafka
partition or a feature column can hold a third of all rows.  Here each group
is cut into ranges of its order key.  Each range is scanned by its own window,
and what all earlier ranges contribute comes from a small table of per-range
totals.  Only that table (groups x ranges rows) is combined across ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinder.session import cut_lineage


def range_bucket(order: Column, width: int) -> Column:
    """Range of a non-negative integer order key (e.g. an offset)."""
    return F.floor(order / F.lit(width)).cast("long")


def running_before(df: DataFrame, groups: list[str], bucket: str, order: str,
                   values: dict[str, str], how: str) -> DataFrame:
    """For every row add ``<value>_before``: the ``how`` ("sum" or "max") of
    ``value`` over all rows of the same group with a smaller (``bucket``,
    ``order``).  ``order`` must be unique within a group.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    part = Window.partitionBy(*groups, bucket).orderBy(order)
    earlier_in_bucket = part.rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*groups, bucket).agg(*[agg(c).alias(f"__t_{c}") for c in values])
    over_buckets = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1)
    prior = totals.select(*groups, bucket,
                          *[agg(f"__t_{c}").over(over_buckets).alias(f"__p_{c}") for c in values])
    inside = df.select("*", *[agg(c).over(earlier_in_bucket).alias(f"__i_{c}") for c in values])
    joined = inside.join(prior, on=[*groups, bucket], how="left")
    out = []
    for c, name in values.items():
        p, i = F.col(f"__p_{c}"), F.col(f"__i_{c}")
        if how == "sum":
            combined = F.coalesce(p, F.lit(0)) + F.coalesce(i, F.lit(0))
        else:
            combined = F.greatest(p, i)
        out.append(combined.alias(name))
    return joined.select(*df.columns, *out)


def dense_sequence(df: DataFrame, order: list[str], name: str = "seq",
                   partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order`` (which must be unique) without sending
    all rows to one task.

    Rows are range-partitioned and sorted on ``order``; each range numbers its
    rows locally, and its starting number is the count of all rows in earlier
    ranges, taken from a table with one row per range.
    """
    n_parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    # Ranges are cut from a sample, so rows and range sizes must come from one stored cut.
    ranged = cut_lineage(df.repartitionByRange(n_parts, *order)
                         .withColumn("__range", F.spark_partition_id()))
    local = ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__range").orderBy(*order)))
    sizes = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__size"))
    starts = sizes.select("__range", F.coalesce(
        F.sum("__size").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("__start"))
    return (local.join(F.broadcast(starts), "__range")
            .withColumn(name, (F.col("__start") + F.col("__local")).cast("long"))
            .drop("__range", "__local", "__start"))
