"""Column profiling: summaries, missing values, histograms, correlations,
quantiles and single-feature AUC.

Summaries are single aggregations over all chosen columns (one scan, partial
aggregation before the shuffle), reshaped to one row per column afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType
from pyspark.sql.window import Window

from cinder.operators.prefix import running_before
from cinder.session import cut_lineage


def _is_fractional(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def present(df: DataFrame, name: str) -> Column:
    """The value as double, NULL when missing (NULL or NaN)."""
    c = F.col(name).cast("double")
    if _is_fractional(df, name):
        return F.when(~F.isnan(F.col(name)), c)
    return c


def _long_form(wide: DataFrame, columns: list[str], fields: list[str]) -> DataFrame:
    """Reshape one wide row of ``<i>__<field>`` aggregates into one row per column."""
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), *[F.col(f"{i}__{f}").alias(f) for f in fields])
        for i, c in enumerate(columns)])
    return wide.select(F.inline(rows))


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the non-missing
    values of each column."""
    aggs = []
    for i, c in enumerate(columns):
        x = present(df, c)
        aggs += [F.count(x).alias(f"{i}__count"), F.avg(x).alias(f"{i}__mean"),
                 F.stddev_samp(x).alias(f"{i}__stddev"), F.min(x).alias(f"{i}__min"),
                 F.max(x).alias(f"{i}__max")]
    return _long_form(df.agg(*aggs), columns, ["count", "mean", "stddev", "min", "max"])


def missing_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL and NaN counts of every column, counted apart."""
    columns = columns or df.columns
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{i}__null_count"))
        nan = F.count_if(F.isnan(F.col(c))) if _is_fractional(df, c) else F.lit(0).cast("long")
        aggs.append(nan.alias(f"{i}__nan_count"))
    return _long_form(df.agg(*aggs), columns, ["null_count", "nan_count"])


def _ranged(counts: DataFrame) -> DataFrame:
    """Store a table with one row per (column, value), cut into ranges of values
    of similar size (``__bucket``), so that no column is scanned by a single task."""
    return cut_lineage(counts.repartitionByRange("column", "value").withColumn("__bucket", F.spark_partition_id()))


def _running_values(ranged: DataFrame, sums: dict[str, str]) -> DataFrame:
    """Add running sums over all smaller values of a column to a table from
    :func:`_ranged`."""
    return running_before(ranged, ["column"], "__bucket", "value", sums, "sum")


def _value_ranks(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Each column's distinct non-NULL values with their ``count``, the number
    of rows ``below`` them and the column's number of values ``n``."""
    rows = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), x.alias("value")) for c, x in values.items()])))
    counts = _ranged(rows.where(F.col("value").isNotNull())
                     .groupBy("column", "value").agg(F.count(F.lit(1)).alias("count")))
    totals = counts.groupBy("column").agg(F.sum("count").alias("n"))
    return _running_values(counts, {"count": "below"}).join(F.broadcast(totals), "column")


def medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact lower medians of the non-missing values: the smallest v with at
    least half of the values <= v.  Returns one number per column (the fitted
    state of an imputer), None for a column without values."""
    ranks = _value_ranks(df, {c: present(df, c) for c in columns})
    middle = ranks.where((2 * F.col("below") < F.col("n")) & (F.col("n") <= 2 * (F.col("below") + F.col("count"))))
    found = {r["column"]: r["value"] for r in middle.select("column", "value").collect()}
    return {c: found.get(c) for c in columns}


def impute(df: DataFrame, fills: dict[str, float | None], suffix: str = "_m") -> DataFrame:
    """Add ``<column><suffix>``: the value, or the fill when missing."""
    return df.select("*", *[
        F.coalesce(present(df, c), F.lit(v).cast("double")).alias(f"{c}{suffix}")
        for c, v in fills.items()])


def to_long(df: DataFrame, key: str, columns: list[str], names: list[str] | None = None) -> DataFrame:
    """One row per key and column: ``(key, column, value)``."""
    names = names or columns
    return df.select(key, F.inline(F.array(*[
        F.struct(F.lit(n).alias("column"), F.col(c).cast("double").alias("value"))
        for c, n in zip(columns, names)])))


def _edges(lo: Column, hi: Column, bins: int, b: Column) -> tuple[Column, Column]:
    width = (hi - lo) / F.lit(bins)
    lower = lo + (b - 1).cast("double") * width
    upper = F.when(b == bins, hi).otherwise(lo + b.cast("double") * width)
    return lower, upper


def _bin_of(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin 1..bins of x, closed on the left, the last bin closed
    on both sides; every value is in bin 1 when lo = hi.  The estimate from
    the division is corrected against the edges themselves, so a value on an
    edge always goes to the bin that edge opens."""
    width = (hi - lo) / F.lit(bins)
    guess = F.least(F.greatest(F.floor((x - lo) / width).cast("int") + 1, F.lit(1)), F.lit(bins))
    lower_g, _ = _edges(lo, hi, bins, guess)
    lower_n, _ = _edges(lo, hi, bins, guess + 1)
    fixed = (F.when((x < lower_g) & (guess > 1), guess - 1)
             .when((guess < bins) & (x >= lower_n), guess + 1).otherwise(guess))
    return F.when(hi == lo, F.lit(1)).otherwise(fixed)


def histogram(df: DataFrame, column: str, bins: int, by: str | None = None) -> DataFrame:
    """Equal-width bin counts of the non-missing values of ``column`` on
    edges from the overall min and max, per value of ``by`` if given; empty
    bins are included."""
    x = present(df, column)
    values = df.select(*([F.col(by)] if by else []), x.alias("x")).where(F.col("x").isNotNull())
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).collect()[0]
    lo, hi = F.lit(bounds["lo"]).cast("double"), F.lit(bounds["hi"]).cast("double")
    keys = [by] if by else []
    counts = (values.withColumn("bin", _bin_of(F.col("x"), lo, hi, bins))
              .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count")))
    if by:
        groups = values.groupBy(by).agg(F.count(F.lit(1)).alias("total"))
    else:
        groups = values.agg(F.count(F.lit(1)).alias("total")).where(F.col("total") > 0)
    grid = groups.select(*keys, "total", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    counts = counts.select(*[F.col(k).alias(f"__k_{k}") for k in keys],
                           F.col("bin").alias("__bin"), F.col("count").alias("__count"))
    join_on = [grid[k].eqNullSafe(counts[f"__k_{k}"]) for k in keys] + [grid["bin"] == counts["__bin"]]
    out = grid.join(counts, on=join_on, how="left")
    lower, upper = _edges(lo, hi, bins, F.col("bin"))
    return out.select(*keys, F.col("bin").cast("int").alias("bin"),
                      lower.alias("lower"), upper.alias("upper"),
                      F.coalesce(F.col("__count"), F.lit(0)).alias("count"), "total")


def density(hist: DataFrame) -> DataFrame:
    """Normalised density per bin: count / (class total x bin width)."""
    width = F.col("upper") - F.col("lower")
    return hist.withColumn("density", F.when(width > 0, F.col("count") / (F.col("total") * width)))


def quantiles_approx(df: DataFrame, columns: list[str], fractions: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of every column in one pass (rank error about
    1/accuracy of the count)."""
    aggs = []
    for i, c in enumerate(columns):
        x = present(df, c)
        aggs += [F.count(x).alias(f"{i}__n"),
                 F.percentile_approx(x, fractions, accuracy).alias(f"{i}__q")]
    return _long_form(df.agg(*aggs), columns, ["n", "q"])


def describe_quartiles(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min, exact quartiles (linear
    interpolation between order statistics) and max of each column's non-NULL
    values."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{i}__count"), F.avg(x).alias(f"{i}__mean"),
                 F.stddev_samp(x).alias(f"{i}__std"), F.min(x).alias(f"{i}__min"),
                 F.max(x).alias(f"{i}__max")]
    summary = _long_form(df.agg(*aggs), columns, ["count", "mean", "std", "min", "max"])

    def value_at(rank: Column) -> Column:
        held = (F.col("below") <= rank) & (rank < F.col("below") + F.col("count"))
        return F.max(F.when(held, F.col("value")))

    quartiles = []
    for percent in (25, 50, 75):
        place = (F.col("n") - 1) * (percent / 100)
        low, high = value_at(F.floor(place)), value_at(F.ceil(place))
        part = F.max(place - F.floor(place))
        quartiles.append(F.when(low == high, low).otherwise((1 - part) * low + part * high).alias(f"p{percent}"))
    ranks = _value_ranks(df, {c: F.col(c).cast("double") for c in columns})
    return (summary.join(ranks.groupBy("column").agg(*quartiles), "column", "left")
            .select("column", "count", "mean", "std", "min", "p25", "p50", "p75", "max"))


def feature_auc(df: DataFrame, label: str, columns: list[str]) -> DataFrame:
    """ROC AUC of each column used alone as a score for a 0/1 label, ties
    counting one half; rows where the column is missing are left out.  A column
    without any value gets zero counts and a NULL area.

    The rows are reduced to (column, value) with positive and negative
    counts; the negatives below each value come from a running sum over the
    values in order.
    """
    rows = df.where(F.col(label).isin(0, 1)).select(
        F.col(label).cast("int").alias("__y"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), present(df, c).alias("value"))
                           for c in columns])))
    counts = _ranged(rows.where(F.col("value").isNotNull())
                     .groupBy("column", "value")
                     .agg(F.count_if(F.col("__y") == 1).alias("pos"),
                          F.count_if(F.col("__y") == 0).alias("neg")))
    found = _running_values(counts, {"neg": "neg_below"}).groupBy("column").agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        (F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg")))).alias("__wins"))
    every = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return every.join(found, "column", "left").fillna(0, ["positives", "negatives"]).select(
        "column", "positives", "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("__wins") / (F.col("positives") * F.col("negatives"))).alias("auc"))


def distribution_distance(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """How far apart two tables' distributions of each column are.

    ``distance`` is the greatest difference, over all numbers x, between the
    shares of values <= x on the two sides (the two-sample Kolmogorov-Smirnov
    statistic), exactly.  NULL and NaN are missing and only counted.  Without
    values on either side it is NULL.
    """
    def long(df: DataFrame, side: str) -> DataFrame:
        other = "right" if side == "left" else "left"
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias("value")) for c in columns]))
        ).select("column", "value", F.lit(1).alias(side), F.lit(0).alias(other))

    rows = long(left, "left").unionByName(long(right, "right"))
    counts = _ranged(rows.groupBy("column", "value").agg(F.sum("left").alias("left"), F.sum("right").alias("right")))
    present_value = F.col("value").isNotNull()
    summary = counts.groupBy("column").agg(*[
        x for side in ("left", "right") for x in (
            F.coalesce(F.sum(F.when(present_value, F.col(side))), F.lit(0)).alias(f"{side}_count"),
            F.coalesce(F.sum(F.when(~present_value, F.col(side))), F.lit(0)).alias(f"{side}_missing"),
            F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(F.when(present_value, F.col(side)))).alias(f"{side}_mean"))])
    summary = cut_lineage(summary)
    below = _running_values(counts.where(present_value), {"left": "left_below", "right": "right_below"})
    shares = [F.try_divide(F.col(f"{s}_below") + F.col(s), F.col(f"{s}_count")) for s in ("left", "right")]
    apart = (below.join(F.broadcast(summary.select("column", "left_count", "right_count")), "column")
             .groupBy("column").agg(F.max(F.abs(shares[0] - shares[1])).alias("distance")))
    every = left.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    found = every.join(summary, "column", "left").join(apart, "column", "left")
    return found.fillna(0, [f"{s}_{c}" for s in ("left", "right") for c in ("count", "missing")])


def class_counts(df: DataFrame, column: str, names: dict) -> DataFrame:
    """Rows per class with the class's display name (NULL when unnamed)."""
    name_map = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    return (df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
            .select(column, F.try_element_at(name_map, F.col(column)).alias("name"), "count"))


def correlation_pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns (NULL when either
    is constant), from one pass that accumulates the co-moment matrix."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    vec = VectorAssembler(inputCols=columns, outputCol="__v", handleInvalid="keep").transform(
        df.select(*[F.col(c).cast("double").alias(c) for c in columns])).select("__v")
    matrix = Correlation.corr(vec, "__v", "pearson").collect()[0][0].toArray()
    spark = df.sparkSession
    spread = df.agg(*[F.min(F.col(c).cast("double")) < F.max(F.col(c).cast("double")) for c in columns]).first()
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            r = float(matrix[i][j])
            r = None if r != r or not (spread[i] and spread[j]) else (1.0 if i == j else max(-1.0, min(1.0, r)))
            rows.append((a, b, r))
    return spark.createDataFrame(rows, "a string, b string, r double")
