"""Jobs on the insurance driver table and the card transaction table:
profiling, imputation, histograms, correlations, splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.operators import profile as P
from cinder.operators.tables import holdout_split, stratified_folds
from cinder.session import read_table

CARD_COLUMNS = ["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount", "Class"]
CLASS_NAMES = {0: "Not Fraud", 1: "Fraud"}


def driver_features(df: DataFrame) -> list[str]:
    """The 54 driver features in source order (everything but id and target)."""
    return [c for c in df.columns if c not in ("id", "target")]


def _drivers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "drivers")


def driver_column_summary(spark: SparkSession, folder: str,
                          columns: tuple[str, ...] = ("target", "ps_ind_01", "ps_calc_11")) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of chosen columns."""
    return P.describe_columns(_drivers(spark, folder), list(columns))


def driver_missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and NaN counts of all 56 driver columns."""
    return P.missing_counts(_drivers(spark, folder))


def imputed_drivers(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """Drivers with ``<feature>_m`` copies where missing values are replaced
    by the column's exact lower median."""
    drivers = _drivers(spark, folder)
    features = driver_features(drivers)
    fills = P.medians(drivers, features)
    return P.impute(drivers, fills), [f"{c}_m" for c in features]


def driver_median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """One row per driver and feature with the value, or the median when missing."""
    wide, imputed = imputed_drivers(spark, folder)
    return P.to_long(wide, "id", imputed, [c[:-2] for c in imputed])


def driver_value_histogram(spark: SparkSession, folder: str, column: str = "target",
                           bins: int = 2) -> DataFrame:
    """Equal-width bin counts of one driver column."""
    return P.histogram(_drivers(spark, folder), column, bins).drop("total")


def driver_histogram_by_target(spark: SparkSession, folder: str, column: str = "ps_car_05_cat",
                               bins: int = 20) -> DataFrame:
    """Bin counts of one driver column per target class, on shared edges."""
    hist = P.histogram(_drivers(spark, folder), column, bins, by="target")
    return hist.select(F.col("target").cast("double").alias("target"), "bin", "lower", "upper", "count")


def driver_density_by_target(spark: SparkSession, folder: str, column: str = "ps_ind_01",
                             bins: int = 20) -> DataFrame:
    """Normalised density of one driver column per target class."""
    hist = P.density(P.histogram(_drivers(spark, folder), column, bins, by="target"))
    return hist.select(F.col("target").cast("double").alias("target"), "bin", "lower", "upper",
                       "count", "density")


def driver_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair among the target and the imputed features."""
    wide, imputed = imputed_drivers(spark, folder)
    return P.correlation_pairs(wide, ["target"] + imputed)


def driver_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of every driver feature in one pass."""
    drivers = _drivers(spark, folder)
    q = P.quantiles_approx(drivers, driver_features(drivers), [0.25, 0.5, 0.75])
    return q.select("column", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"),
                    F.col("q")[2].alias("q3"))


def driver_stratified_folds(spark: SparkSession, folder: str, k: int = 5, seed: int = 7) -> DataFrame:
    """A cross-validation fold per driver, keeping class proportions."""
    drivers = _drivers(spark, folder).select("id", F.col("target").cast("double").alias("target"))
    return stratified_folds(drivers, "id", "target", k=k, seed=seed)


def driver_holdout_split(spark: SparkSession, folder: str, weights: tuple[float, ...] = (0.9, 0.1),
                         seed: int = 12345) -> DataFrame:
    """Reproducible train/test split of the drivers by a seeded draw on id."""
    return holdout_split(_drivers(spark, folder).select("id"), "id", list(weights), seed)


def driver_feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC of every driver feature used alone as a score for the target."""
    drivers = _drivers(spark, folder)
    return P.feature_auc(drivers, "target", driver_features(drivers))


def card_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Card transactions per class with the class's display name."""
    return P.class_counts(read_table(spark, folder, "card_transactions"), "Class", CLASS_NAMES)


def card_describe_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, standard deviation, min, quartiles and max of every card column."""
    return P.describe_quartiles(read_table(spark, folder, "card_transactions"), CARD_COLUMNS)


# Summary of the chosen driver columns over non-missing values.
DRIVER_COLUMN_SUMMARY_SQL = """
SELECT * FROM (
  SELECT 'target' AS "column", count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev,
         min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(target) THEN NULL ELSE target::DOUBLE END AS x FROM drivers)
  UNION ALL
  SELECT 'ps_ind_01', count(x), avg(x), stddev_samp(x), min(x), max(x)
  FROM (SELECT CASE WHEN isnan(ps_ind_01) THEN NULL ELSE ps_ind_01::DOUBLE END AS x FROM drivers)
  UNION ALL
  SELECT 'ps_calc_11', count(x), avg(x), stddev_samp(x), min(x), max(x)
  FROM (SELECT CASE WHEN isnan(ps_calc_11) THEN NULL ELSE ps_calc_11::DOUBLE END AS x FROM drivers)
)
"""

# Rows per card class with display names.
CARD_CLASS_COUNTS_SQL = """
SELECT "Class", CASE "Class" WHEN 0 THEN 'Not Fraud' WHEN 1 THEN 'Fraud' END AS name,
       count(*) AS count
FROM card_transactions GROUP BY "Class"
"""

# Bin counts of the target in two bins.
DRIVER_VALUE_HISTOGRAM_SQL = """
WITH v AS (SELECT target::DOUBLE AS x FROM drivers WHERE target IS NOT NULL AND NOT isnan(target)),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
bins AS (SELECT range::INT AS bin FROM range(1, 3)),
c AS (
  SELECT CASE WHEN b.hi = b.lo THEN 1
              ELSE least(greatest(floor((x - b.lo) / ((b.hi - b.lo) / 2))::INT + 1, 1), 2) END AS bin,
         count(*) AS n
  FROM v, b GROUP BY 1
)
SELECT bins.bin, b.lo + (bins.bin - 1) * (b.hi - b.lo) / 2 AS lower,
       CASE WHEN bins.bin = 2 THEN b.hi ELSE b.lo + bins.bin * (b.hi - b.lo) / 2 END AS upper,
       coalesce(c.n, 0) AS count
FROM bins CROSS JOIN b LEFT JOIN c ON c.bin = bins.bin
"""
