from pyspark.sql import functions as F

from cinder.operators.prefix import dense_sequence
from cinder.operators.profile import correlation_pairs


def test_every_row_gets_one_number(spark):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("at"), F.repeat(F.lit("x"), 50).alias("payload"))
    seq = dense_sequence(rows, ["at"]).agg(F.count("*"), F.count_distinct("seq"), F.min("seq"), F.max("seq")).first()
    assert tuple(seq) == (300_000, 300_000, 1, 300_000)


def test_constant_column_has_no_correlation(spark):
    rows = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    found = {(r["a"], r["b"]): r["r"] for r in correlation_pairs(rows, ["a", "b"]).collect()}
    assert found == {("a", "a"): 1.0, ("a", "b"): None, ("b", "a"): None, ("b", "b"): None}
