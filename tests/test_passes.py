"""Work that must not be repeated: parsing a text, starting a task."""

from pyspark.sql import functions as F

from cinder.operators.messages import unpack_transactions
from cinder.streaming.online import labelled_parsed, standardize_running


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_arriving_transactions_are_parsed_once(spark):
    # messages made up for this test
    texts = ['{"columns": ["a", "b"], "data": [[1.0, 2.0], [3.0, 4.0]]}', '{"data": [[1.0]]}', '{"columns": ["b"]}', "{", None]
    df = spark.createDataFrame([(0, i, None if t is None else t.encode()) for i, t in enumerate(texts)],
                               "partition int, offset long, value binary")
    found = unpack_transactions(df, ["b", "a"])
    assert sorted(map(tuple, found.collect())) == [(0, 0, 0, 2.0, 1.0), (0, 0, 1, 4.0, 3.0)]
    assert _plan(found.where(F.col("a") > 0)).count("from_json") == 4  # three of them tell whether it is one object


def test_labelled_records_are_parsed_once(spark):
    # records made up for this test
    texts = ['{"x": "{\\"a\\": 1.5}", "y": "1"}', '{"x": "{\\"a\\": 2}", "y": "2"}', '{"x": "no", "y": "0"}', '{"y": "0"}', None]
    df = spark.createDataFrame([(i, 0, i, None if t is None else t.encode()) for i, t in enumerate(texts)],
                               "timestamp long, partition int, offset long, value binary")
    found = labelled_parsed(df)
    assert [(r["offset"], r["x"], r["y"]) for r in found.collect()] == [(0, {"a": 1.5}, 1)]
    assert _plan(found.where(F.col("y") == 1)).count("from_json") == 7  # three each tell whether a text is one object


def test_records_are_put_in_order_once_for_all_features(spark):
    rows = [(i + 1, {"a": float(i), "b": 5.0}) for i in range(4)]
    found = standardize_running(spark.createDataFrame(rows, "seq long, x map<string,double>"), ["a", "b"])
    got = {(r["seq"], r["feature"]): r["z"] for r in found.collect()}
    assert got[3, "a"] == 3.0 and all(got[i, "b"] == 0 for i in range(1, 5)) and len(got) == 8
    plan = _plan(found)
    assert plan.index("Generate inline") < plan.index("Window")  # features become rows after the sort
