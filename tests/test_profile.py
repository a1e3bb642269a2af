from cinder.operators.profile import correlation_pairs, describe_quartiles, feature_auc, medians


def test_every_feature_gets_an_area(spark):
    rows = [(1, 3.0, None), (0, 1.0, None), (0, 3.0, None), (None, 9.0, 1.0)]
    df = spark.createDataFrame(rows, "y int, a double, b double")
    got = {r["column"]: (r.positives, r.negatives, r.auc) for r in feature_auc(df, "y", ["a", "b"]).collect()}
    assert got == {"a": (1, 2, 0.75), "b": (0, 0, None)}


def test_constant_columns_have_no_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.0, 5.0)], "a double, b double, c double")
    got = {(r.a, r.b): r.r for r in correlation_pairs(df, ["a", "b", "c"]).collect()}
    assert abs(got["a", "b"] - 1) < 1e-12 and got["a", "a"] == 1
    assert all(r is None for pair, r in got.items() if "c" in pair)


def test_medians_and_quartiles_are_exact(spark):
    rows = [(4.0, 5.0, None), (1.0, 9.0, None), (None, 5.0, None), (3.0, 5.0, None), (2.0, 7.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    assert medians(df, ["a", "b", "c"]) == {"a": 2.0, "b": 5.0, "c": None}
    got = {r["column"]: (r["count"], r.p25, r.p50, r.p75) for r in describe_quartiles(df, ["a", "b", "c"]).collect()}
    assert got == {"a": (4, 1.75, 2.5, 3.25), "b": (5, 5.0, 5.0, 7.0), "c": (0, None, None, None)}
    assert medians(df.limit(0), ["a"]) == {"a": None}


def test_quartiles_agree_with_the_exact_percentile(spark):
    df = spark.range(5003).selectExpr("pmod(xxhash64(id), 100003) / 7D AS x")
    want = df.selectExpr("percentile(x, array(0.25, 0.5, 0.75)) AS q", "percentile_disc(0.5) WITHIN GROUP (ORDER BY x) AS m").first()
    got = describe_quartiles(df, ["x"]).first()
    assert all(abs(a - b) < 1e-9 for a, b in zip((got.p25, got.p50, got.p75), want.q))
    assert medians(df, ["x"]) == {"x": want.m}
