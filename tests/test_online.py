from cinder.plans import online
from cinder.streaming.online import online_learning_handler


def test_online_learning_does_not_depend_on_batch_boundaries(spark, sf0001):
    whole = online.online_fraud_learning(spark, sf0001, chunk_rows=100000)
    small = online.online_fraud_learning(spark, sf0001, chunk_rows=7)
    a = sorted(whole.select("seq", "partition", "offset", "y", "prediction", "auc").collect())
    b = sorted(small.select("seq", "partition", "offset", "y", "prediction", "auc").collect())
    assert len(a) > 0
    assert [r.seq for r in a] == list(range(1, len(a) + 1))
    assert [(r.seq, r.prediction) for r in a] == [(r.seq, r.prediction) for r in b]
    for x, y in zip(a, b):
        assert (x.auc is None and y.auc is None) or abs(x.auc - y.auc) < 1e-12


def test_running_standardisation_starts_at_zero(spark, sf0001):
    out = online.online_standardize_features(spark, sf0001)
    first = out.where("seq = 1").collect()
    assert first and all(r.z == 0.0 for r in first)


def test_a_batch_reads_only_the_state_before_it(spark, tmp_path):
    results, states, lines = (str(tmp_path / name) for name in ("results", "states", "lines"))
    handle = online_learning_handler(["a"], results, states, lines)
    for batch in range(3):
        rows = [(2 * batch + i, 0, 2 * batch + i, {"a": float(i)}, i % 2) for i in (1, 2)]
        handle(spark.createDataFrame(rows, "seq long, partition int, offset long, x map<string,double>, y int"), batch)
        if batch == 1:  # an old version that can't be read, made up for the test
            (tmp_path / "states" / "batch_id=0" / "part-damaged.parquet").write_text("damaged")
    last = spark.read.schema("state string").parquet(states + "/batch_id=2").first()["state"]
    assert '"n": 6,' in last
