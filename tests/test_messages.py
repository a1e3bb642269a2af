from pyspark.sql import functions as F

from cinder.functions.avro import decode_framed_string, encode_framed_string
from cinder.operators.messages import decode_counters, pack_transactions, payload_status, unpack_transactions
from cinder.plans import messages


def _values(spark, values):
    rows = [(0, i, None if v is None else bytearray(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


def test_framed_avro_round_trip(spark):
    texts = ["", "a", "héllo ✓", "x" * 200, "y" * 20000, None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select("t", decode_framed_string(encode_framed_string(F.col("t"), 102), 102).alias("d"),
                    decode_framed_string(encode_framed_string(F.col("t"), 102), 101).alias("other"))
    for r in out.collect():
        assert r.d == r.t
        assert r.other is None


def test_framed_avro_rejects_damaged_payloads(spark):
    good = bytes([0, 0, 0, 0, 102, 4]) + b"ab"
    cases = [good, good[:-1], good + b"z", bytes([1]) + good[1:], bytes([0, 0, 0, 0, 117, 4]) + b"ab",
             bytes([0, 0, 0, 0, 102, 4]) + b"\xff\xfe"]
    df = spark.createDataFrame([(bytearray(c),) for c in cases], "b binary")
    got = [r.d for r in df.select(decode_framed_string(F.col("b"), 102).alias("d")).collect()]
    assert got == ["ab", None, None, None, None, None]


def test_counter_decoding_types(spark):
    values = [b'{"message_type": "a", "count": 3}', b'{"message_type": "a", "count": "3"}',
              b'{"message_type": "a", "count": 3000000000}', b'{"message_type": null, "count": 1}',
              b'{"count": 2', None, b"\xff\xfe"]
    got = [(r.message_type, r["count"]) for r in decode_counters(_values(spark, values)).orderBy("offset").collect()]
    assert got == [("a", 3), ("a", None), ("a", None), (None, 1), (None, None), (None, None), (None, None)]


def test_payload_status(spark):
    good = [b' {"a": 1} ', b"{}", b'{"a": [{"b": "}]"}], "c": null}\n']
    # Payloads made up for this test, each damaged in its own way.
    bad = [b'{"a": 1', b"[1, 2]", b"\xff{}", b'"text"', b"", b'{"a":1} {"b":2}', b'{"a":1}}', b"{'a':1}",
           b'{"a":NaN}', b'{"a":1},{"b":2}', b'{"a":1}] {}', b'{"a":1},{}] {}']
    got = [r.status for r in payload_status(_values(spark, [None, *good, *bad])).orderBy("offset").collect()]
    assert got == ["tombstone"] + ["ok"] * len(good) + ["bad"] * len(bad)


def test_unpacking_needs_column_names(spark):
    values = [b'{"data": [[1.5]]}', b'{"columns": ["V2"], "data": [[1.5], [2.5]]}', b'{"columns": ["V2"], "data": []}']
    got = unpack_transactions(_values(spark, values), ["V1", "V2"]).collect()
    assert sorted((r.offset, r.row_index, r.V1, r.V2) for r in got) == [(1, 0, None, 1.5), (1, 1, None, 2.5)]


def test_streams_read_a_log_of_one_file_or_many(spark, sf0001):
    folder = spark.conf.get("spark.checkpoint.dir") + "/log-in-parts"
    log = spark.read.parquet(sf0001 + "/messages.parquet")
    log.repartition(3).write.mode("overwrite").parquet(folder + "/messages.parquet")
    for job in (messages.counter_stream_decode, messages.avro_sentence_decode):
        one, many = (sorted(map(str, job(spark, f).collect())) for f in (sf0001, folder))
        assert one == many and one


def test_bad_records_are_quarantined_once(spark, sf0001):
    bad = messages.message_quarantine(spark, sf0001).where("status = 'bad'").count()
    messages.message_quarantine(spark, sf0001)
    kept = spark.read.parquet(spark.conf.get("spark.checkpoint.dir") + "/tables/message_quarantine")
    assert kept.count() == bad > 0


def test_pack_then_unpack_returns_the_values(spark):
    names = [f"V{i}" for i in range(1, 29)] + ["Amount"]
    row = tuple(float(i) / 3 for i in range(29))
    df = spark.createDataFrame([row, tuple([None] + list(row[1:]))], ", ".join(f"{n} double" for n in names))
    packed = pack_transactions(df).withColumn("value", F.encode("value", "UTF-8"))
    packed = packed.withColumn("partition", F.lit(0)).withColumn("offset", F.monotonically_increasing_id())
    back = unpack_transactions(packed).orderBy("offset").collect()
    assert [tuple(r[n] for n in names) for r in back] == [row, tuple([None] + list(row[1:]))]


def test_archive_holds_each_record_once_after_restart(spark, sf0001):
    archive = spark.conf.get("spark.checkpoint.dir") + "/test-archive"
    first = messages.message_archive_incremental(spark, sf0001, archive=archive).count()
    again = messages.message_archive_incremental(spark, sf0001, archive=archive).count()
    log = spark.read.parquet(sf0001 + "/messages.parquet")
    distinct = log.select("topic", "partition", "offset").distinct().count()
    assert first == again == distinct
