"""Jobs on the message log: decoding topics, quarantining bad payloads,
profiling, counters, replays, archives and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.operators import messages as M
from cinder.session import path_exists, read_table, run_path, stable_path
from cinder.sources.messages import (RECORD_ID, distinct_records, publish_messages,
                                     read_message_log, stream_message_log)
from cinder.streaming.batches import archive_new_records, handoff
from cinder.streaming.runs import read_output, run_available, run_batches, run_to_memory

JSON_TOPICS = ["sentences", "counters", "transactions", "labelled", "requests"]


def _log_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/messages.parquet"


def _stream_log(spark: SparkSession, folder: str, topics: list[str] | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_message_log(spark, _log_path(folder), topics, max_files_per_trigger)


def topic_records(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Distinct records of one topic of the exported log."""
    log = read_message_log(spark, _log_path(folder), [topic])
    return distinct_records(log)


def sentence_message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Key text and the typed ``data`` field of every sentence record."""
    return M.decode_sentences(topic_records(spark, folder, "sentences"))


def message_quarantine(spark: SparkSession, folder: str, on_bad: str = "quarantine") -> DataFrame:
    """Give every record of the JSON topics a status; 'bad' records go with
    their raw bytes to a quarantine table (or fail the job with
    ``on_bad='fail'``).  Records already in that table are not added again."""
    log = distinct_records(read_message_log(spark, _log_path(folder), JSON_TOPICS))
    status = M.payload_status(log)
    if on_bad == "fail":
        bad = status.where(F.col("status") == "bad").limit(1).collect()
        if bad:
            r = bad[0]
            raise ValueError(f"undecodable record {r['topic']}/{r['partition']}/{r['offset']}")
    else:
        quarantine = stable_path(spark, "tables", "message_quarantine")
        bad = status.where(F.col("status") == "bad").drop("status")
        if path_exists(spark, quarantine):
            bad = bad.join(spark.read.schema(bad.schema).parquet(quarantine), RECORD_ID, "left_anti")
        (bad.write.mode("append").partitionBy("topic").parquet(quarantine))
    return status.select("topic", "partition", "offset", "status")


def message_topic_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Records, copies, tombstones, missing keys, late records, partitions and
    time range of every topic."""
    return M.topic_profile(read_message_log(spark, _log_path(folder)))


def _decoded_counter_stream(spark: SparkSession, folder: str) -> DataFrame:
    stream = _stream_log(spark, folder, ["counters"])
    return M.decode_counters(stream.dropDuplicates(["partition", "offset"]))


def counter_stream_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the counter stream as it arrives, from the oldest record, in
    append mode; returns the decoded rows written."""
    out = run_path(spark, "counter_decode")
    run_available(_decoded_counter_stream(spark, folder), out + "/data", out + "/checkpoint")
    return read_output(spark, out + "/data")


def counter_latest_by_type(spark: SparkSession, folder: str,
                           table: str = "counter_latest") -> DataFrame:
    """Keep, per message type, the latest counter value in a named in-memory
    table that is updated on every micro-batch."""
    decoded = _decoded_counter_stream(spark, folder).where(F.col("message_type").isNotNull())
    latest = decoded.groupBy("message_type").agg(
        F.max_by(F.struct("count", "offset"), "offset").alias("latest"),
        F.count(F.lit(1)).alias("updates"))
    run_to_memory(latest, table, run_path(spark, table, "checkpoint"), "complete")
    return spark.table(table).select("message_type", "latest.count", "latest.offset", "updates")


def counter_stream_take(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n counter records with the lowest offsets, decoded."""
    records = topic_records(spark, folder, "counters")
    return M.decode_counters(records.orderBy("offset").limit(n))


def counter_totals_by_type(spark: SparkSession, folder: str,
                           table: str = "counter_totals") -> DataFrame:
    """Messages, total count and missing counts per message type over the
    whole counter stream, kept incrementally."""
    decoded = _decoded_counter_stream(spark, folder).where(F.col("message_type").isNotNull())
    totals = decoded.groupBy("message_type").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total"),
        F.count_if(F.col("count").isNull()).alias("missing"))
    run_to_memory(totals, table, run_path(spark, table, "checkpoint"), "complete")
    return spark.table(table)


def labelled_record_replay(spark: SparkSession, folder: str, n: int = 2000) -> DataFrame:
    """Replay the first n labelled records, in (timestamp, partition, offset)
    order, as a bounded stream that writes one JSON text line per record."""
    records = topic_records(spark, folder, "labelled")
    first = (records.orderBy("timestamp", "partition", "offset").limit(n)
             .select("timestamp", "partition", "offset", "value"))
    from cinder.streaming.replay import replay_in_order, text_lines_handler
    base = run_path(spark, "labelled_replay")
    stream = replay_in_order(first, ["timestamp", "partition", "offset"], base + "/source")
    lines = stream.select(F.col("seq").cast("int").alias("seq"), "partition", "offset",
                          F.col("value").cast("string").alias("line"))
    run_batches(lines, text_lines_handler(base + "/lines", base + "/table"), base + "/checkpoint")
    return spark.read.parquet(base + "/table").drop("batch_id")


def message_archive_incremental(spark: SparkSession, folder: str,
                                archive: str | None = None) -> DataFrame:
    """Copy the message log, read as a stream, into an archive holding each
    record once; stopping and restarting from the checkpoint, or replaying a
    micro-batch, adds no repeats."""
    base = archive or run_path(spark, "message_archive")
    stream = _stream_log(spark, folder).drop("timestampType")
    run_batches(stream, archive_new_records(RECORD_ID, base + "/table", ranges=["offset"]),
                base + "/checkpoint")
    return spark.read.parquet(base + "/table").drop("batch_id")


def avro_sentence_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the Avro sentence topic as a stream, routing by schema id; records
    that do not decode go with their raw bytes to a quarantine table and the
    stream keeps running."""
    base = run_path(spark, "avro_decode")
    stream = _stream_log(spark, folder, ["sentences-avro"]).dropDuplicates(
        ["partition", "offset"])

    def route(batch: DataFrame, batch_id: int) -> DataFrame:
        decoded = M.decode_framed(batch.select("partition", "offset", "key", "value"))
        bad = (batch.join(decoded.where(~F.col("ok")).select("partition", "offset"),
                          ["partition", "offset"], "left_semi"))
        bad.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id") \
            .parquet(base + "/quarantine")
        return decoded

    run_batches(stream, handoff(route, base + "/decoded"), base + "/checkpoint")
    return spark.read.parquet(base + "/decoded").drop("batch_id")


def avro_sentence_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish notes as registry-framed Avro messages keyed by note id, to a
    message folder when no broker is configured."""
    notes = read_table(spark, folder, "notes").where(F.col("text").isNotNull())
    framed = M.encode_framed(notes, "note_id", "text")
    publish_messages(framed, "notes-avro", folder=run_path(spark, "published"))
    return framed


def json_message_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish passenger rows as JSON messages under fresh random UUID keys."""
    passengers = read_table(spark, folder, "passengers")
    out = run_path(spark, "published")
    messages = M.encode_json_messages(passengers)
    publish_messages(messages, "passengers", folder=out)
    return spark.read.parquet(out).where(F.col("topic") == "passengers").select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def transaction_message_unpack(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per transaction in the packed transaction messages."""
    return M.unpack_transactions(topic_records(spark, folder, "transactions"))


def transaction_message_pack(spark: SparkSession, folder: str) -> DataFrame:
    """One scoring message per card transaction."""
    return M.pack_transactions(read_table(spark, folder, "card_transactions"))


def micro_batch_handoff(spark: SparkSession, folder: str) -> DataFrame:
    """Hand every micro-batch of the message stream to a table function (a
    per-topic record and byte count) and store its output keyed by batch id;
    a replayed batch overwrites its own output."""
    base = run_path(spark, "handoff")
    stream = _stream_log(spark, folder, max_files_per_trigger=1)

    def per_topic(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.groupBy("topic").agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("value_bytes"))

    run_batches(stream, handoff(per_topic, base + "/out"), base + "/checkpoint")
    return spark.read.parquet(base + "/out")


# Per-topic profile of the message log.
MESSAGE_TOPIC_PROFILE_SQL = """
WITH d AS (
  SELECT topic, "partition", "offset", count(*) AS n, max((value IS NULL)::INT) AS nv,
         max((key IS NULL)::INT) AS nk, min("timestamp") AS ts
  FROM messages GROUP BY topic, "partition", "offset"
), l AS (
  SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM d
)
SELECT topic, sum(n)::BIGINT AS records, count(*) AS distinct_records,
       (sum(n) - count(*))::BIGINT AS copies, sum(nv)::BIGINT AS null_values,
       sum(nk)::BIGINT AS null_keys, count(*) FILTER (WHERE ts < prev) AS late,
       min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT "partition") AS partitions
FROM l GROUP BY topic
"""

# The five counter records with the lowest offsets, decoded.
COUNTER_STREAM_TAKE_SQL = """
WITH r AS (
  SELECT DISTINCT "partition", "offset", value FROM messages WHERE topic = 'counters'
), t AS (SELECT * FROM r ORDER BY "offset" LIMIT 5),
j AS (
  SELECT "partition", "offset",
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value)::JSON END AS v
  FROM t
)
SELECT "partition", "offset",
       CASE WHEN json_type(v, '$.message_type') = 'VARCHAR' THEN v ->> '$.message_type' END AS message_type,
       CASE WHEN json_type(v, '$.count') IN ('UBIGINT', 'BIGINT')
             AND (v ->> '$.count')::HUGEINT BETWEEN -2147483648 AND 2147483647
            THEN (v ->> '$.count')::INT END AS count
FROM j
"""
