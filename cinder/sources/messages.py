"""Message logs: reading topics as tables or streams, and publishing to them.

A message log has the columns of a partitioned topic store: ``topic``,
``partition``, ``offset``, ``key``, ``value``, ``timestamp`` and
``timestampType``.  The same jobs run on a live broker (Kafka, Kinesis) or on
an exported log in Parquet, which is read as a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = ("topic string, partition int, offset bigint, key binary, value binary, "
                  "timestamp timestamp, timestampType int")
MESSAGE_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp", "timestampType"]
RECORD_ID = ["topic", "partition", "offset"]


def read_message_log(spark: SparkSession, path: str, topics: list[str] | None = None) -> DataFrame:
    """The exported message log as a table, optionally restricted to topics
    (the filter is pushed into the Parquet scan)."""
    df = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    if topics:
        df = df.where(F.col("topic").isin(topics))
    return df


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record: redelivered copies repeat (topic, partition,
    offset) exactly, so any copy may stand for the record."""
    return df.dropDuplicates(RECORD_ID)


def stream_message_log(spark: SparkSession, path: str, topics: list[str] | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The exported message log, one Parquet file or a folder of them, read as a
    stream with a declared schema; files added to the folder are read as they come."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    parent, _, name = path.rstrip("/").rpartition("/")
    df = reader.parquet(f"{parent}/{{{name}}}")  # a stream takes a plain path for a folder, a pattern for either
    if topics:
        df = df.where(F.col("topic").isin(topics))
    return df


def stream_kafka(spark: SparkSession, servers: str, topics: list[str],
                 starting: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to Kafka topics from the earliest or latest offset.  Needs the
    Kafka connector package on the classpath."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting)
            .options(**(options or {}))
            .load()
            .select(*MESSAGE_COLUMNS))


def stream_kinesis(spark: SparkSession, stream_name: str, region: str,
                   starting: str = "TRIM_HORIZON", options: dict[str, str] | None = None) -> DataFrame:
    """Read a Kinesis stream from the oldest retained record, renamed to the
    message-log columns.  The partition is the shard's number; the offset stays
    text, as sequence numbers have more digits than any numeric type.  Needs a
    Kinesis connector on the classpath."""
    raw = (spark.readStream.format("kinesis")
           .option("streamName", stream_name).option("region", region)
           .option("initialPosition", starting)
           .options(**(options or {})).load())
    return raw.select(
        F.lit(stream_name).alias("topic"),
        F.regexp_extract("shardId", r"([0-9]+)$", 1).cast("int").alias("partition"),
        F.col("sequenceNumber").cast("string").alias("offset"),
        F.col("partitionKey").cast("binary").alias("key"),
        F.col("data").alias("value"),
        F.col("approximateArrivalTimestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish_messages(df: DataFrame, topic: str, folder: str | None = None,
                     servers: str | None = None) -> DataFrame:
    """Send ``key``/``value`` rows to a topic.

    With ``servers`` the rows go to Kafka; otherwise they are appended to a
    message folder in the message-log layout, one sub-folder per topic, so a
    later job can read them as a stream.  Returns the rows as sent.
    """
    if servers:
        (df.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
         .write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
        return df
    if not folder:
        raise ValueError("publishing needs a broker address or a message folder")
    (df.select(F.lit(topic).alias("topic"), F.col("key").cast("binary").alias("key"),
               F.col("value").cast("binary").alias("value"),
               F.current_timestamp().alias("timestamp"))
     .write.mode("append").partitionBy("topic").parquet(folder))
    return df
