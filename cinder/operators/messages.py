"""Decoding and profiling of message-log topics.

All decoders are column expressions: they run on the partition that holds the
record, so decoding never shuffles.  Only operations defined on distinct
records shuffle, on the record id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.functions.avro import decode_framed_string, encode_framed_string
from cinder.functions.json import (int_field, is_json_object, parse_variant, string_field,
                                   utf8_text)
from cinder.operators.prefix import range_bucket, running_before

TRANSACTION_FEATURES = [f"V{i}" for i in range(1, 29)] + ["Amount"]
KEY_SCHEMA_ID = 101
VALUE_SCHEMA_ID = 102
# Offsets per range when a partition is scanned in order.
OFFSET_RANGE = 1 << 16


def decode_sentences(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Key as UTF-8 text and the string field ``data`` of the JSON value, after
    the record id and the columns named in ``keep``."""
    text = utf8_text(F.col("value"))
    v = F.when(is_json_object(text), parse_variant(text))
    return df.select("partition", "offset", *keep,
                     F.col("key").cast("string").alias("key_text"),
                     string_field(v, "data").alias("data"))


def response_strings(entries: DataFrame, position: int) -> DataFrame:
    """The string at ``position`` (from 0) of each row of a table query's response.

    ``entries`` has a JSON text ``value`` for each entry, ``{"row": {"columns":
    [...]}}`` with values of mixed types.  Returns ``row_time``, the whole number at
    position 0, and ``data``.  Entries that don't parse, have no row, too few
    columns or anything but a string there give no row."""
    v = parse_variant(F.col("value"))
    at = lambda i: f"$.row.columns[{i}]"
    kind = F.schema_of_variant(F.variant_get(v, at(position), "variant"))
    return entries.where(kind == "STRING").select(
        F.try_variant_get(v, at(0), "bigint").alias("row_time"), F.try_variant_get(v, at(position), "string").alias("data"))


def decode_counters(df: DataFrame) -> DataFrame:
    """Typed ``message_type`` (a JSON string) and ``count`` (a JSON integer in
    int range); both NULL for a NULL or non-object value."""
    text = utf8_text(F.col("value"))
    v = F.when(is_json_object(text), parse_variant(text))
    return df.select("partition", "offset",
                     string_field(v, "message_type").alias("message_type"),
                     int_field(v, "count").alias("count"))


def payload_status(df: DataFrame) -> DataFrame:
    """``status``: 'tombstone' for a NULL value, 'ok' for one JSON object in
    valid UTF-8, else 'bad'."""
    text = utf8_text(F.col("value"))
    return df.withColumn(
        "status",
        F.when(F.col("value").isNull(), "tombstone")
        .when(is_json_object(text), "ok").otherwise("bad"))


_PACKED = "columns array<string>, data array<array<double>>"


def unpack_transactions(df: DataFrame, names: list[str] = TRANSACTION_FEATURES) -> DataFrame:
    """One row per element of ``data`` in a packed message, each number under
    the name at its position in ``columns``; messages that do not parse or
    have no ``columns`` give none."""
    # One step at a time, so that a text is parsed once for all that is read from it.
    texts = df.select("partition", "offset", utf8_text(F.col("value")).alias("text"))
    packed = texts.select("partition", "offset", F.when(is_json_object(F.col("text")), F.from_json("text", _PACKED)).alias("m"))
    rows = packed.select("partition", "offset", F.col("m.columns").alias("cols"),
                         F.posexplode(F.when(F.col("m.columns").isNotNull(), F.col("m.data"))).alias("row_index", "row"))
    return rows.select(
        "partition", "offset", F.col("row_index").cast("int").alias("row_index"),
        *[F.when(F.array_position("cols", n) > 0,
                 F.try_element_at("row", F.array_position("cols", n).cast("int"))).alias(n)
          for n in names])


def pack_transactions(df: DataFrame, names: list[str] = TRANSACTION_FEATURES) -> DataFrame:
    """One scoring message per row: the column names and a one-row matrix."""
    msg = F.struct(F.array(*[F.lit(n) for n in names]).alias("columns"),
                   F.array(F.array(*[F.col(n).cast("double") for n in names])).alias("data"))
    return df.select(F.to_json(msg, {"ignoreNullFields": "false"}).alias("value"))


def decode_framed(df: DataFrame) -> DataFrame:
    """Key (schema 101) and value (schema 102) of a registry-framed Avro topic;
    ``ok`` when both decode."""
    out = df.select("partition", "offset",
                    decode_framed_string(F.col("key"), KEY_SCHEMA_ID).alias("key_text"),
                    decode_framed_string(F.col("value"), VALUE_SCHEMA_ID).alias("data"))
    return out.withColumn("ok", F.col("key_text").isNotNull() & F.col("data").isNotNull())


def encode_framed(df: DataFrame, key: str, text: str) -> DataFrame:
    """Registry-framed Avro key (the key column as decimal text) and value."""
    return df.select(F.col(key), encode_framed_string(F.col(key).cast("string"), KEY_SCHEMA_ID).alias("key"),
                     encode_framed_string(F.col(text), VALUE_SCHEMA_ID).alias("value"))


def encode_json_messages(df: DataFrame) -> DataFrame:
    """A JSON object of all columns (NULL kept as null) under a fresh random
    version-4 UUID key."""
    return df.select(F.expr("uuid()").alias("key"),
                     F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value"))


def topic_profile(df: DataFrame) -> DataFrame:
    """Per topic: records, distinct records, copies, NULL values and keys,
    late records, partitions and the time range.

    A record is late when an earlier offset of its partition carries a later
    timestamp.  The running maximum timestamp is computed per offset range
    (see :mod:`cinder.operators.prefix`), so a hot partition is spread over
    many tasks.
    """
    rows = df.withColumn("__bucket", range_bucket(F.col("offset"), OFFSET_RANGE))
    records = rows.groupBy("topic", "partition", "__bucket", "offset").agg(
        F.count(F.lit(1)).alias("__n"),
        F.max(F.col("value").isNull().cast("int")).alias("__null_value"),
        F.max(F.col("key").isNull().cast("int")).alias("__null_key"),
        F.min("timestamp").alias("timestamp"),
        F.max("timestamp").alias("__last"))
    records = records.withColumn("__ts", F.unix_micros("timestamp"))
    scanned = running_before(records, ["topic", "partition"], "__bucket", "offset",
                             {"__ts": "__max_before"}, "max")
    return scanned.groupBy("topic").agg(
        F.sum("__n").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        (F.sum("__n") - F.count(F.lit(1))).alias("copies"),
        F.sum("__null_value").cast("long").alias("null_values"),
        F.sum("__null_key").cast("long").alias("null_keys"),
        F.count_if(F.col("__ts") < F.col("__max_before")).alias("late"),
        F.min("timestamp").alias("first_ts"),
        F.max("__last").alias("last_ts"),
        F.count_distinct("partition").alias("partitions"))
