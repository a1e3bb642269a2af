"""Registry-framed Avro strings as native binary expressions.

A framed payload is a zero byte, the schema id as a 4-byte big-endian integer,
then one Avro string: the zig-zag varint of its UTF-8 byte length followed by
those bytes.  Encoding and decoding are done with binary and integer
expressions, so a topic is decoded on the executors without a codec library.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A varint of a 32-bit length takes at most five bytes.
_MAX_VARINT_BYTES = 5


def _header(schema_id: int) -> Column:
    return F.unhex(F.lit("00" + format(schema_id, "08x")))


def encode_framed_string(text: Column, schema_id: int) -> Column:
    """Frame ``text`` as an Avro string under ``schema_id``."""
    body = F.encode(text, "UTF-8")
    zigzag = F.octet_length(body).cast("long") * 2
    nbytes = (F.when(zigzag < 1 << 7, 1).when(zigzag < 1 << 14, 2)
              .when(zigzag < 1 << 21, 3).when(zigzag < 1 << 28, 4).otherwise(5))
    groups = F.transform(
        F.sequence(F.lit(0), nbytes - 1),
        lambda i: F.lpad(F.hex(
            F.floor(zigzag / F.pow(F.lit(2), i * 7)).cast("long").bitwiseAND(127)
            + F.when(i < nbytes - 1, 128).otherwise(0)), 2, "0"),
    )
    varint = F.unhex(F.array_join(groups, ""))
    return F.when(text.isNotNull(), F.concat(_header(schema_id), varint, body))


def _byte_at(payload: Column, pos: Column) -> Column:
    """Unsigned value of the byte at 1-based ``pos``."""
    return F.conv(F.hex(payload.substr(pos, F.lit(1))), 16, 10).cast("long")


def decode_framed_string(payload: Column, schema_id: int) -> Column:
    """The string framed under ``schema_id``, or NULL when the payload is
    NULL, has another id, is truncated, has bytes after the string, or the
    string is not valid UTF-8."""
    size = F.octet_length(payload)
    # varint bytes start at position 6 (after the 5-byte header)
    raw = F.transform(
        F.sequence(F.lit(6), F.least(size, F.lit(5 + _MAX_VARINT_BYTES))),
        lambda p: _byte_at(payload, p),
    )
    # index of the first byte without the continuation bit
    last = F.array_position(F.transform(raw, lambda b: b < 128), True)
    value = F.aggregate(
        F.slice(raw, 1, F.greatest(last, F.lit(1))),
        F.struct(F.lit(0).cast("long").alias("v"), F.lit(0).alias("shift")),
        lambda acc, b: F.struct(
            (acc["v"] + b.bitwiseAND(127) * F.pow(F.lit(2), acc["shift"]).cast("long")).alias("v"),
            (acc["shift"] + 7).alias("shift"),
        ),
    )["v"]
    length = F.shiftright(value, 1).bitwiseXOR(-(value.bitwiseAND(1)))
    start = 6 + last
    body = payload.substr(start.cast("int"), length.cast("int"))
    ok = (
        payload.isNotNull()
        & (size >= 6)
        & (F.substring(payload, 1, 5) == _header(schema_id))
        & (last > 0)
        & (length >= 0)
        & (size == 5 + last + length)
        & F.is_valid_utf8(body)
    )
    return F.when(F.coalesce(ok, F.lit(False)), body.cast("string"))
