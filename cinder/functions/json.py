"""Decoding of message payloads: UTF-8 checks and JSON field access.

Payloads arrive as bytes.  A value is text only when it is valid UTF-8, and a
JSON object only when it parses as exactly one object (surrounding white space
allowed).  Typed fields are read through the VARIANT type so that a number is
never mistaken for a string or the other way round.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def utf8_text(col: Column) -> Column:
    """Bytes as text, or NULL when they are NULL or not valid UTF-8."""
    return F.when(F.is_valid_utf8(col), col.cast("string"))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object, surrounding white space
    allowed; NULL text gives false.

    The parser stops after the first value, so the text is parsed as an array
    element: alone it must make one element, and followed by an empty object
    two.  Text that closes the array early cannot do both."""
    def elements(after: str) -> Column:
        return F.from_json(F.concat(F.lit("["), text, F.lit(after)), "array<map<string,string>>", _STRICT)

    alone = elements("]")
    return F.coalesce(
        text.rlike(r"^[ \t\r\n]*\{") & text.rlike(r"\}[ \t\r\n]*\z")
        & (F.size(alone) == 1) & alone[0].isNotNull() & (F.size(elements(",{}]")) == 2),
        F.lit(False),
    )


def parse_variant(text: Column) -> Column:
    """Parse JSON text into a VARIANT, NULL when it does not parse."""
    return F.try_parse_json(text)


def json_path(name: str) -> str:
    escaped = name.replace("'", "\\'")
    return f"$['{escaped}']"


def variant_type(v: Column, name: str) -> Column:
    """The JSON type of field ``name`` of a VARIANT object (e.g. STRING, BIGINT)."""
    return F.schema_of_variant(F.variant_get(v, json_path(name), "variant"))


def string_field(v: Column, name: str) -> Column:
    """Field ``name`` when it is a JSON string, else NULL."""
    return F.when(variant_type(v, name) == "STRING",
                  F.try_variant_get(v, json_path(name), "string"))


def int_field(v: Column, name: str) -> Column:
    """Field ``name`` when it is a JSON integer within int range, else NULL."""
    return F.when(variant_type(v, name) == "BIGINT",
                  F.try_variant_get(v, json_path(name), "int"))


def object_field(v: Column, name: str) -> Column:
    """Field ``name`` as a VARIANT when it is a JSON object, else NULL."""
    sub = F.variant_get(v, json_path(name), "variant")
    return F.when(F.schema_of_variant(sub).startswith("OBJECT"), sub)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
