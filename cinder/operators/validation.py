"""Rule-based validation of text tables.

Every row is checked in one pass: the failed rules of a row are gathered into
an array, which either becomes one output row per failure or decides whether
the row is clean.  Clean rows and failures therefore partition the input
without a join or a second scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.functions.rules import Rule, failures, rule_decimal, rule_integer, rule_not_null

_ERRORS = "__failures"


def ledger_rules() -> dict[str, list[Rule]]:
    """Rules of the ledger export: dec1 is a required decimal, dec2..dec7
    optional decimals, and the three ids required integers."""
    rules: dict[str, list[Rule]] = {"dec1": [rule_decimal(), rule_not_null()]}
    for i in range(2, 8):
        rules[f"dec{i}"] = [rule_decimal()]
    for name in ("country_id", "currency_id", "company_id"):
        rules[name] = [rule_integer(), rule_not_null()]
    return rules


def render_error(row_key, column, value, message):
    """``{row: <key>, column: "<column>"}: "<value>" <message>``, NULL as None."""
    return F.format_string('{row: %s, column: "%s"}: "%s" %s',
                           row_key.cast("string"), column,
                           F.coalesce(value, F.lit("None")), message)


def validation_errors(df: DataFrame, rules: dict[str, list[Rule]], row_key: str) -> DataFrame:
    """One row per failed rule: row key, column, value, message and the
    rendered error line."""
    return (df.select(F.col(row_key), F.inline(failures(rules)))
            .withColumn("line", render_error(F.col(row_key), F.col("column"),
                                             F.col("value"), F.col("message"))))


def validation_clean(df: DataFrame, rules: dict[str, list[Rule]]) -> DataFrame:
    """The rows that fail no rule, unchanged."""
    return (df.withColumn(_ERRORS, failures(rules))
            .where(F.size(_ERRORS) == 0).drop(_ERRORS))
