"""Cell rules for validating text tables.

A rule is a predicate on one text cell plus the message reported when it
fails.  Format rules pass on NULL, so that a missing value is reported only by
the not-NULL rule.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional blanks, optional sign, digits with an optional fraction (a trailing
# dot allowed) or a bare fraction, optional exponent, optional blanks.
DECIMAL_PATTERN = r"^[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*\z"
# Optional blanks, optional sign, digits, optional blanks.
INTEGER_PATTERN = r"^[ \t]*[+-]?[0-9]+[ \t]*\z"


@dataclass(frozen=True)
class Rule:
    """``passes(cell)`` is true when the cell satisfies the rule."""

    passes: Callable[[Column], Column]
    message: str


def rule_decimal() -> Rule:
    return Rule(lambda c: c.isNull() | c.rlike(DECIMAL_PATTERN), "is not decimal")


def rule_integer() -> Rule:
    return Rule(lambda c: c.isNull() | c.rlike(INTEGER_PATTERN), "is not integer")


def rule_not_null() -> Rule:
    return Rule(lambda c: c.isNotNull(), "this field cannot be null")


def failures(rules: dict[str, list[Rule]]) -> Column:
    """Array of (column, value, message) for every failed rule of a row, in
    the order the columns and rules are given."""
    checks = [
        F.when(~F.coalesce(rule.passes(F.col(name)), F.lit(False)),
               F.struct(F.lit(name).alias("column"),
                        F.col(name).cast("string").alias("value"),
                        F.lit(rule.message).alias("message")))
        for name, col_rules in rules.items()
        for rule in col_rules
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())
