"""Find secrets in texts: known forms, and strings that look random.

Known forms are assignments to names such as ``password``, access key ids and
long hexadecimal strings.  Beyond them, two character Markov models, one of
random strings and one of ordinary identifiers, are trained from labelled
samples; a long unbroken string is reported if its characters are much likelier
under the first.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.storage import stored
from cinder.session import read_table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: An assigned value of fewer characters is no secret.
LEAST_VALUE = 6
ACCESS, HEX = "AKIA[A-Z0-9]{16,}+", "[0-9a-f]{24,}+"
#: Kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "random")
#: Every access key and hexadecimal secret lies in such a string.
LONG_STRING = r"[A-Za-z0-9+/_=-]{20,}+"
#: Labelled samples of each class that the models are trained on, at most.
SAMPLES = 20_000
#: Pairs of characters that the frequency of the second character alone counts as.
PRIOR = 8.0
#: Mean log-likelihood ratio per character from which a string counts as random.
LEAST_RATIO = 0.7
SPAN = "struct<start:int,kind:int,end:int,value:string>"


def match_spans(text: Column, pattern: str, kind: int, possible: Column) -> Column:
    """Start, end (code points, end exclusive) and text of all matches, leftmost first, not overlapping.

    ``possible`` is a cheap condition without which there is no match."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["found"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("between"), found.alias("found"))
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(possible & text.rlike(pattern), spans).otherwise(none)


def known_spans(text: Column, has_long: Column) -> Column:
    """Spans of the known forms, by start and then kind."""
    assign = match_spans(text, ASSIGN, 0, F.contains(text, F.lit("=")) | F.contains(text, F.lit(":")))
    assign = F.filter(assign, lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= LEAST_VALUE)
    return F.array_sort(F.concat(assign, match_spans(text, ACCESS, 1, has_long), match_spans(text, HEX, 2, has_long)))


def _pairs(value: Column) -> Column:
    """Neighbouring characters of an ASCII string as numbers below 2**14."""
    return F.transform(F.sequence(F.lit(1), F.length(value) - 1),
                       lambda i: F.ascii(F.substring(value, i, F.lit(1))) * 128 + F.ascii(F.substring(value, i + 1, F.lit(1))))


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of neighbouring characters, random over ordinary.

    ``samples`` has value (ASCII strings) and random (boolean).  After a character
    that a class has hardly shown, its model falls back on how often the class has
    the next character at all.
    """
    pairs = samples.where(F.length("value") > 1).select("random", F.explode(_pairs(F.col("value"))).alias("pair"))
    counts = [[0.0] * 16384, [0.0] * 16384]
    for row in pairs.groupBy("random", "pair").count().collect():  # at most 2 * 2**14 rows
        counts[row["random"]][row["pair"]] = row["count"]

    def logs(pair_counts: list[float]) -> list[float]:
        alone = [sum(pair_counts[c::128]) + 0.5 for c in range(128)]
        total = sum(alone)
        after = [sum(pair_counts[c * 128: c * 128 + 128]) for c in range(128)]
        return [math.log((n + PRIOR * alone[p % 128] / total) / (after[p // 128] + PRIOR)) for p, n in enumerate(pair_counts)]

    return [round(r - o, 3) for o, r in zip(*map(logs, counts))]


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Training samples from texts: values of known secrets, and long strings that hold none.

    At most ``SAMPLES`` different strings of each class, chosen by hash."""
    strings = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LONG_STRING), F.lit(0))).alias("value")).distinct()
    secret = F.col("value").rlike("AKIA[A-Z0-9]{16}|[0-9a-f]{24}")
    strings = stored(strings.withColumn("random", secret), "long_strings")
    first = lambda wanted: strings.where(F.col("random") == wanted).orderBy(F.xxhash64("value"), "value").limit(SAMPLES)
    return first(True).union(first(False))


def random_spans(text: Column, has_long: Column, ratios: list[float]) -> Column:
    """Spans of long strings that are likelier random than ordinary."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")

    def mean_ratio(span: Column) -> Column:
        total = F.aggregate(_pairs(span["value"]), F.lit(0.0), lambda s, pair: s + F.get(table, pair))
        return total / (F.length(span["value"]) - 1)

    return F.filter(match_spans(text, LONG_STRING, 3, has_long), lambda s: mean_ratio(s) >= LEAST_RATIO)


def secret_spans(docs: DataFrame, ratios: list[float] | None = None) -> DataFrame:
    """Add ``known_secrets`` and ``random_strings``, arrays of (start, kind, end, value), to ``docs``.

    ``docs`` needs text; columns of these two names are replaced, has_long_string is dropped.  Random
    strings that overlap a known secret are left out.  Null and empty texts have
    none.  The models are trained on ``docs`` unless ``ratios`` are given.
    """
    if ratios is None:
        ratios = train_ratios(labelled_strings(docs))
    text = F.coalesce("text", F.lit(""))
    apart = lambda s: ~F.exists("known_secrets", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    has_long = F.col("has_long_string")
    return (docs.withColumn("has_long_string", text.rlike(LONG_STRING))
            .withColumn("known_secrets", known_spans(text, has_long))
            .withColumn("random_strings", random_spans(text, has_long, ratios))
            .withColumn("random_strings", F.filter("random_strings", apart))
            .drop("has_long_string"))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every span of a secret in ``text`` replaced by ``mark``; n_chars follows if there is one."""
    def cut(state: Column, span: Column) -> Column:
        kept = F.substring("text", state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        new = F.struct(span["end"].alias("at"), F.concat(state["text"], kept, F.lit(mark)).alias("text"))
        wider = F.struct(F.greatest(span["end"], state["at"]).alias("at"), state["text"].alias("text"))
        return F.when(span["start"] >= state["at"], new).otherwise(wider)

    spans = F.array_sort(F.concat("known_secrets", "random_strings"))
    rest = lambda s: F.concat(s["text"], F.substring("text", s["at"] + 1, F.length("text")))
    clean = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut, rest)
    found = secret_spans(docs).withColumn("text", F.when(F.size(spans) > 0, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.size(spans) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return found.select(*[F.col(f"`{c}`") for c in docs.columns])


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _number_of(kind: int) -> Column:
    """How many known secrets are of a kind."""
    return F.size(F.filter("known_secrets", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each text of the whole table ``documents``: counts by kind, a checksum and all spans."""
    found = secret_spans(read_table(spark, folder, "documents").select("doc_id", "text"))
    counts = [_number_of(n).alias(f"n_{k}") for n, k in enumerate(KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("known_secrets")), 256).alias("base_sha256"),
                        _joined(F.array_sort(F.concat("known_secrets", "random_strings"))).alias("spans"))
