"""Mix sources to target weights by repeating and thinning documents.

Sizes are words.  Every source gets a share of the mix in proportion to its
weight, but never more than ``most`` times its own size; what a source cannot
fill is shared again among the others.  A document is then taken floor(rate)
times, plus once more with the fraction of the rate as probability, where the
rate is its source's target over its source's size.  The draw is seeded by the
document's id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.llm.storage import stored
from cinder.session import read_table

#: Weights dealt in turn to the sources in code point order, a null source last.
WEIGHTS = (3.0, 1.0, 2.0)
BUDGET, MOST = 1.5, 2.0


def word_count(text: Column) -> Column:
    """Number of words in a text; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, budget: float = BUDGET, most: float = MOST) -> DataFrame:
    """Add ``target`` to a table with a row per source (source_size, weight).

    The targets sum to ``budget`` times all sizes.  Sources are filled in the
    order in which a rising common level (words per weight) reaches their
    limit; the first that the level no longer fills fixes it for the rest.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = F.col("source_size") * F.lit(most)
    earlier = Window.orderBy("full_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    filled = (sizes.withColumn("full_at", limit / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(everything) * budget
                                    - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0)))
                          / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))))
    level = F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "level"))).over(everything)["level"]
    return (filled.withColumn("level", level)
            .withColumn("target", F.coalesce(F.least(limit, F.col("level") * F.col("weight")), limit))
            .drop("full_at", "level"))


def source_rates(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                 budget: float = BUDGET, most: float = MOST) -> DataFrame:
    """A row per source of ``docs``: mixed_source, source_size, target and rate."""
    sized = docs.select("source", word_count(F.col("text")).alias("size"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(sources.withColumn("weight", weight), budget, most)
    return stored(targets.select(F.col("source").alias("mixed_source"), "source_size", "target", rate.alias("rate")),
                  "source_rates")


def copies(doc_id: Column, rate: Column, seed: int = 0) -> Column:
    """How often a document is taken at a rate: floor(rate), and once more by a draw that its id seeds."""
    draw = F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def mix_copies(docs: DataFrame, seed: int = 0, weights: tuple[float, ...] = WEIGHTS,
               budget: float = BUDGET, most: float = MOST) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs doc_id, text and source; other columns are ignored.  Returns
    a row per input row: doc_id, size, source_size, target (of its source) and
    copies.  Null and blank texts have size 0; null sources form one source of
    their own; repeated rows get the same number of copies each.
    """
    rates = source_rates(docs, weights, budget, most)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return (sized.join(rates, F.col("source").eqNullSafe(F.col("mixed_source")))
            .select("doc_id", "size", "source_size", "target", copies(F.col("doc_id"), F.col("rate"), seed).alias("copies")))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs`` with all their columns, each as often as it is taken."""
    rates = source_rates(docs).select("mixed_source", "rate")
    taken = docs.alias("d").join(rates.alias("r"), F.col("d.source").eqNullSafe(F.col("r.mixed_source")))
    number = copies(F.col("d.doc_id"), F.col("r.rate"), seed)
    return (taken.select("d.*", F.when(number > 0, F.sequence(F.lit(1), number)).alias("mixed_copy_numbers"))
            .select(*[F.col(f"`{c}`") for c in docs.columns], F.explode("mixed_copy_numbers").alias("mixed_copy_number"))
            .drop("mixed_copy_number"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document of the whole table ``documents``."""
    mix = mix_copies(read_table(spark, folder, "documents"))
    return mix.withColumn("taken", F.col("size") * F.col("copies")).drop("copies")
