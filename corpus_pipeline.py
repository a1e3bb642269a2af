"""Prepare a corpus for training: filter, deduplicate, clean, mix and pack.

Each stage takes the documents that the stage before it kept and returns those
that it keeps itself, with the columns of ``documents``; the last returns where
the tokens of each document go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.mixing import mixed_documents
from cinder.llm.ngram_join import near_duplicate_components
from cinder.llm.packing import packed_digests
from cinder.llm.quality import quality_model, score_quality
from cinder.llm.secrets import redact_secrets
from cinder.llm.storage import in_small_batches, small_side, stored
from cinder.session import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``rejected``."""
    rejected = stored(rejected.select("doc_id").distinct(), "rejected")
    return docs.join(small_side(rejected, rejected.count()), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    docs = in_small_batches(docs)
    scores = score_quality(docs, quality_model(docs, read_table(spark, folder, "labels")))
    return _without(docs, scores.where("predicted = 0"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once."""
    groups = stored(near_duplicate_components(docs), "duplicate_groups")
    kept = _without(docs, groups.where("doc_id <> component_id"))
    repeated = groups.groupBy("doc_id").count().where(F.col("count") > 1)
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id"])


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Blank out secrets in the texts."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin documents until each source has its target size."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give the tokens of each document their places in training sequences."""
    return packed_digests(in_small_batches(docs))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("secrets", remove_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each to the written result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
