"""Document quality from a sparse ensemble of rules.

Small trees are grown on statistics of labelled texts.  Each path from a root to
a node is a rule, a conjunction of comparisons.  A logistic regression with an
L1 penalty weighs the rules and drops most of them; the rest become one Spark
column expression over the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.hashing import text_blocks, words
from cinder.llm.storage import stored
from cinder.session import read_table

#: Shares are of a text's bytes or words; every statistic of an empty text is 0.
STATISTICS = ("log_words", "word_bytes", "upper", "digits", "marks", "bars", "symbols", "exclamations",
              "repeats", "distinct", "lines")
#: Labelled rows that the rules are fitted on, at most; chosen by hash.
LABELLED_ROWS = 20_000
TREES, DEPTH, PENALTY, ACCEPT = 12, 3, 0.001, 0.3
_CLASSES = {"upper": range(65, 91), "digits": range(48, 58), "marks": [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)],
            "bars": [124], "symbols": [ord(c) for c in "#$%&*@^~<>{}[]\\"], "exclamations": [33]}


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = [np.zeros((len(STATISTICS), 0))]
        for _, data, offsets in text_blocks(batch["text"]):
            hashes, at, _, _ = words(data, offsets)
            size, count = np.diff(offsets), np.diff(at)
            per_byte, per_word = 1 / np.maximum(size, 1), 1 / np.maximum(count, 1)
            totals = lambda hits, bounds: np.diff(np.concatenate(([0], np.cumsum(hits)))[bounds])
            table = np.zeros(256, bool)
            shares = {}
            for name, members in _CLASSES.items():
                table[:] = False
                table[list(members)] = True
                shares[name] = totals(table[data], offsets) * per_byte
            same = np.zeros(len(hashes), bool)
            same[1:] = hashes[1:] == hashes[:-1]
            distinct = np.array([len(set(hashes[a:b].tolist())) for a, b in zip(at[:-1].tolist(), at[1:].tolist())])
            shares |= {"log_words": np.log1p(count), "word_bytes": size * per_word, "repeats": totals(same, at) * per_word,
                       "distinct": distinct * per_word, "lines": totals(data == 10, offsets) * per_word}
            blocks.append(np.array([shares[s] for s in STATISTICS], float).reshape(len(STATISTICS), -1))
        columns = np.concatenate(blocks, axis=1)
        rest = [batch[c] for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*rest, *map(pa.array, columns)],
                                         names=[*(c for c in batch.schema.names if c != "text"), *STATISTICS])


def text_statistics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by the columns of ``STATISTICS``; other columns must not bear their names."""
    kept = docs.drop("text").schema
    for name in STATISTICS:
        kept = kept.add(name, "double")
    return docs.mapInArrow(_statistics, kept)


def tree_rules(description: str) -> list[str]:
    """The rules of a tree printed by Spark: SQL conditions of all paths from its root."""
    rules, path = [], []
    for line in description.splitlines():
        found = re.match(r"(\s*)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, f"{STATISTICS[int(found[3])]} {found[4]} {found[5]}D")]
            rules.append(" AND ".join(p[1] for p in path))
    return rules


def fit_rules(labelled: DataFrame, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY) -> Column:
    """A score from 0 to 1 as a column over ``STATISTICS``, fitted on ``labelled`` (these and label).

    With fewer than two classes the score is that class's label, or 0.5 without any row."""
    classes = [r[0] for r in labelled.select("label").distinct().collect()]
    if len(classes) < 2:
        return F.lit(float(classes[0]) if classes else 0.5)
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, featureSubsetStrategy="all").fit(rows)
    rules = sorted({r for t in forest.trees for r in tree_rules(t.toDebugString)})
    if not rules:
        share = labelled.agg(F.avg("label")).first()[0]
        return F.lit(float(share))
    holds = [F.expr(r).cast("double") for r in rules]
    marked = labelled.select("label", array_to_vector(F.array(*holds)).alias("features"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100).fit(marked)
    terms = [h * float(w) for h, w in zip(holds, model.coefficients.toArray()) if w]
    return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(float(model.intercept)))))


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold by the CRC of its id, so that nothing is learnt from it; null ids never do."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit the rules on documents that ``labels`` (doc_id, quality 0 or 1) marks, without the held-out fifth."""
    sample = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"), 5, 0))
              .select("doc_id", F.col("quality").cast("double").alias("label")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")
    return fit_rules(stored(text_statistics(texts), "labelled_statistics"))


def score_quality(docs: DataFrame, model: Column) -> DataFrame:
    """A row per input row: doc_id, score and predicted (1 from a score of 0.3).

    ``docs`` needs doc_id and text.  Null and empty texts are scored by their
    statistics, all 0; equal texts get equal scores."""
    return (text_statistics(docs.select("doc_id", "text")).select("doc_id", model.alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text of the table ``documents``, learnt from the table ``labels``."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(docs, quality_model(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", "predicted")
