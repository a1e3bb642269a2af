"""Score texts with a word n-gram model that is learnt from the corpus.

The model counts every n-gram of up to three words exactly, however rare.  Texts
are handled in blocks.  A block sends its different n-grams, split by hash, to
where those of all blocks are added up, and gets their counts in the corpus back.
From these it builds the part of the corpus's trie that its texts reach (see
``ngram_trie``).  So no task holds more than a block or a split, and scores do not
depend on how the table is partitioned.

A word's probability is (count + 1) / (all + different words + 1), refined by the
one and two words before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.hashing import KeyCounts, mix, text_blocks, words
from cinder.llm.ngram_trie import NgramTrie
from cinder.llm.quality import held_out
from cinder.session import read_table

#: Bytes of text in a block, and for each split of the n-grams.
BLOCK_BYTES, SPLIT_BYTES = 4 << 20, 8 << 20
#: Stands for the end of a text, which counts as a word.
END = np.uint64(0xE4D)
#: Bits of the hashes by which words, and n-grams of several words, are told apart.
WORD_BITS, NGRAM_BITS = np.uint64(0xFFFFFFFFFFFFFF00), np.uint64(0xFFFFFFFFFFFF0000)
Batches = Iterator[pa.RecordBatch]


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with the end after each text, and the texts' offsets."""
    hashes, at, _, _ = words(data, offsets)
    rows = len(offsets) - 1
    tokens = np.full(len(hashes) + rows, END)
    where = np.arange(len(hashes)) + np.repeat(np.arange(rows), np.diff(at))
    tokens[where] = hashes
    return tokens, at + np.arange(rows + 1)


def _ngrams(tokens: np.ndarray, at: np.ndarray, order: int) -> np.ndarray:
    """Positions at which an n-gram of ``order`` words ends within its text."""
    inside = np.ones(len(tokens), bool)
    for k in range(order - 1):
        inside[np.minimum(at[:-1] + k, len(tokens) - 1)] = False
    return np.flatnonzero(inside)


def packed(values: np.ndarray) -> bytes:
    """Small numbers in little space: all first bytes, then all second bytes and so on, compressed."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """Undo ``packed``."""
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _different_words(batches: Batches) -> Batches:
    """The different words of a partition, in 256 parts by hash, and how many words there are."""
    counts = KeyCounts()
    for batch in batches:
        for _, data, offsets in text_blocks(batch["text"]):
            counts.add(_tokens(data, offsets)[0])
    keys, total = counts.merge().keys, int(counts.counts.sum())
    edges = np.searchsorted(keys >> np.uint64(56), np.arange(257))
    parts = [packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in zip(edges, edges[1:])]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(256, dtype=np.int32)), pa.array(parts, pa.binary()),
                                      pa.array([total] + [0] * 255, pa.int64())], names=["part", "words", "total"])


def _count_different(parts: pa.Table) -> pa.Table:
    found = np.zeros(0, np.uint64)
    for steps in parts["words"]:
        found = np.union1d(found, np.cumsum(unpacked(steps.as_py(), np.uint64)))
    return pa.table({"total": [pc.sum(parts["total"]).as_py()], "different": [len(found)]})


class LanguageModel:
    """The texts to learn from, and how many words, and different ones, they have."""

    def __init__(self, texts: DataFrame):
        """Learn from all ``texts`` (text; null is empty)."""
        self.texts = texts.select("text")
        parts = self.texts.mapInArrow(_different_words, "part int, words binary, total long")
        counts = parts.groupBy("part").applyInArrow(_count_different, "total long, different long")
        self.total, self.different = (n or 0 for n in counts.agg(F.sum("total"), F.sum("different")).first())
        self.log_all = float(np.log10(self.total + self.different + 1))


class BlockNgrams:
    """The different n-grams of a block of texts, by order, as rows of word numbers.

    ``keys`` are the hashes of all of them and ``order`` sorts these."""

    def __init__(self, texts: pa.ChunkedArray):
        parts = [_tokens(data, offsets) for _, data, offsets in text_blocks(texts.combine_chunks())]
        self.tokens = np.concatenate([tokens for tokens, _ in parts])
        self.at = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(at) for _, at in parts]))))
        self.words, self.numbers = np.unique(self.tokens, return_inverse=True)
        size, before = len(self.words), self.numbers
        self.rows, self.places, keys = {}, {1: (np.arange(len(self.tokens)), self.numbers)}, [self.words & WORD_BITS]
        for order in (2, 3):
            ends = _ngrams(self.tokens, self.at, order)
            different, place = np.unique(before[ends - 1] * size + self.numbers[ends], return_inverse=True)
            context, last = np.divmod(different, size)
            self.rows[order] = np.column_stack((context if order == 2 else self.rows[2][context], last))
            self.places[order] = ends, place
            before = np.zeros(len(self.tokens), np.int64)
            before[ends] = place
            hashes = sum((self.words[self.rows[order][:, k]] * np.uint64(2 * k + 3) for k in range(order)), np.uint64(order))
            keys.append(mix(hashes) & NGRAM_BITS)
        self.sizes = [len(k) for k in keys]
        self.keys = np.concatenate(keys)
        self.order = np.argsort(self.keys, kind="stable")

    def occurrences(self, learnt: np.ndarray) -> np.ndarray:
        """How often each n-gram occurs in those texts that are learnt."""
        weight = np.repeat(learnt, np.diff(self.at))
        return np.concatenate([np.bincount(place, weight[ends], size)
                               for (ends, place), size in zip(self.places.values(), self.sizes)]).astype(np.int32)


def _split_ngrams(splits: int) -> Callable[[pa.Table], pa.Table]:
    """The n-grams of a block and their occurrences in it, a row for each split."""
    def run(texts: pa.Table) -> pa.Table:
        found = BlockNgrams(texts["text"])
        keys, counts = found.keys[found.order], found.occurrences(np.asarray(texts["learnt"]))[found.order]
        width = (1 << 64) // splits + 1
        edges = [0, *np.searchsorted(keys, np.array([width * k for k in range(1, splits)], np.uint64)).tolist(), len(keys)]
        parts = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
        return pa.table([pa.array([k for k, _ in parts], pa.int32()), pa.array([texts["block"][0].as_py()] * len(parts), pa.int64()),
                         pa.array([packed(np.diff(keys[part], prepend=np.uint64(0))) for _, part in parts], pa.binary()),
                         pa.array([packed(counts[part]) for _, part in parts], pa.binary())], names=["split", "block", "keys", "counts"])
    return run


def _add_up(blocks: pa.Table) -> pa.Table:
    """For each block's n-grams of a split, how often they occur in all blocks."""
    keys = [np.cumsum(unpacked(steps.as_py(), np.uint64)) for steps in blocks["keys"]]
    edges = np.cumsum([len(k) for k in keys])[:-1]
    keys = np.concatenate(keys)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.concatenate(([True], keys[1:] != keys[:-1]))
    sums = np.add.reduceat(np.concatenate([unpacked(c.as_py(), np.int32) for c in blocks["counts"]])[order].astype(np.int64),
                           np.flatnonzero(new))
    totals = np.zeros(len(keys), np.int64)
    totals[order] = sums[np.cumsum(new) - 1]
    return pa.table([blocks["split"], blocks["block"], pa.array([packed(t) for t in np.split(totals, edges)], pa.binary())],
                    names=["split", "block", "totals"])


def _score(log_all: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(texts: pa.Table, counted: pa.Table) -> pa.Table:
        found = BlockNgrams(texts["text"])
        totals = np.zeros(len(found.keys), np.int64)
        totals[found.order] = np.concatenate([unpacked(t.as_py(), np.int64) for t in counted.sort_by("split")["totals"]])
        one, two, three = np.split(totals, np.cumsum(found.sizes)[:-1])
        logs = np.log10(one + 1.0)
        trie = NgramTrie(one, logs - log_all, (found.rows[2], two), (found.rows[3], three))
        gains = np.zeros(len(found.tokens))
        for order in (2, 3):
            ends, places = found.places[order]
            gains[ends] += trie.gains(order, places)
        sums = lambda x: np.add.reduceat(x, found.at[:-1])
        n, base = np.diff(found.at), sums(logs[found.numbers]) - np.diff(found.at) * log_all
        result = pa.table([texts["doc_id"], pa.array(n), pa.array(sums((one > 0)[found.numbers].astype(np.int64))), pa.array(base),
                           pa.array(base + sums(gains))],
                          names=["doc_id", "n_tokens", "n_known", "base_score", "score"])
        return result.filter(texts["asked"])
    return run


def score_texts(docs: DataFrame, model: LanguageModel, learnt: Column | None = None) -> DataFrame:
    """A row per input row: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    ``docs`` needs doc_id and text.  Tokens are words and one end; null and blank
    texts are an end alone.  Scores are log10 probabilities, base_score of the
    words on their own and score by the model.  Repeated rows score alike.  If the
    model's texts are among ``docs``, ``learnt`` may say which they are, so that
    they are read once."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.lit(False) if learnt is None else learnt, F.lit(False)).alias("learnt"), F.lit(True).alias("asked"))
    if learnt is None:
        rows = rows.union(model.texts.select(F.lit(None).cast("long"), "text", F.lit(True), F.lit(False)))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, splits = size // BLOCK_BYTES + 1, size // SPLIT_BYTES + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("long")).repartition(blocks, "block")
    counted = (rows.groupBy("block").applyInArrow(_split_ngrams(splits), "split int, block long, keys binary, counts binary")
               .groupBy("split").applyInArrow(_add_up, "split int, block long, totals binary"))
    scored = rows.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        _score(model.log_all), "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every text of the table ``documents``, learnt from the six sevenths that are not held out."""
    docs = read_table(spark, folder, "documents")
    out = held_out(F.col("doc_id"), 7, 2)
    scored = score_texts(docs, LanguageModel(docs.where(~out)), ~out)
    return scored.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
