"""Language identification with bitmask filters of n-grams.

For each language the common n-grams of its texts go into a Bloom filter.  The
filters are sliced by bit: slot s of all filters is one 64-bit mask, so looking
an n-gram up returns all languages that have it.  A text's language is the one
that has most of its n-grams, after taking off the hits that the filter's
false positives explain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.hashing import mix, text_blocks
from cinder.llm.quality import held_out
from cinder.session import read_table

#: N-grams are four bytes of lower-cased text in which every ASCII mark, digit and white space is a blank.
#: A language's filter has those with at least this share of its n-grams, so at most 50,000, but none
#: that another language uses this many times as often: foreign passages bring those in.
COMMON_SHARE, FOREIGN = 2e-5, 10
SLOTS, PROBES, UNKNOWN = 1 << 19, 2, "und"
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_PLAIN = np.full(256, 32, np.uint32)
_PLAIN[97:123] = np.arange(97, 123)
_PLAIN[65:91] = np.arange(97, 123)
_PLAIN[128:] = np.arange(128, 256)


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of a block that don't begin with a blank, and their offsets by row."""
    plain = _PLAIN[data]
    last = max(0, len(plain) - 3)
    grams = plain[:last] | plain[1: last + 1] << 8 | plain[2: last + 2] << 16 | plain[3: last + 3] << 24
    keep = plain[:last] != 32
    for back in (1, 2, 3):  # not across texts
        ends = offsets[1:] - back
        keep[ends[(ends >= 0) & (ends < last)]] = False
    return grams[keep], np.concatenate(([0], np.cumsum(keep)))[np.minimum(offsets, last)]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams with their counts for each language, where they reach half the common share of a partition;
    the row with a null n-gram has the number of all."""
    counts: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        for lang in set(langs):
            for _, data, offsets in text_blocks(batch["text"].filter(pa.array(langs == lang)), 1 << 22):
                found, n = np.unique(_grams(data, offsets)[0], return_counts=True)
                keys, sums = counts.get(lang, (np.zeros(0, np.uint32), np.zeros(0, np.int64)))
                both, where = np.unique(np.concatenate((keys, found)), return_inverse=True)
                counts[lang] = both, np.bincount(where, np.concatenate((sums, n)), len(both)).astype(np.int64)
    for lang, (keys, sums) in counts.items():
        common = sums >= COMMON_SHARE / 2 * sums.sum()
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * (int(common.sum()) + 1)), pa.array([None, *keys[common].tolist()], pa.int64()),
             pa.array([int(sums.sum()), *sums[common].tolist()], pa.int64())], names=["lang", "gram", "n"])


class LanguageFilters:
    """Bit-sliced Bloom filters: bit b of slot s says whether language b's filter has s set."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.names = sorted(grams)
        self.masks = np.zeros((-(-len(self.names) // 64), SLOTS), np.uint64)
        for bit, name in enumerate(self.names):
            for slots in self._slots(grams[name].astype(np.uint32)):
                self.masks[bit // 64, slots] |= np.uint64(1 << bit % 64)
        full = [np.count_nonzero(self.masks[b // 64] >> np.uint64(b % 64) & np.uint64(1)) for b in range(len(self.names))]
        self.false_share = (np.array(full) / SLOTS) ** PROBES

    def _slots(self, grams: np.ndarray) -> list[np.ndarray]:
        scrambled = mix(grams.astype(np.uint64) + np.uint64(1))
        return [(scrambled >> np.uint64(32 * p) & np.uint64(SLOTS - 1)).astype(np.int64) for p in range(PROBES)]

    def shares(self, grams: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Corrected share of each text's n-grams that each language has (texts by languages)."""
        slots, hits = self._slots(grams), []
        for word in self.masks:
            mask = word[slots[0]] & word[slots[1]]
            for bit in range(min(64, len(self.names) - len(hits))):
                sums = np.concatenate(([0], np.cumsum(mask >> np.uint64(bit) & np.uint64(1))))
                hits.append(np.diff(sums[at].astype(np.int64)))
        share = np.array(hits).T / np.maximum(np.diff(at), 1)[:, None]
        return np.clip((share - self.false_share) / (1 - self.false_share), 0, 1)


def train_filters(texts: DataFrame) -> LanguageFilters:
    """Learn filters from all ``texts`` (text, lang); rows without either teach nothing."""
    counts = (texts.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
              .mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = F.broadcast(counts.where("gram IS NULL").select("lang", F.col("n").alias("total")))
    common = counts.where("gram IS NOT NULL").join(totals, "lang").where(F.col("n") >= COMMON_SHARE * F.col("total"))
    found = common.select("lang", "gram", (F.col("n") / F.col("total")).alias("share")).toPandas()
    found = found[found["share"] * FOREIGN >= found.groupby("gram")["share"].transform("max")]
    return LanguageFilters({lang: rows["gram"].to_numpy() for lang, rows in found.groupby("lang")})


def _identify(shared: object) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = shared.value
        for batch in batches:
            langs, scores = [], []
            for _, data, offsets in text_blocks(batch["text"]):
                letters = np.diff(np.concatenate(([0], np.cumsum(_LETTER[data])))[offsets]) > 0
                for row in np.flatnonzero(~letters):
                    letters[row] = any(map(str.isalpha, data[offsets[row]: offsets[row + 1]].tobytes().decode()))
                if not filters.names:
                    letters[:] = False
                shares = filters.shares(*_grams(data, offsets)) if filters.names else np.zeros((len(letters), 1))
                best = shares.argmax(axis=1)
                sums = np.maximum(shares.sum(axis=1), 1e-12)
                langs += [filters.names[b] if known else UNKNOWN for b, known in zip(best, letters)]
                scores += np.where(letters, shares.max(axis=1) / sums, 0.0).tolist()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """A row per input row: doc_id, lang_pred and score, the language's part of all languages' shares.

    ``docs`` needs doc_id and text.  Null texts and texts without a letter are
    ``und`` with score 0, as is everything if no language was learnt.  Texts
    without a known n-gram get the first language by name, also with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)  # 4 MB for every 64 languages
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _identify(shared), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text of the table ``documents``, learnt from the three quarters that are not held out."""
    docs = read_table(spark, folder, "documents")
    out = held_out(F.col("doc_id"), 4, 2)
    found = identify_languages(docs, train_filters(docs.where(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")
