"""Pack tokenized documents into training sequences, best two fit.

Each sequence is filled greedily with the longest piece that still fits.  When
nothing fits any more, its smallest piece is exchanged for two unpacked pieces
if these fill the gap that it leaves more tightly.

Only lengths decide, so pieces are dealt at random into groups of bounded size
which are packed independently; a group wastes at most its last few sequences.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cinder.llm.hashing import text_blocks, words
from cinder.llm.storage import stored
from cinder.session import read_table

SEQUENCE_TOKENS, END_ID = 4096, 1
GROUP_PIECES = 20_000


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that drops white space and ignores case.

    Such a tokenizer never joins words, so each distinct word is tokenized once
    and texts are put together from the ids of their words.  Words of the letters
    a to z alone need none of the tokenizer's steps before its merges."""

    def __init__(self, content: bytes, cached_words: int = 1_000_000):
        self.model = Tokenizer.from_buffer(content)
        self.merges = Tokenizer(self.model.model)
        self.merges.pre_tokenizer = ByteLevel(add_prefix_space=False, trim_offsets=False, use_regex=False)
        self.special = [t.content.encode() for t in self.model.get_added_tokens_decoder().values()]
        self.cached_words = cached_words
        self._clear()

    def _clear(self) -> None:
        self.keys, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode(self, words: list[str]) -> list[list[int]]:
        """Ids of each word, made in parts because the tokenizer's own results take much memory."""
        found: list[list[int]] = [[]] * len(words)
        plain = [w.isascii() and w.isalpha() for w in words]
        for model, kind in ((self.merges, True), (self.model, False)):
            places = [i for i, p in enumerate(plain) if p is kind]
            for i in range(0, len(places), 5000):
                part = places[i: i + 5000]
                texts = [words[k].lower() if kind else words[k] for k in part]
                for k, e in zip(part, model.encode_batch_fast(texts, add_special_tokens=False)):
                    found[k] = e.ids
        return found

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        found = self._encode(texts)
        sizes = np.array([len(x) for x in found], np.int64)
        at = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], np.uint32)])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.at = np.concatenate([self.at, at])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; a null text has none."""
        for _, data, offsets in text_blocks(texts):
            if len(self.keys) > self.cached_words:
                self._clear()
            keys, rows, starts, ends = words(data, offsets, split_marks=True)
            raw = data.tobytes()
            fresh, first, places = np.unique(keys, return_index=True, return_inverse=True)
            where = np.searchsorted(self.keys, fresh)
            missing = np.append(self.keys, np.uint64(0))[where] != fresh
            missing |= where == len(self.keys)
            if missing.any():
                spans = zip(starts[first[missing]].tolist(), ends[first[missing]].tolist())
                self._learn(fresh[missing], [raw[a:b].decode() for a, b in spans])
                where = np.searchsorted(self.keys, fresh)
            where = where[places]
            if not any(s in raw for s in self.special):
                raw = None
            sizes = self.sizes[where]
            ends = np.cumsum(sizes)
            total = int(ends[-1]) if len(ends) else 0
            ids = self.ids[np.repeat(self.at[where] - (ends - sizes), sizes) + np.arange(total)]
            bounds = np.concatenate(([0], ends))[rows].tolist()
            for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                if raw is not None and any(s in (text := raw[offsets[row]: offsets[row + 1]]) for s in self.special):
                    yield np.array(self.model.encode(text.decode(), add_special_tokens=False).ids, np.uint32)
                else:
                    yield ids[a:b]


@lru_cache(maxsize=1)
def _word_tokenizer(content: bytes) -> WordTokenizer:
    """The tokenizer of this Python process, with the words that earlier tasks have met."""
    return WordTokenizer(content)


def _pieces(tokenizer: bytes, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task per core; the tokenizer's own threads would only hold memory after it.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = _word_tokenizer(tokenizer)
        row = 0
        for batch in batches:
            out: list[list] = [[], [], [], [], []]
            size = 0
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                ids = np.append(ids, np.uint32(END_ID))
                row += 1
                for piece, start in enumerate(range(0, len(ids), limit)):
                    for column, value in zip(out, (doc_id, row, piece, start, ids[start: start + limit].tobytes())):
                        column.append(value)
                size += len(ids)
                if size > 4_000_000:
                    yield _piece_batch(out)
                    out, size = [[], [], [], [], []], 0
            yield _piece_batch(out)
    return run


def _piece_batch(columns: list[list]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=["doc_id", "row", "piece", "start", "ids"])


def token_pieces(docs: DataFrame, tokenizer_file: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut tokenized documents into pieces of at most ``limit`` tokens.

    Returns doc_id, row (the row's number in its partition), piece (from 0),
    start (tokens before it) and ids (little-endian unsigned 32-bit).  Every
    document ends with the end id; a null or blank text is that id alone.
    """
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pieces(content, limit),
        "doc_id long, row long, piece int, start long, ids binary")


def best_two_fit(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length (1 to ``limit``)."""
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=limit + 1)
    next_at = np.cumsum(left) - left
    sizes = np.arange(limit + 1)
    fits = np.maximum.accumulate(np.where(left > 0, sizes, 0))  # the longest piece left of at most that length
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(size: int) -> None:
        left[size] -= 1
        if not left[size]:
            end = size + int(np.argmax(fits[size:] != size)) if fits[-1] != size else limit + 1
            fits[size:end] = fits[size - 1]

    def put_back(size: int) -> None:
        left[size] += 1
        if left[size] == 1:
            np.maximum(fits[size:], size, out=fits[size:])

    number, remaining = 0, len(lengths)
    while remaining:
        chosen, gap = [], limit
        while size := int(fits[gap]):
            chosen.append(size)
            take(size)
            gap -= size
        if gap and len(chosen) > 1 and fits[limit]:
            least = chosen[-1]
            room = gap + least
            firsts = np.flatnonzero(left[: room]).astype(np.int64)
            seconds = fits[room - firsts]
            usable = (seconds > 0) & ((seconds != firsts) | (left[firsts] > 1))
            sums = np.where(usable, firsts + seconds, 0)
            if len(sums) and sums.max() > least:
                best = int(np.argmax(sums))
                put_back(chosen.pop())
                for size in (int(firsts[best]), int(seconds[best])):
                    chosen.append(size)
                    take(size)
        at = 0
        for size in chosen:
            item = order[next_at[size]]
            next_at[size] += 1
            sequence[item], offset[item] = number, at
            at += size
        remaining -= len(chosen)
        number += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, limit: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place pieces (doc_id, row, piece, length; others are kept) in sequences.

    Adds sequence_id and offset, and drops row.  Pieces of a sequence leave no
    gap between them.  ``pieces`` is read twice, so it should be a written table.
    """
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    schema = pieces.drop("row").schema.add("sequence_id", "long").add("offset", "long")

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "row"], kind="stable")
        sequence, offset = best_two_fit(rows["length"].to_numpy(np.int64), limit)
        return rows.assign(sequence_id=key[0] + sequence * groups, offset=offset)[schema.names]

    group = F.pmod(F.xxhash64("doc_id", "piece", "row"), F.lit(groups)).alias("group")
    return pieces.groupBy(group).applyInPandas(pack, schema)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all pieces of the whole table ``documents`` in sequences of 4096 tokens."""
    return packed_digests(read_table(spark, folder, "documents"))


def packed_digests(docs: DataFrame) -> DataFrame:
    """Places of the pieces of ``docs``, with a checksum in place of their ids."""
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = pieces.select("doc_id", "row", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                           F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(stored(pieces, "pieces"))
