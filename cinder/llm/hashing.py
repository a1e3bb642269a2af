"""Vectorised word and shingle hashing of whole Arrow text columns.

Words are runs of bytes other than space and tab to carriage return, with A-Z
lower-cased.  A word's 64-bit hash is a polynomial over its bytes; prefix sums
give the hashes of all words of a block of text at once, so no Python object is
made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_EXACT_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
# For ``split_marks``: 0 other bytes, 1 ASCII letters, 2 ASCII marks and digits but the apostrophe.
_KIND = np.zeros(256, np.uint8)
_KIND[33:127] = 2
_KIND[39] = 0
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers 0 to ``size`` of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) <= size:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(size + 1, 1 << 20), base)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


class SpanHashes:
    """64-bit hashes of any spans of a byte array, equal for equal bytes."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _power_tables(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_EXACT_BYTE[data] * power[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def text_blocks(texts: pa.Array, size: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of about ``size`` bytes, whole rows each:
    (first row, bytes, row offsets).  Null texts are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray,
          split_marks: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of a block, the word offsets of its rows, and each word's first byte and end.

    With ``split_marks``, words are also cut between an ASCII letter and an ASCII mark or digit."""
    size = len(data)
    if not size:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), np.zeros(len(offsets), np.int64), none, none
    space = _SPACE[data]
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    if split_marks:
        kind = _KIND[data]
        edge[1:-1] |= (kind[1:] | kind[:-1]) == 3
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(after & ~space) + 1
    power, inverse = _power_tables(size)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[:size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, offsets), starts, ends


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """For each row its number and its sorted distinct hashes of ``width`` consecutive words.

    Fewer words make one shingle of the whole text; no words make none."""
    weights = [np.uint64(pow(0xD6E8FEB86659FD93, k, 1 << 64)) for k in range(width)]
    for first, data, offsets in text_blocks(texts):
        hashes, at, _, _ = words(data, offsets)
        whole = max(0, len(hashes) - width + 1)
        rolled = np.zeros(whole, np.uint64)
        for k, weight in enumerate(weights):
            rolled += hashes[k: k + whole] * weight
        rolled = mix(rolled)
        for row, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
            if b - a >= width:
                one = np.sort(rolled[a: b - width + 1])
                yield first + row, one[np.concatenate(([True], one[1:] != one[:-1]))]
            elif b > a:
                whole_text = sum(int(h) * int(w) for h, w in zip(hashes[a:b], weights)) + (b - a)
                yield first + row, mix(np.array([whole_text % (1 << 64)], np.uint64))
            else:
                yield first + row, np.zeros(0, np.uint64)


class KeyCounts:
    """Counts of 64-bit keys, merged now and then; ``merge`` brings them up to date.

    With ``most``, only about so many keys are kept, the most frequent ones; keys
    that were left out for a time count too little."""

    def __init__(self, most: int | None = None) -> None:
        self.most = most
        self.keys, self.counts, self.waiting, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0

    def add(self, keys: np.ndarray) -> None:
        self.waiting.append(keys)
        self.size += len(keys)
        if self.size > 1_000_000:
            self.merge()

    def merge(self) -> KeyCounts:
        fresh, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.waiting]), return_counts=True)
        keys = np.concatenate((self.keys, fresh))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], np.concatenate((self.counts, n))[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)])
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if self.most and len(self.keys) > self.most:
            least = np.partition(self.counts, -self.most)[-self.most]
            keep = self.counts > least if least == 1 else self.counts >= least
            self.keys, self.counts = self.keys[keep], self.counts[keep]
        self.waiting, self.size = [], 0
        return self
