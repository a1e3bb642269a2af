"""A compact n-gram trie with smoothed probabilities.

An n-gram's key is its context's number times the number of words plus its last
word, so the successors of a context are neighbours and the keys rise.  Rising
keys are stored by Elias-Fano: their low bits in an array, their high bits as
a unary bit vector.  Looking up many n-grams at once takes a fixed number of
array operations.
"""

from __future__ import annotations

import numpy as np

#: Log probabilities are stored in steps of this size, as 16-bit integers.
STEP = 1 / 2048
BLOCK = 8  # 64-bit words for which one count of zeros is stored


def quantise(values: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(np.asarray(values) / STEP), -32768, 32767).astype(np.int16)


def encode_rising(keys: np.ndarray, universe: int) -> dict[str, np.ndarray]:
    """Elias-Fano form of strictly rising keys below ``universe``."""
    low_bits = min(32, max(0, int(universe // max(len(keys), 1)).bit_length() - 1))
    buckets = (universe >> low_bits) + 2
    bits = np.zeros(-(-(len(keys) + buckets) // (64 * BLOCK)) * 64 * BLOCK, np.uint8)
    bits[(keys >> low_bits) + np.arange(len(keys))] = 1
    high = np.packbits(bits, bitorder="little").view(np.uint64)
    zeros = 64 * BLOCK - np.bitwise_count(high).reshape(-1, BLOCK).sum(axis=1, dtype=np.int64)
    kind = np.uint8 if low_bits <= 8 else np.uint16 if low_bits <= 16 else np.uint32
    return {"low": (keys & ((1 << low_bits) - 1)).astype(kind), "high": high,
            "zeros": np.concatenate(([0], np.cumsum(zeros)))[:-1], "low_bits": np.array([low_bits])}


def _select_zero(form: dict[str, np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """Positions of the zeros with the given numbers (from 0) in the high bits."""
    block = np.searchsorted(form["zeros"], wanted, "right") - 1
    left = wanted - form["zeros"][block]
    word = block * BLOCK
    for _ in range(BLOCK - 1):
        free = 64 - np.bitwise_count(form["high"][word]).astype(np.int64)
        skip = left >= free
        left -= np.where(skip, free, 0)
        word += skip
    rest, at = ~form["high"][word], np.zeros(len(word), np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        part = np.bitwise_count(rest & np.uint64((1 << width) - 1)).astype(np.int64)
        skip = left >= part
        left -= np.where(skip, part, 0)
        at += np.where(skip, width, 0)
        rest = np.where(skip, rest >> np.uint64(width), rest)
    return word * 64 + at


def find_rising(form: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Position of each key in an encoded sequence, or -1."""
    if not len(form["low"]) or not len(keys):
        return np.full(len(keys), -1, np.int64)
    low_bits = int(form["low_bits"][0])
    bucket, low = keys >> low_bits, keys & ((1 << low_bits) - 1)
    start = np.where(bucket > 0, _select_zero(form, np.maximum(bucket - 1, 0)) - bucket + 1, 0)
    end = _select_zero(form, bucket) - bucket
    first, last = start, end  # the successor of the low part within its bucket
    for _ in range(int((end - start).max()).bit_length()):
        middle = (first + last) // 2
        less = (first < last) & (form["low"][np.minimum(middle, len(form["low"]) - 1)] < low)
        first, last = np.where(less, middle + 1, first), np.where(less | (first >= last), last, middle)
    at = np.minimum(first, len(form["low"]) - 1)
    return np.where((first < end) & (form["low"][at] == low), first, -1)


class NgramTrie:
    """Smoothed probabilities of n-grams of up to three words.

    ``counts`` are those of the words and ``one`` their log10 probabilities on
    their own.  ``pairs`` and ``triples`` are n-grams (rows of word numbers in
    rising order, with counts); the last two words of a triple must be a pair.
    The probability after a shorter context counts like ``prior`` occurrences, so
    those of all words after a context sum to one, up to rounding.  It follows from
    the counts of an n-gram and its context alone: a trie of some of a corpus's
    n-grams gives them the same probabilities as one of all.
    """

    def __init__(self, counts: np.ndarray, one: np.ndarray, pairs: tuple[np.ndarray, np.ndarray],
                 triples: tuple[np.ndarray, np.ndarray], prior: float = 4.0):
        size, (two, n2), (three, n3) = len(counts), pairs, triples
        level = encode_rising(two[:, 0] * size + two[:, 1], size * size + 1)
        p2 = (n2 + prior * 10 ** one[two[:, 1]]) / (counts[two[:, 0]] + prior)
        context = find_rising(level, three[:, 0] * size + three[:, 1])
        lower = p2[find_rising(level, three[:, 1] * size + three[:, 2])]
        p3 = (n3 + prior * lower) / (n2[context] + prior)
        self.steps = {2: quantise(np.log10(p2) - one[two[:, 1]]), 3: quantise(np.log10(p3 / lower))}

    def gains(self, order: int, places: np.ndarray) -> np.ndarray:
        """What the first word of n-grams of ``order`` words, given by their places, adds to the log10 probability of the last."""
        return self.steps[order][places] * STEP
