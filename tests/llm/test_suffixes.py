"""Removal of repeated passages against brute force on made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from cinder.llm import suffixes
from cinder.llm.suffixes import multikey_sort, remove_repeated_passages


def made_up_texts():
    rng = random.Random(2)
    make = lambda n, letters="abcdefghij é": "".join(rng.choice(letters) for _ in range(n))
    passage, other = make(60), make(35)
    texts = [make(rng.randint(0, 30)) + rng.choice([passage, other, passage[:40], other + passage[20:]]) + make(rng.randint(0, 30))
             for _ in range(60)]
    texts += [make(rng.randint(0, 60), "ab") for _ in range(20)] + [make(50)] * 4
    return texts + [None, "", "x", "ab " * 400, "z" * 19, "z" * 20, "q" * 21, passage + "\0" + passage, make(3000)]


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i: i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = np.zeros(len(d) + 2, bool)
        for i in range(len(d) - length + 1):
            if count[d[i: i + length]] > 1:
                gone[i + 1: i + length + 1] = True
        yield len(d), int((gone[1:] & ~gone[:-1]).sum()), bytes(np.frombuffer(d, np.uint8)[~gone[1:-1]])


@pytest.mark.parametrize("partition_bytes", [1 << 24, 2000])
def test_passages_match_brute_force(spark, monkeypatch, partition_bytes):
    monkeypatch.setattr(suffixes, "PARTITION_BYTES", partition_bytes)
    monkeypatch.setattr(suffixes, "PIECE", 1000)
    texts = made_up_texts()
    rows = [(None if i == 5 else i // 2, t, "x", i) for i, t in enumerate(texts)]  # ids are repeated, one is null
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, row string, lo long"), 20)
    found = Counter((r["doc_id"], r["n_bytes"], len(r["spans"]), bytes(r["kept"])) for r in found.collect())
    assert found == Counter((r[0], *b) for r, b in zip(rows, brute_force(texts, 20)))


def test_no_texts(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_are_sorted():
    matrix = np.random.default_rng(3).integers(0, 2, (500, 16)).astype(np.uint8)
    matrix[:, :6] = 7
    order, common = multikey_sort(matrix)
    rows = [bytes(matrix[i]) for i in order]
    assert rows == sorted(rows)
    for a, b, shared in zip(rows, rows[1:], common[1:]):
        assert shared == next((i for i in range(16) if a[i] != b[i]), 16)
