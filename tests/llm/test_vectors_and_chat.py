"""Vector operators against brute force, and the chat format's round trip."""

import hashlib

import numpy as np

from cinder.llm import hnsw
from cinder.llm.chat import conversation_digests, format_conversations
from cinder.llm.hnsw import nearest_neighbours
from cinder.llm.ngram_trie import encode_rising, find_rising
from cinder.llm.nn_descent import near_duplicate_vectors

ODD = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0, None] * 8), (9005, [1.0])]


def made_up_vectors():
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((60, 16))
    rows = np.repeat(centres, 10, axis=0) + 0.05 * rng.standard_normal((600, 16))
    rows[100:130] = rows[100]  # exact copies
    return rows


def table(spark, rows):
    data = [(i, v.tolist()) for i, v in enumerate(rows)] + (ODD if len(rows) else [])
    return spark.createDataFrame(data, "vec_id long, embedding array<double>")


def test_linked_vectors_match_brute_force(spark):
    rows = made_up_vectors()
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = near_duplicate_vectors(table(spark, rows)).toPandas().set_index("vec_id")
    assert (found.loc[range(600), "n_links"].to_numpy() == links).all()
    assert (found.loc[9001:9005, "n_links"] == 0).all() and found.loc[9001:9005, "kept"].all() and len(found) == 605


def test_every_query_meets_every_shard(spark, monkeypatch):
    monkeypatch.setattr(hnsw, "SHARD_VECTORS", 150)
    monkeypatch.setattr(hnsw, "QUERY_BLOCK", 20)
    rows = made_up_vectors()[130:430]
    found = nearest_neighbours(table(spark, rows), "vec_id % 5 = 0", 3).toPandas()
    assert len(found) == 60 * 3 and not found.duplicated(["query_id", "vec_id"]).any()
    distances = np.sqrt(((rows[::5, None] - rows[None]) ** 2).sum(axis=2))
    distances[np.arange(60), np.arange(0, 300, 5)] = np.inf
    exact = np.sort(distances, axis=1)[:, :3].ravel()
    assert np.isclose(found.sort_values(["query_id", "rank"])["score"], exact).mean() >= 0.9


def test_nearest_vectors(spark):
    rows = made_up_vectors()
    found = nearest_neighbours(table(spark, rows), "vec_id % 100 = 0", 5).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        distance = np.sqrt(((rows - rows[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        true = np.lexsort((np.arange(600), distance))[:5]
        part = part.sort_values("rank")
        hits += len(set(true) & set(part["vec_id"]))
        np.testing.assert_allclose(part["score"], distance[part["vec_id"]], atol=1e-12)
    assert hits >= 0.9 * 30 and len(found) == 30


def test_no_vectors(spark):
    assert near_duplicate_vectors(table(spark, [])).count() == 0
    assert nearest_neighbours(table(spark, []), "true").count() == 0


def test_rising_keys_are_found():
    rng = np.random.default_rng(0)
    for size, universe in ((0, 9), (1, 5), (5000, 6000), (3000, 10**11)):
        keys = np.unique(rng.integers(0, universe, size))
        asked = np.concatenate((keys, rng.integers(0, universe, 500)))
        place = {int(k): i for i, k in enumerate(keys)}
        assert find_rising(encode_rising(keys, universe), asked).tolist() == [place.get(int(a), -1) for a in asked]


def test_conversations_read_back(spark):
    # Made-up turns, some with control strings of the format.
    turns = [(1, 0, "system", "<<SYS>> \\a"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "a\\\\b</s>"),
             (2, 0, "assistant", "first"), (2, 1, "tool<s>", None), (3, 0, "user", "x" * 100_000), (None, None, None, None)]
    data = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in conversation_digests(data).collect()}
    for conv in (1, 2, 3, None):
        own = [t for t in turns if t[0] == conv]
        text = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        learned = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert found[conv]["turns_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert found[conv]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert {c: r["valid_order"] for c, r in found.items()} == {1: True, 2: False, 3: True, None: False}
    assert format_conversations(data.limit(0)).count() == 0
