import tracemalloc

import numpy as np
import pyarrow as pa

from cinder.operators.neighbours import _block_top_k, nearest_neighbours


def test_block_search_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    vecs = rng.normal(size=(300, 8))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vecs)]
    rows.append((1000, [0.0] * 8))  # a zero vector takes no part
    df = spark.createDataFrame(rows, "id long, v array<double>")
    got = {(r.id, r["rank"]): r.neighbour_id for r in nearest_neighbours(df, "id", "v", 3).collect()}
    unit = vecs / np.linalg.norm(vecs, axis=1)[:, None]
    sims = unit @ unit.T
    np.fill_diagonal(sims, -np.inf)
    for i in range(300):
        best = np.argsort(-sims[i], kind="stable")[:3]
        assert [got[(i, k + 1)] for k in range(3)] == list(best)
    assert not any(k[0] == 1000 for k in got) and 1000 not in got.values()


def test_a_pair_of_large_blocks_needs_little_memory():
    rng = np.random.default_rng(2)
    vecs = rng.normal(size=(6000, 4))
    vecs[50:90] = vecs[50]  # ties go to the smaller id
    ids, twice = np.arange(6000), np.tile(vecs, (2, 1))
    zeros = np.zeros(12000, np.int32)
    table = pa.table({"id": np.tile(ids, 2), "vec": pa.array(list(twice)), "norm": np.linalg.norm(twice, axis=1),
                      "side": np.repeat([0, 1], 6000), "qb": zeros, "cb": zeros})
    tracemalloc.start()
    found = _block_top_k(2)(table).to_pandas()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6  # all scores at once take 288 MB
    assert len(found) == 12000 and (found["id"] != found["neighbour_id"]).all()
    assert found[found["id"] == 70]["neighbour_id"].tolist() == [50, 51]
    unit = vecs / np.linalg.norm(vecs, axis=1)[:, None]
    for i in (0, 999, 5999):
        scores = unit @ unit[i]
        scores[i] = -np.inf
        assert found[found["id"] == i]["neighbour_id"].tolist() == np.argsort(-scores)[:2].tolist()
