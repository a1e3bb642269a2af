import random

from cinder.operators.components import connected_groups
from cinder.operators.graph import fastrp
from cinder.plans import graph


def roots(edges):
    parent = {x: x for e in edges for x in e}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def test_groups_match_union_find(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(1000, 1090)]
    hub = [(5000, i) for i in range(5001, 5200)]
    loose = [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]
    edges = chain + hub + loose + [(7, 7), (9000, 9000)]
    rng.shuffle(edges)
    found = connected_groups(spark.createDataFrame([(b, a) if i % 2 else (a, b) for i, (a, b) in enumerate(edges)] + [(None, 1)],
                                                   "a long, b long"))
    assert {r["node"]: r["root"] for r in found.collect()} == roots(edges)
    assert connected_groups(found.limit(0).toDF("a", "b")).count() == 0


def test_control_groups(spark, tmp_path):
    parties = [(1, "Person"), (2, "Person"), (3, "Person"), (10, "Company"), (11, "Company"), (12, "Company"), (13, "Company"), (20, "Recipient")]
    links = [(1, 10, "HAS_CONTROL", None), (1, 11, "HAS_CONTROL", None), (2, 11, "HAS_CONTROL", None), (2, 12, "HAS_CONTROL", None),
             (2, 12, "HAS_CONTROL", None), (99, 13, "HAS_CONTROL", None), (12, 20, "DONATED", 5.0), (12, 20, "DONATED", float("nan")),
             (10, 20, "DONATED", None), (13, 77, "DONATED", 3.0)]
    spark.createDataFrame(parties, "party_id long, label string").write.parquet(f"{tmp_path}/parties.parquet")
    spark.createDataFrame(links, "src_id long, dst_id long, link_type string, value double").write.parquet(f"{tmp_path}/links.parquet")
    found = sorted(tuple(r) for r in graph.donation_control_groups(spark, str(tmp_path)).collect())
    assert found == [(10, 3, 2, 2, 3, 5.0), (13, 1, 0, 0, 0, 0.0)]


def test_missing_weights_do_not_spread(spark):
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "party_id long")
    edges = spark.createDataFrame([(1, 2, float("nan")), (2, 3, 5.0), (1, 3, None)], "src_id long, dst_id long, weight double")
    found = fastrp(nodes, edges, dim=4, seed=56, iteration_weights=(0.8, 1.0))
    assert all(x == x for r in found.collect() for x in r["embedding"])
