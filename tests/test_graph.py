from cinder.plans import graph
from oracle import assert_matches


def test_donations_by_controller(spark, sf001):
    assert_matches(graph.donations_by_controller(spark, sf001), sf001, graph.DONATIONS_BY_CONTROLLER_SQL)


def test_parallel_controls_count_once_and_missing_values_as_zero(spark, tmp_path):
    parties = [(1, "Person", "P"), (2, "Person", None), (3, "Company", "C"), (4, "Company", "D"), (5, "Recipient", "R")]
    links = [(1, 3, "HAS_CONTROL", None), (1, 3, "HAS_CONTROL", None), (1, 4, "HAS_CONTROL", None), (2, 4, "HAS_CONTROL", None),
             (3, 5, "DONATED", 10.0), (3, 5, "DONATED", None), (4, 5, "DONATED", float("nan")), (4, 5, "DONATED", 2.0),
             (4, 9, "DONATED", 7.0), (9, 3, "HAS_CONTROL", None)]
    spark.createDataFrame(parties, "party_id long, label string, name string").write.parquet(f"{tmp_path}/parties.parquet")
    spark.createDataFrame(links, "src_id long, dst_id long, link_type string, value double").write.parquet(f"{tmp_path}/links.parquet")
    got = sorted(tuple(r) for r in graph.donations_by_controller(spark, str(tmp_path)).collect())
    assert got == [(1, "P", 5, "R", 2, 4, 12.0), (2, None, 5, "R", 1, 2, 2.0)]
