import datetime as dt
import json

import numpy as np

from cinder.operators.messages import response_strings
from cinder.operators.profile import distribution_distance


def test_distance_of_distributions(spark):
    rng = np.random.default_rng(2)
    sides = [rng.integers(0, 20, 500) / 3, rng.integers(5, 30, 300) / 3]  # many ties
    tables = [spark.createDataFrame([(float(v), 1.0, None) for v in s] + [(float("nan"), 1.0, None), (None, 1.0, None)],
                                    "v double, same double, none double") for s in sides]
    at = np.unique(np.concatenate(sides))
    expected = max(abs((sides[0] <= x).mean() - (sides[1] <= x).mean()) for x in at)
    for left, right in (tables, tables[::-1]):
        found = {r["column"]: r for r in distribution_distance(left, right, ["v", "same", "none"]).collect()}
        assert abs(found["v"]["distance"] - expected) < 1e-12
        assert found["same"]["distance"] == 0 and found["none"]["distance"] is None
        assert found["v"]["left_missing"] == 2 and found["none"]["left_count"] == 0
    assert distribution_distance(tables[0].limit(0), tables[1], ["v"]).first()["distance"] is None


def test_strings_of_a_table_response(spark):
    # Made-up entries, some of them broken.
    entries = [{"row": {"columns": [5, "k", "a \"b\""]}}, {"row": {"columns": [6, "k"]}}, {"row": {"columns": [7, "k", 3]}},
               {"row": {"columns": [None, None, ""]}}, {"row": None, "finalMessage": "Limit Reached"}, {"row": {"columns": [8, "k", None]}}, []]
    values = [json.dumps(e) for e in entries] + ["{", None, ""]
    found = response_strings(spark.createDataFrame([(v,) for v in values], "value string"), 2).collect()
    assert {tuple(r) for r in found} == {(5, 'a "b"'), (None, "")}
