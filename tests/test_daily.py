import datetime as dt

import numpy as np

from cinder.operators.prefix import dense_sequence
from cinder.streaming.daily import learn_by_day
from cinder.streaming.online import standardize_running


def made_up_days():
    rng = np.random.default_rng(3)
    rows = []
    for day in range(6):
        for _ in range(40):
            y = int(rng.random() < 0.4)
            rows.append((dt.date(2026, 3, 2 + day), y, {"a": float(rng.normal(2 * y, 1)), "b": float(rng.normal()), "same": 123.45}))
    rows[5][2].pop("b")  # an absent feature counts 0
    return rows


def plain_learner(rows, names, rate=0.01):
    """The same rule with all records of the past at hand."""
    x = np.array([[r[2].get(n, 0.0) for n in names] for r in rows])
    y, days = np.array([r[1] for r in rows]), np.array([r[0].toordinal() for r in rows])
    w, b, predictions, found = np.zeros(len(names)), 0.0, [], []

    def scaled(now, past):
        if not len(past):
            return np.zeros_like(now)
        equal = past.min(axis=0) == past.max(axis=0)
        return np.where(equal, 0.0, (now - past.mean(axis=0)) / np.where(equal, 1.0, past.std(axis=0)))

    for day in np.unique(days):
        now = days == day
        guess = 1 / (1 + np.exp(-(scaled(x[now], x[days < day]) @ w + b))) > 0.5
        predictions += zip(guess, y[now])
        true = [p for p, label in predictions if label == 1]
        false = [p for p, label in predictions if label == 0]
        auc = (np.mean(true) + 1 - np.mean(false)) / 2 if true and false else None
        found.append((dt.date.fromordinal(int(day)), int(now.sum()), int(y[now].sum()), int((guess & (y[now] == 1)).sum()),
                      int((guess & (y[now] == 0)).sum()), auc))
        z = scaled(x[now], x[days <= day])
        error = 1 / (1 + np.exp(-(z @ w + b))) - y[now]
        w, b = w - rate * (error[:, None] * z).mean(axis=0), b - rate * error.mean()
    return found


def check(found, expected):
    found = sorted(tuple(r) for r in found.collect())
    assert [r[:5] for r in found] == [r[:5] for r in expected]
    assert all(abs(a[5] - b[5]) < 1e-12 for a, b in zip(found, expected))


def test_daily_learning_matches_a_plain_learner_and_continues(spark, tmp_path):
    rows, names = made_up_days(), ["a", "b", "same"]
    examples = spark.createDataFrame(rows, "day date, y int, x map<string,double>")
    expected = plain_learner(rows, names)
    path = f"{tmp_path}/days"
    learn_by_day(examples.where("day < '2026-03-05'"), names, path)
    check(learn_by_day(examples, names, path), expected)  # continues with the fourth day
    check(learn_by_day(examples, names, path), expected)  # nothing new
    check(learn_by_day(examples, names, path, restart=dt.date(2026, 3, 4)), expected)
    assert learn_by_day(examples.limit(0), names, f"{tmp_path}/none").count() == 0


def test_equal_values_have_no_deviation(spark):
    values = [123.45, 123.45, 123.45, 124.0, 123.45]
    examples = dense_sequence(spark.createDataFrame([(i, {"f": v}) for i, v in enumerate(values)], "i long, x map<string,double>"), ["i"])
    z = [r["z"] for r in standardize_running(examples, ["f"]).orderBy("seq").collect()]
    earlier = np.array(values[:4])
    assert z[:4] == [0.0] * 4 and abs(z[4] - (123.45 - earlier.mean()) / earlier.std()) < 1e-9
