"""Learning day by day: every record of a day is predicted by the model of the
days before, then the whole day is learnt at once.

What a day adds to a feature's moments can be merged, so one aggregation finds
it for all days.  The step of a day is one more aggregation over its records.
Only numbers per feature reach the driver, and they are kept for each day, so a
run continues after the last stored day, and repeating a day changes nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinder.session import cut_lineage
from cinder.streaming.batches import earlier_batches, write_batch

EPOCH = dt.date(1970, 1, 1)
DAY_SCHEMA = ("day date, records bigint, frauds bigint, true_positives bigint, false_positives bigint, auc double, state string")


@dataclass
class Moments:
    """Count, mean, squared deviations and limits of a feature."""

    n: int = 0
    mean: float = 0.0
    squares: float = 0.0
    least: float = math.inf
    most: float = -math.inf

    def merged(self, other: Moments) -> Moments:
        if not self.n or not other.n:
            return other if other.n else self
        n, apart = self.n + other.n, other.mean - self.mean
        return Moments(n, self.mean + apart * other.n / n, self.squares + other.squares + apart * apart * self.n * other.n / n,
                       min(self.least, other.least), max(self.most, other.most))

    def deviation(self) -> float:
        """Population standard deviation; 0 if all values so far are equal."""
        return math.sqrt(self.squares / self.n) if self.n and self.least < self.most else 0.0


def _numbers(values: list[float]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<double>")


def _scaled(x: Column, moments: list[Moments]) -> Column:
    """Features in standard deviations from their means; 0 where there is no deviation."""
    moved = F.zip_with(x, _numbers([m.mean for m in moments]), lambda value, mean: value - mean)
    return F.zip_with(moved, _numbers([m.deviation() for m in moments]), lambda d, sd: F.when(sd > 0, d / sd).otherwise(F.lit(0.0)))


@dataclass
class Model:
    """Weights, moments by feature, and how all predictions so far turned out."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = 0.0
    moments: dict[str, Moments] = field(default_factory=dict)
    outcomes: list[int] = field(default_factory=lambda: [0, 0, 0, 0])  # true and false positives, positives, negatives

    @staticmethod
    def read(state: str) -> Model:
        found = json.loads(state)
        return Model(found["weights"], found["bias"], {k: Moments(**m) for k, m in found["moments"].items()}, found["outcomes"])

    def probability(self, scaled: Column, names: list[str]) -> Column:
        weighted = F.zip_with(scaled, _numbers([self.weights.get(n, 0.0) for n in names]), lambda z, w: z * w)
        return 1 / (1 + F.exp(-(F.aggregate(weighted, F.lit(0.0), lambda a, b: a + b) + F.lit(self.bias))))

    def auc(self) -> float | None:
        true, false, positives, negatives = self.outcomes
        return (true / positives + 1 - false / negatives) / 2 if positives and negatives else None


def _day_moments(examples: DataFrame, names: list[str]) -> dict[dt.date, dict[str, Moments]]:
    found = examples.groupBy("day").agg(F.count(F.lit(1)).alias("n"), *[
        F.struct(F.avg(x), F.var_pop(x), F.min(x), F.max(x)).alias(f"f{i}")
        for i, x in enumerate(F.col("x")[i] for i in range(len(names)))])
    return {row["day"]: {name: Moments(row["n"], row[f"f{i}"][0], row[f"f{i}"][1] * row["n"], row[f"f{i}"][2], row[f"f{i}"][3])
                         for i, name in enumerate(names)} for row in found.collect()}


def learn_by_day(examples: DataFrame, names: list[str], path: str, rate: float = 0.01,
                 restart: dt.date | None = None) -> DataFrame:
    """Learn from labelled records (day, x, y), continuing after the last day stored under ``path``.

    ``x`` maps the features ``names`` to numbers, absent ones counting 0, and y
    is 0 or 1.  With ``restart``, days from that one on are learnt again.
    Returns all stored days: records, frauds (y = 1), true and false positives of
    the day, and the mean of the true positive and true negative rates of all
    predictions up to its end, NULL until both classes appeared.
    """
    spark = examples.sparkSession
    number = lambda day: (day - EPOCH).days
    last = number(restart) if restart else 1 << 40
    stored = earlier_batches(spark, path, last)
    before = stored.orderBy(F.desc("day")).limit(1).collect() if stored is not None else []
    model = Model.read(before[0]["state"]) if before else Model()
    if before:
        examples = examples.where(F.col("day") > F.lit(before[0]["day"]))
    values = F.array(*[F.coalesce(F.col("x")[n], F.lit(0.0)) for n in names]).cast("array<double>")
    examples = cut_lineage(examples.select("day", "y", values.alias("x")))
    for day, added in sorted(_day_moments(examples, names).items()):
        moments = {n: model.moments.get(n, Moments()).merged(added[n]) for n in names}
        earlier = [model.moments.get(n, Moments()) for n in names]
        alarm = model.probability(_scaled(F.col("x"), earlier), names) > 0.5
        rows = (examples.where(F.col("day") == F.lit(day)).withColumn("z", _scaled(F.col("x"), [moments[n] for n in names]))
                .select((F.col("y") == 1).alias("fraud"), alarm.alias("alarm"), "z",
                        (model.probability(F.col("z"), names) - F.col("y")).alias("error")))
        sums = rows.agg(F.count(F.lit(1)), F.count_if("fraud"), F.count_if(F.col("alarm") & F.col("fraud")),
                        F.count_if(F.col("alarm") & ~F.col("fraud")), F.avg("error"),
                        *[F.avg(F.col("error") * F.col("z")[i]) for i in range(len(names))]).first()
        records, frauds, true, false, error = sums[:5]
        outcomes = [a + b for a, b in zip(model.outcomes, (true, false, frauds, records - frauds))]
        model = Model({n: model.weights.get(n, 0.0) - rate * g for n, g in zip(names, sums[5:])},
                      model.bias - rate * error, moments, outcomes)
        row = (day, records, frauds, true, false, model.auc(), json.dumps(asdict(model)))
        write_batch(spark.createDataFrame([row], DAY_SCHEMA), path, number(day))
    found = earlier_batches(spark, path, 1 << 40)
    found = spark.createDataFrame([], DAY_SCHEMA) if found is None else found
    return found.select("day", "records", "frauds", "true_positives", "false_positives", "auc")
