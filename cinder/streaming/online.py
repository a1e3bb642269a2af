"""Online learning from an ordered stream of labelled records.

Standardisation by the moments of all earlier records is a prefix
computation and runs fully in parallel (running sums per feature over
ranges of the record order).  The online logistic model is sequential by
definition - each prediction uses the weights left by the record before - so
records are replayed in order as micro-batches, each micro-batch is scanned
in order by one task, and the model state (O(features) numbers) is versioned
by batch id: batch b reads the state written by batch b - 1 and a replayed
batch rewrites the same version.
"""

from __future__ import annotations

import json
import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.functions.json import is_json_object, parse_variant, string_field, utf8_text
from cinder.operators.prefix import dense_sequence, running_before
from cinder.session import path_exists
from cinder.streaming.batches import write_batch

# Records per range of the record order in the running sums.
SEQ_RANGE = 1 << 14
# Features whose running sums are kept in one row.
WIDE_FEATURES = 64
LEARNING_RATE = 0.01


ORDER = ["timestamp", "partition", "offset"]


def labelled_parsed(records: DataFrame) -> DataFrame:
    """Records whose value has ``x`` (a JSON object text of numbers) and ``y``
    '0' or '1', with ``x`` as a map of feature name to number."""
    # One step at a time, so that every text is parsed once for all that is read from it.
    steps = records.select(*ORDER, utf8_text(F.col("value")).alias("text"))
    steps = steps.withColumn("v", F.when(is_json_object(F.col("text")), parse_variant(F.col("text"))))
    steps = steps.select(*ORDER, string_field(F.col("v"), "x").alias("x_text"), string_field(F.col("v"), "y").alias("y"))
    steps = steps.withColumn("x", F.when(is_json_object(F.col("x_text")), F.from_json("x_text", "map<string,double>")))
    complete = F.col("x").isNotNull() & F.col("y").isin("0", "1")
    return steps.select(*ORDER, F.inline(F.when(complete, F.array(F.struct("x", F.col("y").cast("int").alias("y"))))))


def labelled_examples(records: DataFrame) -> DataFrame:
    """:func:`labelled_parsed` numbered by (timestamp, partition, offset)
    into ``seq`` from 1."""
    return dense_sequence(labelled_parsed(records), ORDER).drop("timestamp")


def feature_names(examples: DataFrame) -> list[str]:
    """All feature names seen, in name order (a bounded set)."""
    rows = examples.select(F.explode(F.map_keys("x")).alias("k")).distinct().limit(10_001).collect()
    if len(rows) > 10_000:
        raise ValueError("more than 10000 distinct feature names")
    return sorted(r["k"] for r in rows)


def standardize_running(examples: DataFrame, names: list[str]) -> DataFrame:
    """``(seq, feature, value, z)``: z uses the mean and population standard
    deviation of the feature over all earlier records (0 for the first record
    and when the deviation is 0).  Sums are taken over differences from the
    first record, so equal values have a deviation of exactly 0."""
    first = examples.where("seq = 1").select("x").first()
    origin = {n: float((first["x"] or {}).get(n) or 0.0) if first else 0.0 for n in names}
    parts = [_standardize_some(examples, names[i:i + WIDE_FEATURES], origin)
             for i in range(0, len(names), WIDE_FEATURES)]
    empty = examples.sparkSession.createDataFrame([], "seq long, feature string, value double, z double")
    return reduce(DataFrame.unionByName, parts) if parts else empty


def _standardize_some(examples: DataFrame, names: list[str], origin: dict[str, float]) -> DataFrame:
    """The records are put in order once for all ``names``, with a column per
    feature, and only the results have a row per feature."""
    values = [F.coalesce(F.col("x")[n], F.lit(0.0)) for n in names]
    wide = examples.select("seq", F.floor(F.col("seq") / SEQ_RANGE).cast("long").alias("__bucket"), F.lit(1).alias("__one"),
                           *[v.alias(f"v{i}") for i, v in enumerate(values)],
                           *[(v - origin[n]).alias(f"m{i}") for i, (n, v) in enumerate(zip(names, values))])
    wide = wide.select("*", *[(F.col(f"m{i}") * F.col(f"m{i}")).alias(f"q{i}") for i in range(len(names))])
    sums = {f"{c}{i}": f"{c}{i}_sum" for c in "mq" for i in range(len(names))}
    scanned = running_before(wide, [], "__bucket", "seq", {**sums, "__one": "__n"}, "sum")
    rows = scanned.select("seq", "__n", F.inline(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(f"v{i}").alias("value"), F.col(f"m{i}").alias("__moved"),
                 F.col(f"m{i}_sum").alias("__s"), F.col(f"q{i}_sum").alias("__ss")) for i, n in enumerate(names)])))
    n = F.col("__n")
    mean = F.try_divide(F.col("__s"), n)
    var = F.greatest(F.try_divide(F.col("__ss"), n) - mean * mean, F.lit(0.0))
    sd = F.sqrt(var)
    z = F.when((n > 0) & (sd > 0), (F.col("__moved") - mean) / sd).otherwise(F.lit(0.0))
    return rows.select("seq", "feature", "value", z.alias("z"))


def _initial_state(k: int) -> dict:
    return {"n": 0, "mean": [0.0] * k, "m2": [0.0] * k, "w": [0.0] * k, "b": 0.0,
            "tp": 0, "tn": 0, "fp": 0, "fn": 0}


def learn_in_order(pdf: pd.DataFrame, names: list[str], state: dict,
                   rate: float = LEARNING_RATE) -> tuple[pd.DataFrame, dict]:
    """Predict, update the confusion counts, then learn, record by record in
    ``seq`` order; returns the per-record results and the new state."""
    pdf = pdf.sort_values("seq")
    k = len(names)
    n = state["n"]
    mean = np.array(state["mean"], dtype=float)
    m2 = np.array(state["m2"], dtype=float)
    w = np.array(state["w"], dtype=float)
    b = float(state["b"])
    tp, tn, fp, fn = state["tp"], state["tn"], state["fp"], state["fn"]
    out_pred, out_auc = [], []
    for xs, y in zip(pdf["x"], pdf["y"]):
        d = dict(xs) if xs is not None else {}
        x = np.array([float(d.get(name) or 0.0) for name in names], dtype=float)
        sd = np.sqrt(m2 / n) if n > 0 else np.zeros(k)
        z = np.where(sd > 0, (x - mean) / np.where(sd > 0, sd, 1.0), 0.0)
        p = 0.5 * (1.0 + math.tanh(0.5 * (float(w @ z) + b)))  # the logistic function, without overflow
        pred = 1 if p > 0.5 else 0
        if y == 1:
            tp, fn = tp + (pred == 1), fn + (pred == 0)
        else:
            tn, fp = tn + (pred == 0), fp + (pred == 1)
        if (tp + fn) > 0 and (tn + fp) > 0:
            out_auc.append((tp / (tp + fn) + tn / (tn + fp)) / 2)
        else:
            out_auc.append(None)
        out_pred.append(pred)
        # add the record to the moments, rescale it, then take one step
        n += 1
        delta = x - mean
        mean = mean + delta / n
        m2 = m2 + delta * (x - mean)
        sd = np.sqrt(m2 / n)
        z = np.where(sd > 0, (x - mean) / np.where(sd > 0, sd, 1.0), 0.0)
        g = p - y
        w = w - rate * g * z
        b = b - rate * g
    result = pd.DataFrame({"seq": pdf["seq"].astype("int64").to_numpy(),
                           "partition": pdf["partition"].astype("int32").to_numpy(),
                           "offset": pdf["offset"].astype("int64").to_numpy(),
                           "y": pdf["y"].astype("int32").to_numpy(),
                           "prediction": np.asarray(out_pred, dtype="int32"),
                           "auc": pd.Series(out_auc, dtype="float64").to_numpy()})
    new_state = {"n": n, "mean": mean.tolist(), "m2": m2.tolist(), "w": w.tolist(), "b": b,
                 "tp": int(tp), "tn": int(tn), "fp": int(fp), "fn": int(fn)}
    return result, new_state


RESULT_SCHEMA = "seq long, partition int, offset long, y int, prediction int, auc double, state string"


def online_learning_handler(names: list[str], results: str, states: str, lines: str):
    """foreachBatch handler: learn from one micro-batch in order, starting from
    the state of the previous batch; results, JSON lines and the new state are
    stored under the batch id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = _initial_state(len(names))
        last = f"{states}/batch_id={batch_id - 1}"
        if path_exists(spark, last):  # no need to look through all earlier versions
            state = json.loads(spark.read.schema("state string").parquet(last).first()["state"])
        elif path_exists(spark, states):
            prev = (spark.read.parquet(states).where(F.col("batch_id") < batch_id)
                    .orderBy(F.desc("batch_id")).limit(1).collect())
            if prev:
                state = json.loads(prev[0]["state"])

        def run(frames):
            parts = list(frames)
            if not parts:
                return
            pdf = pd.concat(parts, ignore_index=True)
            if pdf.empty:
                return
            result, new_state = learn_in_order(pdf, names, state)
            result["state"] = None
            result.loc[result.index[-1], "state"] = json.dumps(new_state)
            yield result

        # the batch is scanned in order by one task; its size is bounded by
        # the replay chunk, not by the table
        out = batch.coalesce(1).mapInPandas(run, RESULT_SCHEMA).persist()
        try:
            write_batch(out.drop("state"), results, batch_id)
            write_batch(out.where(F.col("state").isNotNull()).select("state"), states, batch_id)
            (out.orderBy("seq").select(F.to_json(F.struct(
                "seq", "partition", "offset", "y", "prediction",
                F.struct(F.col("auc").alias("ROCAUC")).alias("performance")),
                {"ignoreNullFields": "false"}).alias("value"))
             .coalesce(1).write.mode("overwrite").text(f"{lines}/batch_id={batch_id}"))
        finally:
            out.unpersist()

    return handle
