"""Online learning jobs on the labelled record topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.plans.messages import topic_records
from cinder.session import cut_lineage, run_path
from cinder.streaming import online as O
from cinder.streaming.daily import learn_by_day
from cinder.streaming.replay import replay_in_order
from cinder.streaming.runs import run_batches


def online_standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled record's features standardised by the running mean and
    population deviation of all earlier records."""
    examples = O.labelled_examples(topic_records(spark, folder, "labelled"))
    return O.standardize_running(examples, O.feature_names(examples))


def online_fraud_learning(spark: SparkSession, folder: str, chunk_rows: int = 20_000) -> DataFrame:
    """Predict each labelled record, update the running ROC AUC, then learn
    from its label, as an ordered stream; one JSON result line per record.

    The state is stored after every ``chunk_rows`` records, which does not
    change the results."""
    parsed = cut_lineage(O.labelled_parsed(topic_records(spark, folder, "labelled")))
    names = O.feature_names(parsed)
    base = run_path(spark, "online_fraud")
    stream = replay_in_order(parsed, O.ORDER, base + "/source", chunk_rows=chunk_rows)
    run_batches(stream, O.online_learning_handler(names, base + "/results", base + "/state",
                                                  base + "/lines"), base + "/checkpoint")
    return spark.read.parquet(base + "/results").drop("batch_id")


def online_fraud_daily(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Predict the labelled records of each UTC day with the model of the days
    before, then learn from the whole day.

    With ``store``, a folder that stays, a later run continues after the last
    day that it holds."""
    parsed = O.labelled_parsed(topic_records(spark, folder, "labelled"))
    seconds = F.unix_micros("timestamp") / 1_000_000
    day = F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))
    examples = cut_lineage(parsed.select(day.alias("day"), "x", "y"))
    return learn_by_day(examples, O.feature_names(examples), store or run_path(spark, "daily_fraud_models"))
