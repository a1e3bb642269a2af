"""Model jobs: passenger survival, card fraud, driver claims and flower
species, with saved models, scoring streams and an experiment table."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.operators import models as ML
from cinder.operators import profile as P
from cinder.operators.messages import TRANSACTION_FEATURES, unpack_transactions
from cinder.operators.tables import stratified_folds, uniform_draw
from cinder.plans.drivers import CLASS_NAMES, driver_features
from cinder.plans.messages import _stream_log, topic_records
from cinder.session import path_exists, read_table, run_path, stable_path
from cinder.sources.messages import distinct_records
from cinder.streaming.runs import read_output, run_available

PASSENGER_SCHEMA = ("PassengerId bigint, Survival double, Pclass double, Name string, Sex string, "
                    "Age double, SibSp double, Parch double, Ticket string, Fare double, "
                    "Cabin string, Embarked string")
PASSENGER_STREAM_SCHEMA = ("PassengerId bigint, Pclass double, Name string, Sex string, Age double, "
                           "SibSp double, Parch double, Ticket string, Fare double, Cabin string, "
                           "Embarked string")


def passengers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per passenger (repeated export rows are identical copies)."""
    return read_table(spark, folder, "passengers").dropDuplicates(["PassengerId"])


def passenger_category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency indices of Sex, Cabin and Embarked; missing values share the
    extra index."""
    df = passengers(spark, folder)
    model = ML.category_indexer(ML.PASSENGER_CATEGORIES).fit(df)
    return model.transform(df).select("PassengerId", "Sex_index", "Cabin_index", "Embarked_index")


def passenger_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each passenger's 8 numeric features, missing numbers as 0, and label."""
    df = passengers(spark, folder)
    indexed = ML.category_indexer(ML.PASSENGER_CATEGORIES).fit(df).transform(df)
    filled = ML.fill_numeric(indexed, ML.PASSENGER_NUMERIC)
    return filled.select("PassengerId", ML.feature_array(filled, ML.PASSENGER_FEATURES).alias("features"),
                         F.col("Survival").alias("label"))


def survival_model_path(spark: SparkSession) -> str:
    return stable_path(spark, "models", "passenger_survival")


def train_survival_model(spark: SparkSession, labelled: DataFrame, path: str) -> PipelineModel:
    """Fill numeric NULLs with 0, fit the boosted-tree pipeline and save it,
    overwriting an older model."""
    train = ML.fill_numeric(labelled, ML.PASSENGER_NUMERIC)
    model = ML.fit_boosted_trees(train, ML.PASSENGER_CATEGORIES, ML.PASSENGER_FEATURES,
                                 "Survival", rounds=100)
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def passenger_boosted_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the survival model; predictions for the training passengers."""
    labelled = passengers(spark, folder).where(F.col("Survival").isNotNull())
    model = train_survival_model(spark, labelled, survival_model_path(spark))
    scored = ML.class_one_probability(model.transform(ML.fill_numeric(labelled, ML.PASSENGER_NUMERIC)))
    return scored.select("PassengerId", "Survival", "prediction", "probability")


def score_passenger_stream(spark: SparkSession, source: str, model_path: str, out: str) -> DataFrame:
    """Score new passenger CSV files arriving in ``source`` with the saved
    model (loaded once), in append mode with a checkpoint; returns the
    predictions written so far."""
    model = PipelineModel.load(model_path)
    stream = (spark.readStream.schema(PASSENGER_STREAM_SCHEMA).option("header", "true")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              .csv(source))
    scored = model.transform(ML.fill_numeric(stream, ML.PASSENGER_NUMERIC))
    run_available(scored.select("PassengerId", "prediction"), out + "/data", out + "/checkpoint")
    return read_output(spark, out + "/data")


def passenger_holdout_predictions(spark: SparkSession, folder: str, seed: int = 24) -> DataFrame:
    """Hold out 20% of labelled passengers by a seeded draw on PassengerId,
    train on the rest and predict the held-out passengers."""
    labelled = passengers(spark, folder).where(F.col("Survival").isNotNull())
    draw = uniform_draw(seed, F.col("PassengerId"))
    train, test = labelled.where(draw >= 0.2), labelled.where(draw < 0.2)
    model = ML.fit_boosted_trees(ML.fill_numeric(train, ML.PASSENGER_NUMERIC), ML.PASSENGER_CATEGORIES,
                                 ML.PASSENGER_FEATURES, "Survival", rounds=100)
    return model.transform(ML.fill_numeric(test, ML.PASSENGER_NUMERIC)).select(
        "PassengerId", "Survival", "prediction")


def passenger_holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """How well the survival model does on the held-out passengers."""
    held_out = passenger_holdout_predictions(spark, folder).dropDuplicates(["PassengerId"])
    return ML.confusion_metrics(held_out, "Survival")


def fraud_model_path(spark: SparkSession) -> str:
    return stable_path(spark, "models", "card_fraud")


def fraud_logistic_training(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Fit a logistic fraud model on 70% of the card transactions, save it and
    report held-out accuracy, F1, precision and recall of class 1."""
    cards = read_table(spark, folder, "card_transactions")
    P.class_counts(cards, "Class", CLASS_NAMES).write.mode("overwrite").parquet(
        run_path(spark, "card_class_counts"))
    data = ML.fill_numeric(cards, ["Amount"])
    draw = ML.seeded_part(data, seed, data.columns)
    train, test = data.where(draw >= 0.3), data.where(draw < 0.3)
    model = ML.fit_logistic(train, TRANSACTION_FEATURES, "Class", max_iter=100)
    model.write().overwrite().save(fraud_model_path(spark))
    return ML.binary_metrics(model.transform(test), "prediction", "Class")


def transaction_stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score every transaction arriving in packed messages with the saved
    fraud model (trained first when none is saved), in append mode."""
    path = fraud_model_path(spark)
    if not path_exists(spark, path):
        fraud_logistic_training(spark, folder)
    model = PipelineModel.load(path)
    stream = _stream_log(spark, folder, ["transactions"]).dropDuplicates(["partition", "offset"])
    rows = ML.fill_numeric(unpack_transactions(stream), TRANSACTION_FEATURES)
    scored = model.transform(rows).select(
        "partition", "offset", "row_index", *TRANSACTION_FEATURES,
        F.col("prediction").cast("int").alias("prediction"))
    out = run_path(spark, "transaction_scores")
    run_available(scored, out + "/data", out + "/checkpoint")
    return read_output(spark, out + "/data")


def transaction_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature of arriving transactions has drifted from the
    payments that the fraud model was trained on, to tell when to train again."""
    arriving = unpack_transactions(topic_records(spark, folder, "transactions"))
    found = P.distribution_distance(read_table(spark, folder, "card_transactions"), arriving, TRANSACTION_FEATURES)
    return found.select(F.col("column").alias("feature"), *[
        F.col(f"{side}_{c}").alias(f"{name}_{c}") for side, name in (("left", "train"), ("right", "stream"))
        for c in ("count", "missing", "mean")], F.col("distance").alias("drift"))


GRID = [(reg, intercept, elastic) for reg in (0.1, 0.01) for intercept in (False, True)
        for elastic in (0.0, 0.5, 1.0)]


def driver_grid_search_auc(spark: SparkSession, folder: str, seed: int = 12345) -> DataFrame:
    """Choose a logistic claim model by stratified 5-fold cross-validated AUC
    over 12 settings on 90% of the drivers, then score the held-out tenth."""
    drivers = read_table(spark, folder, "drivers")
    features = driver_features(drivers)
    fills = P.medians(drivers, features)
    wide = P.impute(drivers, fills)
    imputed = [f"{c}_m" for c in features]
    draw = uniform_draw(seed, F.col("id"))
    train = wide.where(draw < 0.9)
    test = wide.where(draw >= 0.9)
    folds = stratified_folds(train.select("id", "target"), "id", "target", k=5, seed=seed)
    train = train.join(folds.select("id", "fold"), "id")
    means, best = ML.grid_search_logistic(train, imputed, "target", "fold", GRID)
    reg, intercept, elastic = GRID[best]
    model = ML.fit_logistic(train, imputed, "target", max_iter=20, reg=reg, elastic=elastic,
                            intercept=intercept)
    model.write().overwrite().save(stable_path(spark, "models", "driver_claims"))
    evaluator = BinaryClassificationEvaluator(labelCol="target", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC", numBins=0)
    test_auc = float(evaluator.evaluate(model.transform(test.withColumn("target", F.col("target").cast("double")))))
    rows = [(r, i, e, means[k], k == best, test_auc) for k, (r, i, e) in enumerate(GRID)]
    return spark.createDataFrame(rows, "reg_param double, fit_intercept boolean, elastic_net double, "
                                       "cv_auc double, best boolean, test_auc double")


EXPERIMENT = "flowers"


def _flower_split(spark: SparkSession, flowers: DataFrame, seed: int = 24, folds: int = 6):
    data = flowers.where(F.col("C5").isNotNull())
    for c in ML.FLOWER_FEATURES:
        data = data.where(F.col(c).isNotNull() & ~F.isnan(c))
    indexer = ML.label_indexer("C5").fit(data)
    data = VectorAssembler(inputCols=ML.FLOWER_FEATURES, outputCol="features").transform(
        indexer.transform(data))
    draw = ML.seeded_part(data, seed, ML.FLOWER_FEATURES + ["C5"])
    data = data.withColumn("__draw", draw).withColumn(
        "fold", F.floor(uniform_draw(seed + 1, *[F.col(c) for c in ML.FLOWER_FEATURES + ["C5"]])
                        * folds).cast("int"))
    return data.where(F.col("__draw") < 0.7), data.where(F.col("__draw") >= 0.7), indexer


def _leaderboard(spark: SparkSession, folder: str):
    flowers = read_table(spark, folder, "flowers")
    train, test, indexer = _flower_split(spark, flowers)
    train = ML.fitting_rows(train).cache()
    rows, leader = ML.leaderboard(train, folds=6, seed=24, max_models=10, max_seconds=300)
    return rows, leader, test, indexer


def flower_automl_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard of model families for the flower species, ranked by
    cross-validated mean per-class error, within the model and time budget."""
    rows, _, _, _ = _leaderboard(spark, folder)
    return spark.createDataFrame(
        [(r["rank"], r["model_id"], r["family"], r["mean_per_class_error"], r["logloss"]) for r in rows],
        "rank int, model_id string, family string, mean_per_class_error double, logloss double")


def _holdout(spark: SparkSession, folder: str):
    rows, leader, test, indexer = _leaderboard(spark, folder)
    n_classes = len(indexer.labels)
    scored = ML.class_probabilities(leader, test, n_classes)
    return ML.multiclass_metrics(scored), leader, indexer


def flower_holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE, log loss and mean per-class error of the leader on held-out flowers."""
    metrics, _, _ = _holdout(spark, folder)
    return spark.createDataFrame(list(metrics.items()), "metric string, value double")


def experiment_table(spark: SparkSession) -> str:
    return stable_path(spark, "experiments")


def log_run(spark: SparkSession, experiment: str, metrics: dict[str, float], model,
            indexer) -> DataFrame:
    """Save the model and append one row per metric under the next run number
    of ``experiment``; earlier rows are never rewritten."""
    table = experiment_table(spark)
    last = 0
    if path_exists(spark, table):
        got = spark.read.parquet(table).where(F.col("experiment") == experiment).agg(
            F.max("run_seq")).collect()[0][0]
        last = got or 0
    run_seq = last + 1
    model_path = stable_path(spark, "models", f"{experiment}-run-{run_seq}")
    PipelineModel(stages=[model, ML.label_names(indexer)]).write().overwrite().save(model_path)
    rows = spark.createDataFrame(
        [(m, float(v), model_path, run_seq) for m, v in metrics.items()],
        "metric string, value double, model_path string, run_seq bigint").withColumn(
        "experiment", F.lit(experiment))
    rows.write.mode("append").partitionBy("experiment").parquet(table)
    return rows.select("experiment", "run_seq", "metric", "value", "model_path")


def flower_run_metrics_log(spark: SparkSession, folder: str, experiment: str = EXPERIMENT) -> DataFrame:
    """Record the leader's held-out metrics and saved location as a new run."""
    metrics, leader, indexer = _holdout(spark, folder)
    return log_run(spark, experiment, metrics, leader, indexer)


def score_with_latest_run(spark: SparkSession, experiment: str, df: DataFrame) -> DataFrame:
    """Score ``df`` with the model of the experiment's newest run; fails when
    the experiment has no run."""
    table = experiment_table(spark)
    row = None
    if path_exists(spark, table):
        row = (spark.read.parquet(table).where(F.col("experiment") == experiment)
               .agg(F.max_by("model_path", "run_seq").alias("p")).collect()[0]["p"])
    if row is None:
        raise LookupError(f"experiment {experiment!r} has no run")
    model = PipelineModel.load(row)
    kept = df.select("*", *[F.col(c).alias(f"__{c}") for c in df.columns])
    filled = ML.fill_numeric(kept, ML.FLOWER_FEATURES)
    features = VectorAssembler(inputCols=ML.FLOWER_FEATURES, outputCol="features").transform(
        filled.select(*[f"__{c}" for c in df.columns], *ML.FLOWER_FEATURES))
    scored = model.transform(features)
    return scored.select(*[F.col(f"__{c}").alias(c) for c in df.columns], "predicted")


def flower_score_latest_run(spark: SparkSession, folder: str, experiment: str = EXPERIMENT) -> DataFrame:
    """Score every flower with the newest run's model; fails when the
    experiment has no run."""
    return score_with_latest_run(spark, experiment, read_table(spark, folder, "flowers"))
