"""Training, evaluation and persistence of the churn classifier.

Features are computed over the whole population (the salary percentile sees
every employee), the split is stratified and seeded, preprocessing
statistics are fitted on the training part only, and the classifier is
gradient-boosted trees on log loss, grown from histograms.  The saved model is a stock
``PipelineModel`` plus a small metadata folder: input schema, three example
rows and the run record with the tuned decision threshold.
"""

from __future__ import annotations

import json
import math
import posixpath
import random
import time
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.operators import evaluation
from churnlake.operators.boosting import fit_boosted_trees
from churnlake.operators.features import (BINARY_FEATURES, CATEGORICAL_FEATURES, MODEL_INPUTS, NUMERIC_FEATURES,
                                          training_frame)
from churnlake.operators.ordered import totals_before
from churnlake.operators.preprocess import (FEATURES_COL, fit_stats, positive_probability, preprocess_stages,
                                             scaled_name)
from churnlake.operators.split import stratified_split
from churnlake.session import ensure_checkpoint_dir, workspace
from churnlake.sources.lake import dataset_key, list_dirs, rename_path
from churnlake.sources.tables import load_departments, load_employees

# Boosted-tree settings of the production model.
GBT_PARAMS = {"maxIter": 400, "maxDepth": 5, "stepSize": 0.05, "subsamplingRate": 0.8,
              "featureSubsetStrategy": "0.8", "seed": 42}
MODEL_TYPE = "spark.ml.GBTClassificationModel"


@dataclass
class TrainingResult:
    model: PipelineModel
    run: dict


def model_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the model trained on one dataset is kept."""
    return workspace(spark, "models", dataset_key(tables_dir), "churn_model")


# Boosting runs a few small jobs per tree; partitions of about this many rows
# keep per-task overhead low without losing parallelism on big inputs.
TRAIN_ROWS_PER_PARTITION = 200_000
# Up to this many categories the histograms of a tree's level stay small; with
# more, Spark's own trainer, which spreads a level's splits over tasks, is used.
BINNED_CATEGORIES = 2_000


def _boosting_input(train: DataFrame, key: str = "employee_code") -> DataFrame:
    """Training rows in as many partitions as their count warrants, hashed and
    sorted by key so that row sampling, and thus the model, is the same on any
    cluster."""
    rows = train.count()
    parts = max(1, math.ceil(rows / TRAIN_ROWS_PER_PARTITION))
    if key in train.columns:
        return train.repartition(parts, key).sortWithinPartitions(key)
    return train.repartition(parts)


def fit_churn_model(train: DataFrame, params: dict | None = None,
                    exact_medians: bool = True) -> PipelineModel:
    """Fit preprocessing statistics and boosted trees on ``train`` (which
    needs the 13 model inputs and ``label``)."""
    stats = fit_stats(train, exact=exact_medians)
    stages = preprocess_stages(stats, train)
    settings = {"featuresCol": FEATURES_COL, "labelCol": "label", **(params or GBT_PARAMS)}
    sizes = dict(zip(CATEGORICAL_FEATURES, stages[-2].categorySizes))
    prepared = PipelineModel(stages)
    rows = _boosting_input(train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if sum(sizes.values()) > BINNED_CATEGORIES:
            return Pipeline(stages=[*stages, GBTClassifier(**settings)]).fit(rows)
        trees = fit_boosted_trees(
            prepared.transform(rows), [scaled_name(f) for f in NUMERIC_FEATURES],
            {f"_index_{f}": n for f, n in sizes.items()}, [f"_flag_{f}" for f in BINARY_FEATURES], settings,
            workspace(train.sparkSession, "models", "trees", uuid.uuid4().hex))
        return PipelineModel([*stages, trees])
    finally:
        rows.unpersist()


def predict_proba(model: PipelineModel, df: DataFrame, out: str = "churn_probability") -> DataFrame:
    """``df`` with the positive-class probability added; its own columns kept."""
    keep = df.columns
    return model.transform(df).select(*keep, positive_probability(F.col("probability")).alias(out))


def model_scorer(model: PipelineModel):
    """A scorer function (DataFrame -> DataFrame adding churn_probability)."""
    def score(df: DataFrame) -> DataFrame:
        return predict_proba(model, df)
    return score


def holdout_report(pairs: DataFrame, threshold: float) -> DataFrame:
    """Confusion matrix and classification report of scored test rows: one row
    per class, then accuracy and the two averages."""
    matrix = evaluation.confusion_matrix(pairs, threshold).groupBy(F.col("actual").cast("string").alias("row_name")) \
        .agg(*[F.sum(F.when(F.col("predicted") == p, F.col("rows"))).alias(f"predicted_{p}") for p in (0, 1)])
    return evaluation.classification_report(pairs, threshold).join(matrix, "row_name", "left") \
        .select("row_name", "predicted_0", "predicted_1", "precision", "recall", "f1", "support")


HOLDOUT_REPORT = ("row_name string, predicted_0 bigint, predicted_1 bigint, precision double, recall double, "
                  "f1 double, support bigint")


def train_and_evaluate(employees: DataFrame, departments: DataFrame, params: dict | None = None,
                       test_share: float = 0.2, seed: int = 42) -> TrainingResult:
    """Split, fit on the training part, evaluate on the test part."""
    ensure_checkpoint_dir(employees.sparkSession)
    frame = stratified_split(training_frame(employees, departments), test_share=test_share,
                             seed=seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = frame.where(F.col("split") == "train")
        test = frame.where(F.col("split") == "test")
        model = fit_churn_model(train, params)
        pairs = predict_proba(model, test, "score").select("label", "score") \
            .persist(StorageLevel.MEMORY_AND_DISK)
        auc = evaluation.roc_auc(pairs).first()
        best = evaluation.best_f1_threshold(pairs).first()
        threshold = best["threshold"] if best else None
        f1 = (evaluation.f1_at_threshold(pairs, threshold).first()["f1"]
              if threshold is not None else None)
        report = [r.asDict() for r in holdout_report(pairs, threshold).collect()] if best else []
        counts = frame.groupBy("split").agg(F.count(F.lit(1)).alias("n"),
                                            F.count_if(F.col("label") == 1).alias("pos")).collect()
        by_split = {r["split"]: r for r in counts}
        pairs.unpersist()
    finally:
        frame.unpersist()
    run = {
        "model_type": MODEL_TYPE,
        "hyperparameters": dict(params or GBT_PARAMS),
        "features": MODEL_INPUTS,
        "n_train": int(by_split["train"]["n"]) if "train" in by_split else 0,
        "n_test": int(by_split["test"]["n"]) if "test" in by_split else 0,
        "n_test_positive": int(by_split["test"]["pos"]) if "test" in by_split else 0,
        "roc_auc": auc["roc_auc"],
        "best_threshold": threshold,
        "f1": f1,
        "holdout_report": report,
    }
    return TrainingResult(model, run)


def save_model(model: PipelineModel, path: str, train_sample: DataFrame, run: dict) -> str:
    """Save the pipeline, its input schema, three example rows and the run as
    one new version under ``path``, published by a single rename so a crash
    never pairs a model with another model's metadata.  Returns the version
    folder."""
    spark = train_sample.sparkSession
    staging = posixpath.join(path, "_staging", uuid.uuid4().hex)
    model.write().save(posixpath.join(staging, "pipeline"))
    inputs = train_sample.select(*MODEL_INPUTS)
    meta = {"input_schema": json.loads(inputs.schema.json()),
            "examples": [json.loads(r) for r in inputs.limit(3).toJSON().collect()],
            "run": run}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
        .write.text(posixpath.join(staging, "metadata"))
    version = posixpath.join(path, f"version={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}")
    if not rename_path(spark, staging, version):
        raise RuntimeError(f"could not publish model version {version}")
    return version


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest published model version under ``path``."""
    versions = sorted(n for n in list_dirs(spark, path) if n.startswith("version="))
    return posixpath.join(path, versions[-1]) if versions else None


def load_model(spark: SparkSession, *paths: str) -> tuple[PipelineModel, str, dict]:
    """Load the newest model version from the first location that has one;
    returns (model, version folder, metadata).  Raises when none loads."""
    errors = []
    for path in paths:
        try:
            version = latest_version(spark, path)
            if version is None:
                raise FileNotFoundError(path)
            model = PipelineModel.load(posixpath.join(version, "pipeline"))
            text = spark.read.text(posixpath.join(version, "metadata")).first()
            meta = json.loads(text[0]) if text else {}
            return model, version, meta
        except Exception as exc:
            errors.append(f"{path}: {type(exc).__name__}")
    raise FileNotFoundError("no churn model could be loaded from " + ", ".join(errors or paths))


def serving_threshold(meta: dict, default: float) -> float:
    """The tuned threshold saved with the model, else the given default."""
    value = (meta.get("run") or {}).get("best_threshold")
    return float(value) if value is not None else default


def train_churn_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on all employees, evaluate on the stratified hold-out, save the
    model with its run record, and return the run's figures."""
    employees = load_employees(spark, tables_dir)
    departments = load_departments(spark, tables_dir)
    result = train_and_evaluate(employees, departments)
    sample = training_frame(employees, departments)
    save_model(result.model, model_dir(spark, tables_dir), sample, result.run)
    r = result.run
    return spark.createDataFrame(
        [(r["n_train"], r["n_test"], r["n_test_positive"], r["roc_auc"], r["best_threshold"], r["f1"])],
        "n_train bigint, n_test bigint, n_test_positive bigint, roc_auc double, "
        "best_threshold double, f1 double")


def trained_model(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, dict]:
    """The model trained on this dataset, training it first when none is saved."""
    path = model_dir(spark, tables_dir)
    if latest_version(spark, path) is None:
        train_churn_model(spark, tables_dir)
    model, _, meta = load_model(spark, path)
    return model, meta


def churn_model_holdout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved model's confusion matrix and classification report on the
    hold-out, as kept with its training run."""
    _, meta = trained_model(spark, tables_dir)
    if "holdout_report" not in meta["run"]:  # the run was recorded without one
        train_churn_model(spark, tables_dir)
        _, meta = trained_model(spark, tables_dir)
    names = [part.split()[0] for part in HOLDOUT_REPORT.split(", ")]
    return spark.createDataFrame([tuple(row[n] for n in names) for row in meta["run"]["holdout_report"]], HOLDOUT_REPORT)


def feature_importance(model: PipelineModel, test: DataFrame, seed: int = 42) -> DataFrame:
    """How much the ROC AUC on ``test`` falls when one feature's values are
    moved among its rows, for each model input.

    Rows stand in a random ring; each feature takes its values from the row a
    random number of places further on, so one join permutes them all."""
    shuffled = test.select("employee_code", "label", *MODEL_INPUTS) \
        .withColumns({"_order": F.xxhash64("employee_code", F.lit(seed)), "_one": F.lit(1)})
    ensure_checkpoint_dir(test.sparkSession)
    ring = totals_before(shuffled, ["_order", "employee_code"], ["_one"]) \
        .withColumnRenamed("_one_before", "place").drop("_order", "_one").checkpoint()
    rows = ring.count()
    steps = random.Random(seed)
    moves = [F.struct(F.lit(name).alias("feature"), F.lit(step).alias("step")) for name, step in
             [("", 0), *((name, steps.randrange(1, max(rows, 2))) for name in MODEL_INPUTS)]]
    donors = ring.select(F.col("place").alias("donor"), F.struct(*MODEL_INPUTS).alias("given"))
    moved = ring.select("*", F.inline(F.array(*moves))) \
        .withColumn("donor", (F.col("place") + F.col("step")) % rows).join(donors, "donor") \
        .withColumns({name: F.when(F.col("feature") == name, F.col("given")[name]).otherwise(F.col(name))
                      for name in MODEL_INPUTS}).drop("given")
    areas = evaluation.roc_auc(predict_proba(model, moved, "score"), by=["feature"]).select("feature", "roc_auc")
    base = areas.filter("feature = ''").select("roc_auc").scalar()
    importance = F.col("base_auc") - F.col("shuffled_auc")
    # One row per feature, so a single window task is enough.
    return areas.filter("feature != ''").select("feature", base.alias("base_auc"), F.col("roc_auc").alias("shuffled_auc")) \
        .withColumn("importance", importance) \
        .withColumn("rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), "feature")))


def churn_model_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's features ranked by how much its hold-out quality depends on
    each, to explain what drives predicted churn."""
    model, _ = trained_model(spark, tables_dir)
    frame = training_frame(load_employees(spark, tables_dir), load_departments(spark, tables_dir))
    return feature_importance(model, stratified_split(frame, test_share=0.2, seed=42).filter("split = 'test'"))
