"""Scoring jobs: employees in bulk, and scoring requests one by one.

A scorer is any function DataFrame -> DataFrame that adds
``churn_probability``: the fixed scorecard or a trained model.  Bulk scoring
ranks salaries over the whole population; request scoring fixes the salary
percentile at 0.5 so each request scores alone.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions.numeric import round_half_away
from churnlake.functions.scoring import SERVING_THRESHOLD, predicted_label, risk_label, rule_score
from churnlake.operators import features
from churnlake.operators import requests as request_ops
from churnlake.operators.scorecard import rule_scorer
from churnlake.session import workspace
from churnlake.sources.lake import dataset_key, publish_partition
from churnlake.sources.prediction_log import PredictionLog
from churnlake.sources.tables import (load_departments, load_employees, load_score_requests,
                                      table_path)

Scorer = Callable[[DataFrame], DataFrame]


def prediction_log(spark: SparkSession, tables_dir: str) -> PredictionLog:
    """The prediction log that jobs on this dataset append to."""
    return PredictionLog(spark, workspace(spark, "lake", dataset_key(tables_dir), "prediction_log"))


def quarantine_root(spark: SparkSession, tables_dir: str, name: str) -> str:
    return workspace(spark, "lake", dataset_key(tables_dir), "quarantine", name)


def snapshot_run_id(spark: SparkSession, tables_dir: str, *tables: str) -> str:
    """A run id naming the exact input files (paths, sizes, change times), so
    scoring the same snapshot twice is recognised as the same run."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for t in tables:
        path = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, t))
        fs = path.getFileSystem(conf)
        for status in fs.listStatus(path):
            parts.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()[:16]


def score_population(scorer: Scorer, employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees featured over the whole population and scored: code, the nine
    inputs, probability and band."""
    frame = features.employee_frame(employees, departments, with_label=False)
    frame = features.add_features(frame, features.POPULATION)
    scored = scorer(frame)
    return scored.select("employee_code", *features.RAW_INPUTS, "churn_probability",
                         risk_label(F.col("churn_probability")).alias("churn_risk_label"))


def scores_root(spark: SparkSession, tables_dir: str) -> str:
    """Per-run employee scores (with the employee code the log does not keep)."""
    return workspace(spark, "lake", dataset_key(tables_dir), "employee_scores")


def score_once_and_log(spark: SparkSession, tables_dir: str, scored: DataFrame, run: str,
                       created_at: datetime | None = None) -> DataFrame:
    """Write the run's scores once, log them from there, and return them, so that
    scoring (model inference included) runs a single time.  Employees whose row
    the log cannot hold, such as those without a gender, go to its quarantine."""
    root = scores_root(spark, tables_dir)
    publish_partition(scored, root, {"run_id": run})
    stored = spark.read.schema(scored.schema).parquet(posixpath.join(root, f"run_id={run}"))
    stamp = created_at or datetime.now(timezone.utc).replace(tzinfo=None)
    prediction_log(spark, tables_dir).append(stored, "batch", run, stamp, key=F.col("employee_code"))
    return stored


def rule_score_employees(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Score every employee with the scorecard, append the run to the lake
    log with source 'batch', and return the scored rows."""
    scored = score_population(rule_scorer, load_employees(spark, tables_dir),
                              load_departments(spark, tables_dir))
    rules = hashlib.sha1(str((rule_score(), risk_label(F.col("p")))).encode()).hexdigest()[:8]
    run = run_id or f"rule-{rules}-" + snapshot_run_id(spark, tables_dir, "employees", "departments")
    return score_once_and_log(spark, tables_dir, scored, run)


def batch_score_employees(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Score every employee with the trained model (training one first when
    none is saved), append the run to the lake log and return the rows."""
    from churnlake.plans.training import model_scorer, trained_model
    model, meta = trained_model(spark, tables_dir)
    scored = score_population(model_scorer(model), load_employees(spark, tables_dir),
                              load_departments(spark, tables_dir))
    model_id = hashlib.sha1(json.dumps(meta.get("run", {}), sort_keys=True).encode()).hexdigest()[:8]
    run = run_id or f"model-{model_id}-" + snapshot_run_id(spark, tables_dir, "employees",
                                                           "departments")
    return score_once_and_log(spark, tables_dir, scored, run)


def band_agreement(scorer: Scorer, employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department: employees, how many get the same band from ``scorer``
    as from the scorecard, that share, and both mean scores.  Both scores
    come from the same featured rows, so no join is needed."""
    frame = features.employee_frame(employees, departments, with_label=False)
    frame = features.add_features(frame, features.POPULATION)
    scored = scorer(frame).withColumn("_rule", rule_score())
    same = risk_label(F.col("churn_probability")) == risk_label(F.col("_rule"))
    return scored.groupBy("department_name").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count_if(same).alias("same_band"),
        (F.count_if(same) / F.count(F.lit(1))).alias("agreement"),
        F.avg("churn_probability").alias("mean_model_probability"),
        F.avg("_rule").alias("mean_rule_score"),
    ).orderBy("department_name")


def model_scorecard_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the trained model and the fixed scorecard put an employee in
    the same risk band, per department (trains a model first if none is
    saved)."""
    from churnlake.plans.training import model_scorer, trained_model
    model, _ = trained_model(spark, tables_dir)
    return band_agreement(model_scorer(model), load_employees(spark, tables_dir),
                          load_departments(spark, tables_dir))


# ---------------------------------------------------------------- requests

def answer_requests(scorer: Scorer, valid: DataFrame,
                    threshold: float = SERVING_THRESHOLD) -> DataFrame:
    """Score validated requests independently: request_id, probability to 4
    places, 0/1 label and band, both decided on the unrounded value."""
    frame = features.add_features(valid, features.REQUEST)
    scored = scorer(frame)
    p = F.col("churn_probability")
    return scored.select(
        "request_id", round_half_away(p).alias("churn_probability"),
        predicted_label(p, threshold).alias("predicted_label"),
        risk_label(p).alias("risk_level"))


def answerable(raw: DataFrame) -> DataFrame:
    """Earliest delivery of each request id (received time, then body),
    answered only when that delivery is valid.  Rows are validated before
    the per-id choice, which keeps the parse next to the scan."""
    validated = request_ops.validate_requests(raw, keep_body=True)
    first = request_ops.first_delivery(validated)
    return first.where(F.col("reason").isNull()).drop("body")


def rule_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every valid request with the scorecard."""
    return answer_requests(rule_scorer, answerable(load_score_requests(spark, tables_dir)))


def validate_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered request row with its rejection reason or parsed
    inputs.  The result is written once, split by status; its 'rejected'
    part is the quarantine table, and the returned rows are read back from
    it, so bodies are parsed a single time."""
    validated = request_ops.validate_requests(load_score_requests(spark, tables_dir))
    columns = ["request_id", "received_at", "reason", *request_ops.REQUEST_INPUTS]
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    run = f"validate-{request_ops.RULES_VERSION}-" + snapshot_run_id(spark, tables_dir, "score_requests")
    root = quarantine_root(spark, tables_dir, "request_validation")
    publish_partition(validated.select(*columns, status.alias("status")), root, {"run_id": run},
                      ["status"])
    return spark.read.schema(validated.select(*columns).schema) \
        .parquet(posixpath.join(root, f"run_id={run}"))


def rejection_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows and distinct request ids per reason."""
    return request_ops.rejection_counts(
        request_ops.validate_requests(load_score_requests(spark, tables_dir)))

