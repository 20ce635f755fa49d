"""Moves of whole prediction logs: copy the stored log, and merge small files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions.numeric import nan_to_null
from churnlake.plans.scoring import prediction_log, snapshot_run_id
from churnlake.session import workspace
from churnlake.sources.lake import dataset_key
from churnlake.sources.prediction_log import PredictionLog
from churnlake.sources.schemas import LOG_COLUMNS, MEASURES
from churnlake.sources.tables import load_prediction_log

NAN_TO_NULL = MEASURES + ["churn_probability"]


def migrated_rows(log: DataFrame) -> DataFrame:
    """All 14 columns unchanged except NaN measures and probability as null."""
    return log.select(*[nan_to_null(F.col(c)).alias(c) if c in NAN_TO_NULL else F.col(c)
                        for c in LOG_COLUMNS])


def migrate_prediction_log(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Copy the stored log, as one run, into the log that scoring jobs append to
    and return the copied run.  Copying with the same run id again adds nothing."""
    run = run_id or "migrate-" + snapshot_run_id(spark, tables_dir, "prediction_logs")
    log = prediction_log(spark, tables_dir)
    log.import_rows(migrated_rows(load_prediction_log(spark, tables_dir)), run)
    return log.read(with_run=True).where(F.col("run_id") == run).select(*LOG_COLUMNS)


def compact_prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take over the stored log as daily use leaves it, one run for each source
    and day, merge its files, and return its rows as every reader sees them.

    The log is new and this job its only reader, so replaced files go at once."""
    log = PredictionLog(spark, workspace(spark, "lake", dataset_key(tables_dir), f"compacted_log-{uuid.uuid4().hex}"))
    daily = F.concat_ws("-", "prediction_source", F.to_date("created_at").cast("string"))
    log.import_rows(load_prediction_log(spark, tables_dir), "history", runs=daily)
    log.compact()
    log.delete_retired(seconds=0)
    return log.read()


COMPACT_PREDICTION_LOG_SQL = "SELECT * FROM prediction_logs"
