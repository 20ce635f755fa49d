"""Runs of the prediction log: whole, once, with ids of their own, and merged."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from churnlake.plans import scoring
from pyspark.sql import functions as F

STAMP = dt.datetime(2024, 1, 1, 2, 0)


def scored(spark, n=4, without=(), probability=0.5):
    """Made-up scores; the employees in ``without`` have no gender."""
    rows = [(f"E{i}", "Sales", None if i in without else "F", "Rep", 50000.0 + i, 3.0, None, 0.01, 5.0,
             False, probability, "medium") for i in range(n)]
    return spark.createDataFrame(
        rows, "employee_code string, department_name string, gender string, job_title string, salary double, "
              "performance_score double, engagement_score double, absenteeism_rate double, "
              "overtime_hours_monthly double, promoted_last_2y boolean, churn_probability double, "
              "churn_risk_label string")


def append(log, rows, run_id, **options):
    return log.append(rows, "batch", run_id, STAMP, key=F.col("employee_code"), **options)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_every_employee_is_logged_or_set_aside(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    run = f"test-{tables}"
    answer = scoring.rule_score_employees(spark, folder, run_id=run)
    log = scoring.prediction_log(spark, folder)
    logged = log.read(with_run=True).where(F.col("run_id") == run)
    aside = log.quarantined().where(F.col("run_id") == run)
    assert aside.count() == answer.where("gender is null").count() > 0
    assert logged.count() == answer.where("gender is not null").count() > 0
    assert logged.select("created_at").distinct().count() == 1
