"""Bands, the serving decision and the scorecard."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlake.functions import scoring


@pytest.mark.parametrize("p,band", [(0.3999, "low"), (0.4, "medium"), (0.6999, "medium"),
                                    (0.7, "high"), (float("nan"), None)])
def test_risk_bands(spark, p, band):
    assert spark.range(1).select(scoring.risk_label(F.lit(p))).first()[0] == band


def test_serving_threshold_below_medium(spark):
    row = spark.range(1).select(scoring.predicted_label(F.lit(0.35)).alias("l"),
                                scoring.risk_label(F.lit(0.35)).alias("b")).first()
    assert (row.l, row.b) == (1, "low")


def _score(spark, **values):
    base = dict(department_name="HR", salary=60000.0, performance_score=4.0, engagement_score=4.0,
                absenteeism_rate=0.01, overtime_hours_monthly=5.0, promoted_last_2y=True)
    base.update(values)
    schema = ("department_name string, salary double, performance_score double, "
              "engagement_score double, absenteeism_rate double, overtime_hours_monthly double, "
              "promoted_last_2y boolean")
    df = spark.createDataFrame([tuple(base[k] for k in (
        "department_name", "salary", "performance_score", "engagement_score", "absenteeism_rate",
        "overtime_hours_monthly", "promoted_last_2y"))], schema)
    return df.select(scoring.rule_score()).first()[0]


def test_scorecard_no_rule_and_every_rule(spark):
    assert _score(spark) == 0.08
    assert _score(spark, department_name="Sales", salary=30000.0, performance_score=2.0,
                  engagement_score=2.0, absenteeism_rate=0.2, overtime_hours_monthly=30.0,
                  promoted_last_2y=False) == 0.85


def test_scorecard_null_and_nan_add_nothing(spark):
    assert _score(spark, engagement_score=float("nan"), absenteeism_rate=float("nan")) == 0.08
    assert _score(spark, promoted_last_2y=None) == 0.08


def test_seed_rows(spark):
    # The two documented seed employees: 0.23 low and 0.70 high.
    assert _score(spark, salary=42000.0, performance_score=3.8, engagement_score=4.2,
                  absenteeism_rate=0.03, overtime_hours_monthly=6.0, promoted_last_2y=False) == 0.23
    assert _score(spark, department_name="Technology", salary=56000.0, performance_score=3.2,
                  engagement_score=2.8, absenteeism_rate=0.11, overtime_hours_monthly=24.0,
                  promoted_last_2y=False) == 0.70
