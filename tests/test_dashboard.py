"""The dashboard's panels agree with the standalone report queries."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from churnlake.operators import reports
from churnlake.plans import dashboard, log_reports
from churnlake.sources.tables import load_prediction_log


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x.keys() == y.keys()
        for k in x:
            if isinstance(x[k], float) and math.isnan(x[k]):
                assert math.isnan(y[k])
            elif isinstance(x[k], float):
                assert x[k] == pytest.approx(y[k], rel=1e-9, abs=1e-12)
            else:
                assert x[k] == y[k]


def test_panels_match_queries(spark, sf001):
    panels = dashboard.risk_report(load_prediction_log(spark, sf001),
                                   browse_column="job_title", browse_value="Sales Representative",
                                   page=3)
    _close(_rows(panels["summary_kpis"]), _rows(log_reports.batch_summary_kpis(spark, sf001)))
    _close(_rows(panels["risk_band_counts"]), _rows(log_reports.batch_risk_band_counts(spark, sf001)))
    _close(_rows(panels["department_average_risk"]),
           _rows(log_reports.department_average_risk(spark, sf001)))
    _close(_rows(panels["department_volume"]),
           _rows(log_reports.department_prediction_volume(spark, sf001)))
    _close(_rows(panels["api_kpis"]), _rows(log_reports.api_summary_kpis(spark, sf001)))
    _close(_rows(panels["browse"]), _rows(log_reports.browse_predictions(spark, sf001)))
    _close(_rows(panels["top_risk"]), _rows(log_reports.top_risk_predictions(spark, sf001)))


def test_filtered_report_and_rows(spark, sf001):
    panels = dashboard.risk_report(load_prediction_log(spark, sf001), risk="medium",
                                   department="Technology", min_probability=0.5)
    _close(_rows(panels["summary_kpis"]), _rows(log_reports.filtered_summary_kpis(spark, sf001)))
    rows = dashboard.report_rows(panels).collect()
    assert {r.panel for r in rows} == set(dashboard.PANEL_ORDER) - {"browse"} | (
        {"browse"} if panels["browse"].count() else set())
    kpis = [json.loads(r.payload) for r in rows if r.panel == "summary_kpis"]
    assert kpis[0]["department"] == "Technology"


@pytest.mark.parametrize("filters", [{}, {"risk": "medium", "min_probability": 0.5}, {"department": "nobody"}])
def test_shared_cells_give_the_panels_of_separate_reads(spark, sf0001, filters):
    log = load_prediction_log(spark, sf0001)
    panels, batch = dashboard.risk_report(log, **filters), reports.batch_log(log)
    rows = reports.filter_predictions(batch, **filters)
    _close(_rows(panels["probability_histogram"]), _rows(reports.probability_histogram(rows)))
    _close(_rows(panels["insights"]), _rows(reports.insights(rows)))
    _close(_rows(panels["department_options"]), _rows(reports.distinct_departments(batch)))


def test_nan_probability_meets_no_minimum(spark, sf0001):
    log = load_prediction_log(spark, sf0001).withColumn("churn_probability", F.lit(float("nan")))
    assert reports.filter_predictions(log).count() == 0
    assert dashboard.risk_report(log)["summary_kpis"].first().predictions == 0
