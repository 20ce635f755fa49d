"""Prediction-log reports against their check SQL, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlake.operators import reports
from churnlake.operators.ordered import rows_around
from churnlake.plans import log_reports
from churnlake.sources.schemas import PREDICTION_LOG
from conftest import duck, normalise

SQL_JOBS = sorted(n[:-4].lower() for n in dir(log_reports)
                  if n.endswith("_SQL") and not n.startswith("_"))


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_check_sql(spark, checked_dir, name):
    got = getattr(log_reports, name)(spark, checked_dir)
    expected = duck(checked_dir).execute(getattr(log_reports, name.upper() + "_SQL"))
    assert got.columns == [d[0] for d in expected.description]
    assert normalise(got.collect()) == normalise(expected.fetchall())


def _log(spark, rows):
    base = dict(id=1, department_name="Sales", gender="F", job_title="Rep", salary=50000.0,
                performance_score=3.0, engagement_score=3.5, absenteeism_rate=0.01,
                overtime_hours_monthly=5.0, promoted_last_2y=False, churn_probability=0.5,
                churn_risk_label="medium", prediction_source="batch",
                created_at=dt.datetime(2024, 1, 1))
    return spark.createDataFrame([{**base, **r} for r in rows], PREDICTION_LOG)


def test_empty_filter_gives_zero_kpis(spark):
    log = _log(spark, [{"id": 1}])
    kept = reports.filter_predictions(log, risk="high", department="Nowhere")
    row = reports.summary_kpis(kept, "Nowhere").first()
    assert (row.predictions, row.mean_probability, row.high_count, row.department) == (0, 0.0, 0, "Nowhere")


def test_histogram_bins_edges(spark):
    log = _log(spark, [{"id": 1, "churn_probability": 0.0}, {"id": 2, "churn_probability": 0.15},
                       {"id": 3, "churn_probability": 1.0},
                       {"id": 4, "churn_probability": float("nan")}])
    bins = {r.bin: r.predictions for r in reports.probability_histogram(log).collect()}
    assert bins == {0: 1, 3: 1, 19: 1}


def test_contrast_cohorts_and_ties(spark):
    # Engagement exactly 3 belongs to neither cohort; NaN belongs to neither.
    log = _log(spark, [{"id": 1, "engagement_score": 3.0, "churn_probability": 0.9},
                       {"id": 2, "engagement_score": 2.0, "churn_probability": 0.4},
                       {"id": 3, "engagement_score": 4.5, "churn_probability": 0.4},
                       {"id": 4, "engagement_score": float("nan"), "churn_probability": 0.9}])
    row = reports.risk_contrast(log, reports.contrast_by_name("engagement")).first()
    assert (row.exposed_rows, row.comparison_rows) == (1, 1)
    assert row.fired is False  # equal means do not fire


def test_contrast_with_empty_cohort_does_not_fire(spark):
    log = _log(spark, [{"id": 1, "salary": 30000.0, "churn_probability": 0.9}])
    row = reports.risk_contrast(log, reports.contrast_by_name("salary")).first()
    assert row.comparison_rows == 0 and row.comparison_mean is None and row.fired is False


def test_insights_on_empty_log(spark):
    rows = reports.insights(_log(spark, [{"id": 1}]).where(F.lit(False))).collect()
    assert [(r.position, r.insight) for r in rows] == [(1, "no_data")]


def test_insights_positions_have_no_gaps(spark):
    log = _log(spark, [
        {"id": 1, "department_name": "A", "salary": 30000.0, "churn_probability": 0.9},
        {"id": 2, "department_name": "B", "salary": 90000.0, "churn_probability": 0.1},
    ])
    rows = reports.insights(log).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert rows[0].insight == "top_department" and rows[0].department_name == "A"
    assert "salary" in [r.insight for r in rows]


def test_top_department_tie_goes_to_smallest_name(spark):
    log = _log(spark, [{"id": 1, "department_name": "b", "churn_probability": 0.5},
                       {"id": 2, "department_name": "B", "churn_probability": 0.5}])
    assert reports.top_risk_department(log).first().department_name == "B"


def test_browse_past_the_end_is_empty(spark):
    log = _log(spark, [{"id": i} for i in range(1, 6)])
    assert reports.browse_predictions(log, page=2, page_size=12).count() == 0
    page = reports.browse_predictions(log, page=2, page_size=2).collect()
    assert [r.position for r in page] == [3, 4]


def test_repeated_appends_treat_nan_as_equal(spark):
    nan = float("nan")
    log = _log(spark, [{"id": 1, "engagement_score": nan}, {"id": 2, "engagement_score": nan},
                       {"id": 3, "engagement_score": None}, {"id": 4, "engagement_score": None},
                       {"id": 5, "engagement_score": 1.0}])
    row = reports.repeated_appends(log).first()
    assert (row.predictions, row.distinct_predictions, row.extra_copies) == (5, 3, 2)


def test_unmatched_names_suggest_normalised_match(spark):
    log = _log(spark, [{"id": 1, "department_name": " Sales"}, {"id": 2, "department_name": "SALES"},
                       {"id": 3, "department_name": "Ｓａｌｅｓ"}, {"id": 4, "department_name": "Ventas"},
                       {"id": 5, "department_name": "Sales"}])
    departments = spark.createDataFrame([(4, "Sales"), (10, "sales")], "id int, department_name string")
    from churnlake.operators.departments import unmatched_department_names
    got = {r.department_name: r.suggested_department
           for r in unmatched_department_names(log, departments).collect()}
    assert got == {" Sales": "Sales", "SALES": "Sales", "Ｓａｌｅｓ": "Sales", "Ventas": None}


def test_browse_custom_order_pages_do_not_overlap(spark):
    log = _log(spark, [{"id": i, "churn_probability": 0.5 if i % 2 else 0.9} for i in range(1, 8)])
    order = [("churn_probability", True)]
    first = reports.browse_predictions(log, page=1, page_size=3, order_by=order).collect()
    second = reports.browse_predictions(log, page=2, page_size=3, order_by=order).collect()
    assert [r.id for r in first] == [2, 4, 6] and [r.id for r in second] == [1, 3, 5]
    assert [r.position for r in second] == [4, 5, 6]


@pytest.mark.parametrize("order", [[("created_at", True), ("id", False)], [("p", True), ("created_at", False), ("id", False)],
                                   [("p", False), ("id", False)], [("id", False)]])
def test_deep_pages_equal_the_full_sort(spark, order):
    """Half of the made-up rows share one time; scores have nulls, NaN and ties."""
    log = spark.range(5000).selectExpr(
        "id + 9007199254740993 as id",
        "timestamp_ntz '2024-01-01 00:00:00' + make_dt_interval(if(id % 2 = 0, 0, id % 300)) as created_at",
        "case id % 7 when 0 then null when 1 then double('nan') else double(id % 40) end as p").repartition(4)
    keys = [F.col(c).desc() if desc else F.col(c).asc() for c, desc in order]
    everything = [r.id for r in log.orderBy(*keys).collect()]
    for start in (0, 700, 2499, 4990, 5000):
        rows, skipped = rows_around(log, order, start, 12, rows_per_range=100)
        assert [r.id for r in rows.orderBy(*keys).offset(skipped).limit(12).collect()] == everything[start:start + 12]
        assert rows.count() <= 1000
