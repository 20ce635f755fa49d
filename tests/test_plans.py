"""Plan checks: work stays in the JVM and scans read only what they need."""

from __future__ import annotations

import pytest

from churnlake.operators import reports
from churnlake.plans import employee_reports, log_reports, model_prep, refresh, scoring
from churnlake.sources.tables import load_prediction_log

JOBS = [
    log_reports.batch_run_summary, log_reports.repeated_batch_appends,
    log_reports.department_average_risk, log_reports.churn_insights,
    log_reports.top_risk_predictions, log_reports.browse_predictions,
    log_reports.risk_band_audit, log_reports.job_title_risk_ranking,
    employee_reports.rule_risk_scores, employee_reports.salary_percentile_in_department,
    employee_reports.employee_risk_watchlist, employee_reports.rule_roc_auc,
    employee_reports.rule_pr_curve, model_prep.stratified_split,
    refresh.refresh_change_summary, refresh.extract_constraint_report,
    scoring.rejection_reason_counts, scoring.rule_score_requests,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_log_scan_pushes_source_filter_and_prunes_columns(spark, sf0001):
    plan = _plan(log_reports.batch_summary_kpis(spark, sf0001))
    assert "EqualTo(prediction_source,batch)" in plan
    assert "ReadSchema: struct<churn_probability:double,churn_risk_label:string,prediction_source:string>" in plan


def test_watchlist_limits_each_department_before_the_shuffle(spark, sf0001):
    assert "WindowGroupLimit" in _plan(employee_reports.employee_risk_watchlist(spark, sf0001))


def test_filters_set_to_all_are_omitted(spark, sf0001):
    log = reports.batch_log(load_prediction_log(spark, sf0001))
    assert reports.filter_predictions(log).count() == log.count()
    plan = reports.filter_predictions(log, "high")._jdf.queryExecution().optimizedPlan().toString()
    assert "churn_risk_label" in plan and "department_name = " not in plan


def test_command_line_runs_a_job(spark, sf0001, tmp_path, capsys):
    from churnlake import cli
    out = str(tmp_path / "ranking")
    cli.main(["rule_department_risk_ranking", sf0001, "--output", out])
    written = spark.read.parquet(out)
    assert written.count() == employee_reports.rule_department_risk_ranking(spark, sf0001).count()
    assert "train_churn_model" in cli.jobs() and len(cli.jobs()) >= 60


def test_every_job_documents_what_it_returns():
    from churnlake import cli
    undocumented = [name for name, fn in cli.jobs().items() if not (fn.__doc__ or "").strip()]
    assert not undocumented
