"""Command line: run one job over a tables folder.

    spark-submit -m churnlake JOB TABLES_DIR [--output PATH] [--show N]
    python -m churnlake JOB TABLES_DIR

Without ``--output`` the first rows are printed; with it the result is
written as Parquet (overwriting PATH).
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from churnlake.plans import (dashboard, employee_reports, follow_up_reports, log_reports, log_upkeep, migration,
                             model_prep, refresh, scoring, streams, training)
from churnlake.session import build_session

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job by name."""
    return {
        "batch_run_summary": log_reports.batch_run_summary,
        "latest_batch_run_department_risk": log_reports.latest_batch_run_department_risk,
        "repeated_batch_appends": log_reports.repeated_batch_appends,
        "unmatched_department_names": log_reports.unmatched_department_names,
        "department_risk_scorecard": employee_reports.department_risk_scorecard,
        "refresh_change_summary": refresh.refresh_change_summary,
        "employee_risk_watchlist": employee_reports.employee_risk_watchlist,
        "build_training_frame": employee_reports.build_training_frame,
        "salary_percentile_in_department": employee_reports.salary_percentile_in_department,
        "department_risk_lookups": log_reports.department_risk_lookups,
        "rule_risk_scores": employee_reports.rule_risk_scores,
        "risk_band_audit": log_reports.risk_band_audit,
        "load_employees": employee_reports.load_employees_table,
        "employee_constraint_report": refresh.employee_constraint_report,
        "extract_constraint_report": refresh.extract_constraint_report,
        "prediction_log_constraint_report": refresh.prediction_log_constraint_report,
        "ensure_departments": refresh.ensure_departments,
        "validate_score_requests": scoring.validate_score_requests,
        "rejection_reason_counts": scoring.rejection_reason_counts,
        "top_risk_department": log_reports.top_risk_department,
        "engagement_risk_contrast": log_reports.engagement_risk_contrast,
        "overtime_risk_contrast": log_reports.overtime_risk_contrast,
        "salary_risk_contrast": log_reports.salary_risk_contrast,
        "promotion_risk_contrast": log_reports.promotion_risk_contrast,
        "churn_insights": log_reports.churn_insights,
        "top_risk_predictions": log_reports.top_risk_predictions,
        "recent_api_predictions": log_reports.recent_api_predictions,
        "browse_predictions": log_reports.browse_predictions,
        "train_churn_model": training.train_churn_model,
        "batch_score_employees": scoring.batch_score_employees,
        "score_request_stream": streams.score_request_stream,
        "refresh_employees_from_extract": refresh.refresh_employees_from_extract,
        "risk_report_dashboard": dashboard.risk_report_dashboard,
        "monitor_prediction_stream": streams.monitor_prediction_stream,
        "rule_department_risk_ranking": employee_reports.rule_department_risk_ranking,
        "migrate_prediction_log": migration.migrate_prediction_log,
        "compact_prediction_log": migration.compact_prediction_log,
        "stratified_split": model_prep.stratified_split,
        "numeric_medians": model_prep.numeric_medians,
        "approx_numeric_medians": model_prep.approx_numeric_medians,
        "standardization_stats": model_prep.standardization_stats,
        "categorical_modes": model_prep.categorical_modes,
        "one_hot_categories": model_prep.one_hot_categories,
        "design_matrix": model_prep.design_matrix,
        "predictions_by_source": log_reports.predictions_by_source,
        "filtered_batch_predictions": log_reports.filtered_batch_predictions,
        "batch_summary_kpis": log_reports.batch_summary_kpis,
        "filtered_summary_kpis": log_reports.filtered_summary_kpis,
        "batch_risk_band_counts": log_reports.batch_risk_band_counts,
        "department_average_risk": log_reports.department_average_risk,
        "department_prediction_volume": log_reports.department_prediction_volume,
        "probability_histogram": log_reports.probability_histogram,
        "logged_departments": log_reports.logged_departments,
        "api_summary_kpis": log_reports.api_summary_kpis,
        "api_risk_band_counts": log_reports.api_risk_band_counts,
        "rule_score_employees": scoring.rule_score_employees,
        "rule_score_requests": scoring.rule_score_requests,
        "rule_score_request_stream": streams.rule_score_request_stream,
        "rule_pr_curve": employee_reports.rule_pr_curve,
        "rule_best_f1_threshold": employee_reports.rule_best_f1_threshold,
        "rule_roc_auc": employee_reports.rule_roc_auc,
        "rule_f1_at_serving_threshold": employee_reports.rule_f1_at_serving_threshold,
        "rule_confusion_matrix": employee_reports.rule_confusion_matrix,
        "rule_classification_report": employee_reports.rule_classification_report,
        "job_title_risk_ranking": log_reports.job_title_risk_ranking,
        "monthly_api_volume": log_reports.monthly_api_volume,
        "batch_run_drift": log_reports.batch_run_drift,
        "model_scorecard_agreement": scoring.model_scorecard_agreement,
        "department_attrition_by_hire_year": employee_reports.department_attrition_by_hire_year,
        "api_input_quality": log_reports.api_input_quality,
        "request_latency_profile": follow_up_reports.request_latency_profile,
        "search_batch_predictions": follow_up_reports.search_batch_predictions,
        "new_high_risk_employees": follow_up_reports.new_high_risk_employees,
        "batch_score_calibration": follow_up_reports.batch_score_calibration,
        "training_run_comparison": follow_up_reports.training_run_comparison,
        "churn_model_holdout_report": training.churn_model_holdout_report,
        "churn_model_drivers": training.churn_model_drivers,
        "repair_prediction_log": log_upkeep.repair_prediction_log,
        "scoring_input_drift": log_upkeep.scoring_input_drift,
    }


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="churnlake", description="Run one churnlake job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = build_session()
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
