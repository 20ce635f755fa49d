"""Report jobs over the prediction log.

The batch log is the rows with prediction_source 'batch', the API log those
with 'api'.  Reports count predictions, not people: re-appended runs count
every time.  A check SQL statement (DuckDB dialect, tables as views)
sits beside each job whose result it states exactly; the test suite compares
the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators import departments as dept_ops
from churnlake.operators import reports
from churnlake.sources.tables import load_departments, load_prediction_log


def _nan(col: str) -> str:
    """Check-SQL test for NaN that also catches NaNs DuckDB's isnan misses."""
    return f"coalesce(lower(CAST({col} AS VARCHAR)) IN ('nan', '-nan'), false)"


def _num(col: str) -> str:
    """Check-SQL value with NaN read as null."""
    return f"(CASE WHEN {_nan(col)} THEN NULL ELSE {col} END)"


def _batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.batch_log(load_prediction_log(spark, tables_dir))


def _api(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.api_log(load_prediction_log(spark, tables_dir))


def batch_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch run: predictions, mean probability and band counts."""
    return reports.batch_run_summary(_batch(spark, tables_dir))


BATCH_RUN_SUMMARY_SQL = f"""
SELECT created_at, count(*) AS predictions,
       avg({_num("churn_probability")}) AS mean_probability,
       count_if(churn_risk_label = 'low') AS low, count_if(churn_risk_label = 'medium') AS medium,
       count_if(churn_risk_label = 'high') AS high
FROM prediction_logs WHERE prediction_source = 'batch' GROUP BY created_at
"""


def latest_batch_run_department_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-department risk of the newest batch run only."""
    return reports.latest_run_department_risk(_batch(spark, tables_dir))


LATEST_BATCH_RUN_DEPARTMENT_RISK_SQL = f"""
SELECT department_name, count(*) AS predictions,
       avg({_num("churn_probability")}) AS mean_probability
FROM prediction_logs
WHERE prediction_source = 'batch'
  AND created_at = (SELECT max(created_at) FROM prediction_logs WHERE prediction_source = 'batch')
GROUP BY department_name
"""


def repeated_batch_appends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch run: rows, distinct rows ignoring id, extra copies."""
    return reports.repeated_appends(_batch(spark, tables_dir))


REPEATED_BATCH_APPENDS_SQL = """
WITH per_row AS (
  SELECT created_at, count(*) AS copies FROM prediction_logs WHERE prediction_source = 'batch'
  GROUP BY ALL_COLUMNS_BUT_ID)
SELECT created_at, sum(copies)::BIGINT AS predictions, count(*) AS distinct_predictions,
       (sum(copies) - count(*))::BIGINT AS extra_copies
FROM per_row GROUP BY created_at
""".replace("ALL_COLUMNS_BUT_ID", "department_name, gender, job_title, salary, performance_score, "
            "engagement_score, absenteeism_rate, overtime_hours_monthly, promoted_last_2y, "
            "churn_probability, churn_risk_label, prediction_source, created_at")


def unmatched_department_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged department names that match no department exactly, with counts
    and the department they most likely mean."""
    return dept_ops.unmatched_department_names(
        load_prediction_log(spark, tables_dir), load_departments(spark, tables_dir))


def department_risk_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed attrition rate and market risk of every logged department name."""
    return dept_ops.department_lookups(load_prediction_log(spark, tables_dir))


DEPARTMENT_RISK_LOOKUPS_SQL = """
SELECT department_name,
  CASE department_name WHEN 'Sales' THEN 0.53 WHEN 'Technology' THEN 0.32 WHEN 'HR' THEN 0.41
    WHEN 'Finance' THEN 0.38 WHEN 'Operations' THEN 0.47 ELSE 0.40 END::DOUBLE AS dept_attrition_rate,
  CASE department_name WHEN 'Sales' THEN 0.8 WHEN 'Technology' THEN 0.4 WHEN 'HR' THEN 0.5
    WHEN 'Finance' THEN 0.6 WHEN 'Operations' THEN 0.7 ELSE 0.5 END::DOUBLE AS dept_market_risk
FROM (SELECT DISTINCT department_name FROM prediction_logs)
"""


def risk_band_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged rows whose stored band disagrees with the band rule."""
    return reports.band_disagreements(load_prediction_log(spark, tables_dir))


RISK_BAND_AUDIT_SQL = f"""
WITH b AS (
  SELECT id, prediction_source, created_at, churn_probability, churn_risk_label,
    CASE WHEN {_nan("churn_probability")} THEN NULL WHEN churn_probability >= 0.7 THEN 'high'
         WHEN churn_probability >= 0.4 THEN 'medium' ELSE 'low' END AS expected_label
  FROM prediction_logs)
SELECT * FROM b WHERE expected_label IS NULL OR expected_label IS DISTINCT FROM churn_risk_label
"""


def top_risk_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch department with the highest mean probability (ties to the smallest name), mean to 4 places."""
    return reports.top_risk_department(_batch(spark, tables_dir))


TOP_RISK_DEPARTMENT_SQL = f"""
SELECT department_name, round(m, 4) AS mean_probability FROM (
  SELECT department_name, avg({_num("churn_probability")}) AS m FROM prediction_logs
  WHERE prediction_source = 'batch' GROUP BY department_name)
ORDER BY m DESC, department_name LIMIT 1
"""


def _contrast_job(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return reports.risk_contrast(_batch(spark, tables_dir), reports.contrast_by_name(name))
    return job


def engagement_risk_contrast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low (< 3) against high (>= 4) engagement."""
    return _contrast_job("engagement")(spark, tables_dir)


def overtime_risk_contrast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """More than 20 against at most 10 overtime hours a month."""
    return _contrast_job("overtime")(spark, tables_dir)


def salary_risk_contrast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary under 40000 against over 70000."""
    return _contrast_job("salary")(spark, tables_dir)


def promotion_risk_contrast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not promoted against promoted in the last two years."""
    return _contrast_job("promotion")(spark, tables_dir)


def _contrast_sql(exposed: str, comparison: str) -> str:
    p = _num("churn_probability")
    return f"""
SELECT count_if({exposed}) AS exposed_rows, count_if({comparison}) AS comparison_rows,
       avg(CASE WHEN {exposed} THEN {p} END) AS exposed_mean,
       avg(CASE WHEN {comparison} THEN {p} END) AS comparison_mean,
       coalesce(count_if({exposed}) > 0 AND count_if({comparison}) > 0
         AND avg(CASE WHEN {exposed} THEN {p} END)
           > avg(CASE WHEN {comparison} THEN {p} END), false) AS fired
FROM prediction_logs WHERE prediction_source = 'batch'
"""


ENGAGEMENT_RISK_CONTRAST_SQL = _contrast_sql(
    f"coalesce({_num('engagement_score')} < 3, false)",
    f"coalesce({_num('engagement_score')} >= 4, false)")
OVERTIME_RISK_CONTRAST_SQL = _contrast_sql(
    f"coalesce({_num('overtime_hours_monthly')} > 20, false)",
    f"coalesce({_num('overtime_hours_monthly')} <= 10, false)")
SALARY_RISK_CONTRAST_SQL = _contrast_sql(
    f"coalesce({_num('salary')} < 40000, false)",
    f"coalesce({_num('salary')} > 70000, false)")
PROMOTION_RISK_CONTRAST_SQL = _contrast_sql(
    "coalesce(promoted_last_2y = false, false)", "coalesce(promoted_last_2y = true, false)")


def churn_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered insights with suggested actions."""
    return reports.insights(_batch(spark, tables_dir))


def top_risk_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten batch predictions with the highest probability."""
    return reports.top_risk(_batch(spark, tables_dir), 10)


TOP_RISK_PREDICTIONS_SQL = """
SELECT row_number() OVER (ORDER BY churn_probability DESC, created_at DESC, id)::INTEGER AS rank, *
FROM prediction_logs WHERE prediction_source = 'batch'
ORDER BY churn_probability DESC, created_at DESC, id LIMIT 10
"""


def recent_api_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest API predictions."""
    return reports.recent_predictions(_api(spark, tables_dir), 10)


RECENT_API_PREDICTIONS_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, id)::INTEGER AS rank, *
FROM prediction_logs WHERE prediction_source = 'api'
ORDER BY created_at DESC, id LIMIT 10
"""


def browse_predictions(spark: SparkSession, tables_dir: str, column: str = "job_title",
                       value: str = "Sales Representative", page: int = 3,
                       page_size: int = 12) -> DataFrame:
    """Page 3 (12 rows a page) of batch rows of one job title, newest first."""
    return reports.browse_predictions(_batch(spark, tables_dir), column, value, page, page_size)


BROWSE_PREDICTIONS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY created_at DESC, id)::INTEGER AS position, *
  FROM prediction_logs WHERE prediction_source = 'batch' AND job_title = 'Sales Representative')
WHERE position BETWEEN 25 AND 36
"""


def predictions_by_source(spark: SparkSession, tables_dir: str, source: str = "api") -> DataFrame:
    """Every row of one source with all log columns, newest first."""
    return reports.predictions_newest_first(load_prediction_log(spark, tables_dir), source)


PREDICTIONS_BY_SOURCE_SQL = """
SELECT * FROM prediction_logs WHERE prediction_source = 'api' ORDER BY created_at DESC, id
"""


def filtered_batch_predictions(spark: SparkSession, tables_dir: str, risk: str = "high",
                               department: str = "Sales",
                               min_probability: float = 0.75) -> DataFrame:
    """Batch rows passing the report filters."""
    return reports.filter_predictions(_batch(spark, tables_dir), risk, department, min_probability)


FILTERED_BATCH_PREDICTIONS_SQL = """
SELECT * FROM prediction_logs WHERE prediction_source = 'batch' AND churn_risk_label = 'high'
  AND department_name = 'Sales' AND churn_probability >= 0.75
"""


def batch_summary_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the whole batch log."""
    return reports.summary_kpis(_batch(spark, tables_dir), "All")


BATCH_SUMMARY_KPIS_SQL = f"""
SELECT count(*) AS predictions, coalesce(round(avg({_num("churn_probability")}), 4), 0.0) AS mean_probability,
       count_if(churn_risk_label = 'high') AS high_count, 'All' AS department
FROM prediction_logs WHERE prediction_source = 'batch'
"""


def filtered_summary_kpis(spark: SparkSession, tables_dir: str, risk: str = "medium",
                          department: str = "Technology",
                          min_probability: float = 0.5) -> DataFrame:
    """Headline figures after the report filters."""
    kept = reports.filter_predictions(_batch(spark, tables_dir), risk, department, min_probability)
    return reports.summary_kpis(kept, department if department != reports.ALL else "All")


FILTERED_SUMMARY_KPIS_SQL = f"""
SELECT count(*) AS predictions, coalesce(round(avg({_num("churn_probability")}), 4), 0.0) AS mean_probability,
       count_if(churn_risk_label = 'high') AS high_count, 'Technology' AS department
FROM prediction_logs WHERE prediction_source = 'batch' AND churn_risk_label = 'medium'
  AND department_name = 'Technology' AND churn_probability >= 0.5
"""


def batch_risk_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch predictions per stored risk band, largest first."""
    return reports.risk_label_counts(_batch(spark, tables_dir))


BATCH_RISK_BAND_COUNTS_SQL = """
SELECT churn_risk_label, count(*) AS predictions FROM prediction_logs
WHERE prediction_source = 'batch' GROUP BY churn_risk_label
"""


def department_average_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean probability and volume of batch predictions per exact department name, highest mean first."""
    return reports.department_avg_risk(_batch(spark, tables_dir))


DEPARTMENT_AVERAGE_RISK_SQL = f"""
SELECT department_name, avg({_num("churn_probability")}) AS mean_probability, count(*) AS predictions
FROM prediction_logs WHERE prediction_source = 'batch' GROUP BY department_name
"""


def department_prediction_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch predictions per exact department name, largest first."""
    return reports.department_volume(_batch(spark, tables_dir))


DEPARTMENT_PREDICTION_VOLUME_SQL = """
SELECT department_name, count(*) AS predictions FROM prediction_logs
WHERE prediction_source = 'batch' GROUP BY department_name
"""


def probability_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch probabilities over twenty equal bins of [0, 1] (NaN left out)."""
    return reports.probability_histogram(_batch(spark, tables_dir), 20)


PROBABILITY_HISTOGRAM_SQL = f"""
SELECT bin, bin / 20.0::DOUBLE AS lower, (bin + 1) / 20.0::DOUBLE AS upper, count(*) AS predictions FROM (
  SELECT least(floor(churn_probability * 20), 19)::INTEGER AS bin FROM prediction_logs
  WHERE prediction_source = 'batch' AND NOT {_nan("churn_probability")})
GROUP BY bin
"""


def logged_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct department names of the batch log, ascending: the department filter's options."""
    return reports.distinct_departments(_batch(spark, tables_dir))


LOGGED_DEPARTMENTS_SQL = """
SELECT DISTINCT department_name FROM prediction_logs
WHERE prediction_source = 'batch' AND department_name IS NOT NULL
"""


def api_summary_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, high-band count and rounded mean probability of API predictions."""
    return reports.api_kpis(_api(spark, tables_dir))


API_SUMMARY_KPIS_SQL = f"""
SELECT count(*) AS predictions, count_if(churn_risk_label = 'high') AS high_count,
       coalesce(round(avg({_num("churn_probability")}), 4), 0.0) AS mean_probability
FROM prediction_logs WHERE prediction_source = 'api'
"""


def api_risk_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API predictions per stored risk band, largest first."""
    return reports.risk_label_counts(_api(spark, tables_dir))


API_RISK_BAND_COUNTS_SQL = """
SELECT churn_risk_label, count(*) AS predictions FROM prediction_logs
WHERE prediction_source = 'api' GROUP BY churn_risk_label
"""


def job_title_risk_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch predictions per exact job title: volume, mean probability, high
    band rows and rank by mean probability."""
    return reports.job_title_risk(_batch(spark, tables_dir))


JOB_TITLE_RISK_RANKING_SQL = f"""
WITH t AS (
  SELECT job_title, count(*) AS predictions, avg({_num("churn_probability")}) AS mean_probability,
         count_if(churn_risk_label = 'high') AS high_count
  FROM prediction_logs WHERE prediction_source = 'batch' GROUP BY job_title)
SELECT *, row_number() OVER (ORDER BY mean_probability DESC NULLS LAST, job_title)::INTEGER AS rank FROM t
"""


def monthly_api_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API predictions per calendar month: volume, mean probability and the
    share in the high band."""
    return reports.monthly_volume(_api(spark, tables_dir))


MONTHLY_API_VOLUME_SQL = f"""
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS predictions,
       avg({_num("churn_probability")}) AS mean_probability,
       count_if(churn_risk_label = 'high') / count(*) AS high_share
FROM prediction_logs WHERE prediction_source = 'api' GROUP BY 1
"""


def batch_run_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch run: mean probability and high share, and their change from
    the previous run, to spot shifts between scoring runs."""
    return reports.run_drift(_batch(spark, tables_dir))


BATCH_RUN_DRIFT_SQL = f"""
WITH r AS (
  SELECT created_at, count(*) AS predictions, avg({_num("churn_probability")}) AS mean_probability,
         count_if(churn_risk_label = 'high') / count(*) AS high_share
  FROM prediction_logs WHERE prediction_source = 'batch' GROUP BY created_at)
SELECT created_at, predictions, mean_probability, high_share,
       mean_probability - lag(mean_probability) OVER (ORDER BY created_at) AS mean_change,
       high_share - lag(high_share) OVER (ORDER BY created_at) AS high_share_change
FROM r
"""


# Documented ranges of the scoring inputs: scores on 1-5, absenteeism a
# share of days, overtime hours and salary not negative (salary above 0).
SCORE_RANGE = (1.0, 5.0)
SHARE_RANGE = (0.0, 1.0)


def api_input_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of API predictions: rows, rows whose department name matches
    no department exactly, rows with a measure outside its documented range
    (NaN included), and both as shares; to track what callers send."""
    api = _api(spark, tables_dir)
    known = load_departments(spark, tables_dir).select(
        F.col("department_name").alias("_known")).distinct()
    marked = api.join(known, api["department_name"] == known["_known"], "left")

    def outside(col: str, low: float, high: float | None) -> Column:
        c = F.col(col)
        bad = F.isnan(c) | (c < low) | ((c > high) if high is not None else F.lit(False))
        return F.coalesce(bad, F.lit(False))

    bad_measure = (outside("performance_score", *SCORE_RANGE) | outside("engagement_score", *SCORE_RANGE)
                   | outside("absenteeism_rate", *SHARE_RANGE)
                   | outside("overtime_hours_monthly", 0.0, None)
                   | F.coalesce(F.isnan(F.col("salary")) | (F.col("salary") <= 0), F.lit(False)))
    day = F.to_date(F.col("created_at")).alias("day")
    return marked.groupBy(day).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(F.col("_known").isNull()).alias("unknown_department"),
        F.count_if(bad_measure).alias("out_of_range"),
    ).select("day", "predictions", "unknown_department", "out_of_range",
             (F.col("unknown_department") / F.col("predictions")).alias("unknown_department_share"),
             (F.col("out_of_range") / F.col("predictions")).alias("out_of_range_share")
             ).orderBy("day")


API_INPUT_QUALITY_SQL = f"""
WITH a AS (
  SELECT CAST(created_at AS DATE) AS day,
    department_name NOT IN (SELECT department_name FROM departments) AS unknown,
    {_nan("performance_score")} OR performance_score < 1 OR performance_score > 5
    OR {_nan("engagement_score")} OR engagement_score < 1 OR engagement_score > 5
    OR {_nan("absenteeism_rate")} OR absenteeism_rate < 0 OR absenteeism_rate > 1
    OR {_nan("overtime_hours_monthly")} OR overtime_hours_monthly < 0
    OR {_nan("salary")} OR salary <= 0 AS bad
  FROM prediction_logs WHERE prediction_source = 'api')
SELECT day, count(*) AS predictions, count_if(unknown) AS unknown_department,
       count_if(bad) AS out_of_range, count_if(unknown) / count(*) AS unknown_department_share,
       count_if(bad) / count(*) AS out_of_range_share
FROM a GROUP BY day
"""
