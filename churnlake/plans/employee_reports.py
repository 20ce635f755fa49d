"""Jobs over the employees table: features, the fixed scorecard, its
evaluation against observed attrition, and department views.

Employees are always inner-joined to departments on department_id = id
first, with NaN measures read as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.functions import lookups
from churnlake.functions.scoring import SERVING_THRESHOLD, risk_label, rule_score
from churnlake.operators import evaluation, features
from churnlake.operators.scorecard import rule_pairs, rule_risk_scores as score_frame
from churnlake.sources.tables import load_departments, load_employees


def employees_with_departments(spark: SparkSession, tables_dir: str,
                               keep: tuple[str, ...] = ("employee_code",)) -> DataFrame:
    return features.employee_frame(load_employees(spark, tables_dir),
                                   load_departments(spark, tables_dir), True, keep)


def load_employees_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employees table read with its declared schema (a mismatch raises),
    NaN measures as null."""
    return load_employees(spark, tables_dir)


def build_training_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined employees with the four engineered features and the 0/1 label."""
    return features.training_frame(load_employees(spark, tables_dir),
                                   load_departments(spark, tables_dir))


def salary_percentile_in_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-rank salary percentile within each exact department name."""
    frame = employees_with_departments(spark, tables_dir, keep=("id",))
    return features.salary_pct_in_dept(frame.select("id", "department_name", "salary"))


def rule_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorecard probability, band and serving decision per employee."""
    return score_frame(employees_with_departments(spark, tables_dir))


RULE_POINTS_SQL = """
least(greatest(8
  + CASE WHEN engagement_score < 3 THEN 25 ELSE 0 END
  + CASE WHEN performance_score < 3 THEN 10 ELSE 0 END
  + CASE WHEN absenteeism_rate > 0.08 THEN 18 ELSE 0 END
  + CASE WHEN overtime_hours_monthly > 20 THEN 12 ELSE 0 END
  + CASE WHEN promoted_last_2y = false THEN 7 ELSE 0 END
  + CASE WHEN department_name IN ('Sales', 'Operations') THEN 5 ELSE 0 END
  + CASE WHEN salary < 45000 THEN 8 ELSE 0 END, 2), 85)
"""

# Employees joined to departments with NaN measures as null (DuckDB dialect).
_EMPLOYEE_FRAME_SQL = """
SELECT e.id, e.employee_code, d.department_name, e.gender, e.job_title,
  CASE WHEN lower(CAST(e.salary AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE e.salary END AS salary,
  CASE WHEN lower(CAST(e.performance_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE e.performance_score END AS performance_score,
  CASE WHEN lower(CAST(e.engagement_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE e.engagement_score END AS engagement_score,
  CASE WHEN lower(CAST(e.absenteeism_rate AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE e.absenteeism_rate END AS absenteeism_rate,
  CASE WHEN lower(CAST(e.overtime_hours_monthly AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE e.overtime_hours_monthly END AS overtime_hours_monthly,
  e.promoted_last_2y, e.attrition_flag
FROM employees e JOIN departments d ON e.department_id = d.id
"""

RULE_RISK_SCORES_SQL = f"""
WITH f AS ({_EMPLOYEE_FRAME_SQL}), s AS (SELECT employee_code, ({RULE_POINTS_SQL}) / 100.0 AS rule_score FROM f)
SELECT employee_code, rule_score,
  CASE WHEN rule_score >= 0.7 THEN 'high' WHEN rule_score >= 0.4 THEN 'medium' ELSE 'low' END AS risk_band,
  CASE WHEN rule_score >= {SERVING_THRESHOLD!r} THEN 1 ELSE 0 END AS predicted_label
FROM s
"""


def department_risk_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department row (also those without employees): headcount,
    leavers, observed attrition, mean scorecard risk and the fixed lookups."""
    departments = load_departments(spark, tables_dir)
    scored = features.employee_frame(load_employees(spark, tables_dir), departments, True,
                                     keep=("department_id",)) \
        .withColumn("rule_score", rule_score())
    per_dept = scored.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count_if(F.col("attrition_flag")).alias("leavers"),
        F.avg("rule_score").alias("mean_rule_score"))
    d = departments.select(F.col("id").alias("department_id"), "department_name")
    joined = d.join(per_dept, on="department_id", how="left")
    return joined.select(
        "department_id", "department_name",
        F.coalesce(F.col("employees"), F.lit(0)).cast("long").alias("employees"),
        F.coalesce(F.col("leavers"), F.lit(0)).cast("long").alias("leavers"),
        F.try_divide(F.col("leavers").cast("double"), F.col("employees")).alias("observed_attrition_rate"),
        "mean_rule_score",
        lookups.dept_attrition_rate(F.col("department_name")).alias("dept_attrition_rate"),
        lookups.dept_market_risk(F.col("department_name")).alias("dept_market_risk"),
    ).orderBy("department_id")


DEPARTMENT_RISK_SCORECARD_SQL = f"""
WITH f AS ({_EMPLOYEE_FRAME_SQL.replace("SELECT e.id,", "SELECT e.id, e.department_id,")}),
agg AS (SELECT department_id, count(*) AS employees, count_if(attrition_flag) AS leavers,
          avg(({RULE_POINTS_SQL}) / 100.0) AS mean_rule_score FROM f GROUP BY department_id)
SELECT d.id AS department_id, d.department_name, coalesce(employees, 0) AS employees,
  coalesce(leavers, 0) AS leavers, leavers / employees AS observed_attrition_rate, mean_rule_score,
  CASE d.department_name WHEN 'Sales' THEN 0.53 WHEN 'Technology' THEN 0.32 WHEN 'HR' THEN 0.41
    WHEN 'Finance' THEN 0.38 WHEN 'Operations' THEN 0.47 ELSE 0.40 END::DOUBLE AS dept_attrition_rate,
  CASE d.department_name WHEN 'Sales' THEN 0.8 WHEN 'Technology' THEN 0.4 WHEN 'HR' THEN 0.5
    WHEN 'Finance' THEN 0.6 WHEN 'Operations' THEN 0.7 ELSE 0.5 END::DOUBLE AS dept_market_risk
FROM departments d LEFT JOIN agg ON d.id = agg.department_id
"""


def employee_risk_watchlist(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k highest scorecard risks of each department (ties by code).

    The rank filter lets Spark cut each department to k rows inside every
    map task before the shuffle (a partial window group limit), so a large
    department never reaches one task whole.
    """
    frame = employees_with_departments(spark, tables_dir)
    scored = frame.select("department_name", "employee_code", rule_score().alias("rule_score"))
    w = Window.partitionBy("department_name").orderBy(F.col("rule_score").desc(), "employee_code")
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("department_name", F.col("rank").cast("int").alias("rank"), "employee_code",
                    "rule_score", risk_label(F.col("rule_score")).alias("risk_band"))
            .orderBy("department_name", "rank"))


EMPLOYEE_RISK_WATCHLIST_SQL = f"""
WITH f AS ({_EMPLOYEE_FRAME_SQL}),
s AS (SELECT department_name, employee_code, ({RULE_POINTS_SQL}) / 100.0 AS rule_score FROM f),
r AS (SELECT *, row_number() OVER (PARTITION BY department_name ORDER BY rule_score DESC, employee_code)::INTEGER AS rank FROM s)
SELECT department_name, rank, employee_code, rule_score,
  CASE WHEN rule_score >= 0.7 THEN 'high' WHEN rule_score >= 0.4 THEN 'medium' ELSE 'low' END AS risk_band
FROM r WHERE rank <= 10
"""


def rule_department_risk_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments with employees, ranked by mean scorecard risk (ties by name).
    The ranking window sees one row per department."""
    frame = employees_with_departments(spark, tables_dir)
    per_dept = frame.groupBy("department_name").agg(
        F.count(F.lit(1)).alias("employees"), F.avg(rule_score()).alias("mean_rule_score"))
    w = Window.orderBy(F.col("mean_rule_score").desc(), "department_name")
    return per_dept.withColumn("rank", F.row_number().over(w).cast("int")).orderBy("rank")


RULE_DEPARTMENT_RISK_RANKING_SQL = f"""
WITH f AS ({_EMPLOYEE_FRAME_SQL}),
a AS (SELECT department_name, count(*) AS employees, avg(({RULE_POINTS_SQL}) / 100.0) AS mean_rule_score
      FROM f GROUP BY department_name)
SELECT *, row_number() OVER (ORDER BY mean_rule_score DESC, department_name)::INTEGER AS rank FROM a
"""


# ---------------------------------------------------------------- evaluation

def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_pairs(employees_with_departments(spark, tables_dir))


_PAIRS_SQL = f"""
pairs AS (SELECT CASE WHEN attrition_flag THEN 1 ELSE 0 END AS label,
                 ({RULE_POINTS_SQL}) / 100.0 AS score FROM ({_EMPLOYEE_FRAME_SQL}))
"""


def rule_pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision-recall of the scorecard, one point per distinct score."""
    return evaluation.pr_curve(_pairs(spark, tables_dir))


RULE_PR_CURVE_SQL = f"""
WITH {_PAIRS_SQL},
t AS (SELECT DISTINCT score AS threshold FROM pairs),
c AS (SELECT threshold, (SELECT count_if(label = 1 AND score >= threshold) FROM pairs) AS tp,
             (SELECT count_if(label = 0 AND score >= threshold) FROM pairs) AS fp FROM t)
SELECT threshold, tp, fp, tp / (tp + fp) AS precision,
  CASE WHEN (SELECT count_if(label = 1) FROM pairs) > 0
       THEN tp / (SELECT count_if(label = 1) FROM pairs) END AS recall
FROM c
"""


def rule_best_f1_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorecard threshold with the best F1 (ties to the lowest)."""
    return evaluation.best_f1_threshold(_pairs(spark, tables_dir))


RULE_BEST_F1_THRESHOLD_SQL = f"""
WITH curve AS ({RULE_PR_CURVE_SQL})
SELECT threshold, precision, recall, 2 * precision * recall / (precision + recall + 1e-9) AS f1
FROM curve ORDER BY f1 DESC, threshold LIMIT 1
"""


def rule_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area of the scorecard against observed attrition."""
    return evaluation.roc_auc(_pairs(spark, tables_dir))


RULE_ROC_AUC_SQL = f"""
WITH {_PAIRS_SQL},
pos AS (SELECT score FROM pairs WHERE label = 1), neg AS (SELECT score FROM pairs WHERE label = 0)
SELECT (SELECT count(*) FROM pos) AS positives, (SELECT count(*) FROM neg) AS negatives,
  CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0 THEN
    (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END)
     FROM pos p, neg n) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS roc_auc
"""


def rule_f1_at_serving_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive-class F1 of the scorecard at the serving threshold."""
    return evaluation.f1_at_threshold(_pairs(spark, tables_dir), SERVING_THRESHOLD)


RULE_F1_AT_SERVING_THRESHOLD_SQL = f"""
WITH {_PAIRS_SQL},
c AS (SELECT count_if(label = 1 AND score >= {SERVING_THRESHOLD!r}) AS tp,
             count_if(label = 0 AND score >= {SERVING_THRESHOLD!r}) AS fp,
             count_if(label = 1 AND score < {SERVING_THRESHOLD!r}) AS fn FROM pairs)
SELECT tp, fp, fn, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1 FROM c
"""


def _best_threshold(counts: DataFrame):
    return evaluation.best_f1_threshold(counts).select("threshold").scalar()


def rule_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions by actual and predicted class at the best-F1 threshold."""
    counts = evaluation.score_counts(_pairs(spark, tables_dir))
    return evaluation.confusion_matrix(counts, _best_threshold(counts))


RULE_CONFUSION_MATRIX_SQL = f"""
WITH {_PAIRS_SQL}, best AS ({RULE_BEST_F1_THRESHOLD_SQL}),
cells AS (SELECT a.actual, p.predicted FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted))
SELECT actual, predicted,
  (SELECT count(*) FROM pairs WHERE label = actual
     AND (CASE WHEN score >= (SELECT threshold FROM best) THEN 1 ELSE 0 END) = predicted) AS rows
FROM cells
"""


def rule_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy and averages at
    the best-F1 threshold."""
    counts = evaluation.score_counts(_pairs(spark, tables_dir))
    return evaluation.classification_report(counts, _best_threshold(counts))


def department_attrition_by_hire_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount, leavers and attrition rate per department and hire year,
    to see which tenure cohorts of which departments are leaving."""
    frame = employees_with_departments(spark, tables_dir, keep=("employee_code", "hire_date"))
    return frame.groupBy("department_name", F.year("hire_date").alias("hire_year")).agg(
        F.count(F.lit(1)).alias("employees"),
        F.count_if(F.col("attrition_flag")).alias("leavers"),
    ).withColumn("attrition_rate", F.col("leavers") / F.col("employees")) \
        .orderBy("department_name", "hire_year")


DEPARTMENT_ATTRITION_BY_HIRE_YEAR_SQL = """
SELECT d.department_name, year(e.hire_date) AS hire_year, count(*) AS employees,
       count_if(e.attrition_flag) AS leavers, count_if(e.attrition_flag) / count(*) AS attrition_rate
FROM employees e JOIN departments d ON e.department_id = d.id
GROUP BY 1, 2
"""
