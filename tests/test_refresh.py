"""Constraint reports, department extension and the employee refresh."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from churnlake.operators import departments as dept_ops
from churnlake.plans import refresh
from conftest import duck, normalise

CHANGE_SUMMARY_SQL = """
WITH x AS (SELECT DISTINCT * FROM hr_extract),
v AS (SELECT employee_code, count(*) AS versions FROM x GROUP BY employee_code),
xn AS (SELECT x.* FROM x JOIN v USING (employee_code) WHERE versions = 1),
e AS (SELECT e.*, d.department_name FROM employees e LEFT JOIN departments d ON e.department_id = d.id),
nn AS (SELECT * REPLACE (
  CASE WHEN lower(CAST(salary AS VARCHAR)) IN ('nan','-nan') THEN NULL ELSE salary END AS salary,
  CASE WHEN lower(CAST(performance_score AS VARCHAR)) IN ('nan','-nan') THEN NULL ELSE performance_score END AS performance_score,
  CASE WHEN lower(CAST(engagement_score AS VARCHAR)) IN ('nan','-nan') THEN NULL ELSE engagement_score END AS engagement_score,
  CASE WHEN lower(CAST(absenteeism_rate AS VARCHAR)) IN ('nan','-nan') THEN NULL ELSE absenteeism_rate END AS absenteeism_rate,
  CASE WHEN lower(CAST(overtime_hours_monthly AS VARCHAR)) IN ('nan','-nan') THEN NULL ELSE overtime_hours_monthly END AS overtime_hours_monthly,
  coalesce(promoted_last_2y, false) AS promoted_last_2y, coalesce(attrition_flag, false) AS attrition_flag)
  FROM xn),
en AS (SELECT * REPLACE (
  CASE WHEN lower(CAST(salary AS VARCHAR)) IN ('nan','-nan') THEN NULL ELSE salary END AS salary,
  CASE WHEN lower(CAST(performance_score AS VARCHAR)) IN ('nan','-nan') THEN NULL ELSE performance_score END AS performance_score,
  CASE WHEN lower(CAST(engagement_score AS VARCHAR)) IN ('nan','-nan') THEN NULL ELSE engagement_score END AS engagement_score,
  CASE WHEN lower(CAST(absenteeism_rate AS VARCHAR)) IN ('nan','-nan') THEN NULL ELSE absenteeism_rate END AS absenteeism_rate,
  CASE WHEN lower(CAST(overtime_hours_monthly AS VARCHAR)) IN ('nan','-nan') THEN NULL ELSE overtime_hours_monthly END AS overtime_hours_monthly)
  FROM e),
kinds AS (
  SELECT 'conflicting' AS change, count(*) AS n FROM v WHERE versions > 1
  UNION ALL SELECT 'new', count(*) FROM nn WHERE employee_code NOT IN (SELECT employee_code FROM en)
  UNION ALL SELECT 'left', count(*) FROM en WHERE employee_code NOT IN (SELECT employee_code FROM x)
  UNION ALL SELECT CASE WHEN
      nn.first_name IS NOT DISTINCT FROM en.first_name AND nn.last_name IS NOT DISTINCT FROM en.last_name
      AND nn.gender IS NOT DISTINCT FROM en.gender AND nn.hire_date IS NOT DISTINCT FROM en.hire_date
      AND nn.birth_date IS NOT DISTINCT FROM en.birth_date
      AND nn.department_name IS NOT DISTINCT FROM en.department_name
      AND nn.job_title IS NOT DISTINCT FROM en.job_title AND nn.salary IS NOT DISTINCT FROM en.salary
      AND nn.performance_score IS NOT DISTINCT FROM en.performance_score
      AND nn.engagement_score IS NOT DISTINCT FROM en.engagement_score
      AND nn.absenteeism_rate IS NOT DISTINCT FROM en.absenteeism_rate
      AND nn.overtime_hours_monthly IS NOT DISTINCT FROM en.overtime_hours_monthly
      AND nn.promoted_last_2y IS NOT DISTINCT FROM en.promoted_last_2y
      AND nn.attrition_flag IS NOT DISTINCT FROM en.attrition_flag
    THEN 'unchanged' ELSE 'changed' END, 1 FROM nn JOIN en USING (employee_code))
SELECT change, sum(n)::BIGINT AS employees FROM kinds GROUP BY change
"""


def test_change_summary_matches_sql(spark, sf001):
    got = {r.change: r.employees for r in refresh.refresh_change_summary(spark, sf001).collect()}
    expected = dict(duck(sf001).execute(CHANGE_SUMMARY_SQL).fetchall())
    assert got == {k: expected.get(k, 0) for k in refresh.CHANGE_KINDS}


def test_constraint_reports_have_every_check(spark, sf0001):
    assert refresh.employee_constraint_report(spark, sf0001).count() == 18
    assert refresh.extract_constraint_report(spark, sf0001).count() == 15
    assert refresh.prediction_log_constraint_report(spark, sf0001).count() == 25


def test_extract_duplicates_and_foreign_keys(spark, sf001):
    report = {(r.rule, r.column): r.violations
              for r in refresh.extract_constraint_report(spark, sf001).collect()}
    con = duck(sf001)
    total, distinct = con.execute(
        "SELECT (SELECT count(*) FROM hr_extract), (SELECT count(*) FROM (SELECT DISTINCT * FROM hr_extract))"
    ).fetchone()
    assert report[("duplicate_row", "*")] == total - distinct
    orphans = con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT * FROM hr_extract) x WHERE department_name IS NOT NULL "
        "AND department_name NOT IN (SELECT department_name FROM departments)").fetchone()[0]
    assert report[("foreign_key", "department_name")] == orphans


def test_ensure_departments_is_idempotent(spark, sf0001):
    existing = spark.read.parquet(os.path.join(sf0001, "departments.parquet"))
    extract = spark.read.parquet(os.path.join(sf0001, "hr_extract.parquet"))
    once = dept_ops.ensure_departments(existing, extract)
    twice = dept_ops.ensure_departments(once, extract)
    assert normalise(once.collect()) == normalise(twice.collect())
    assert normalise(once.where("id <= 10").collect()) == normalise(existing.collect())


def test_refresh_quarantines_and_keeps_codes_unique(spark, sf0001):
    extract = spark.read.parquet(os.path.join(sf0001, "hr_extract.parquet"))
    departments = dept_ops.ensure_departments(
        spark.read.parquet(os.path.join(sf0001, "departments.parquet")), extract)
    employees, quarantine = refresh.refreshed_employees(extract, departments)
    assert employees.select("employee_code").distinct().count() == employees.count()
    assert employees.select("id").distinct().count() == employees.count()
    required = ["first_name", "last_name", "hire_date", "department_id", "job_title", "salary",
                "promoted_last_2y", "attrition_flag"]
    assert employees.where(" OR ".join(f"{c} IS NULL" for c in required)).count() == 0
    assert employees.where(F.length("job_title") > 100).count() == 0
    kept = employees.select("employee_code")
    bad = quarantine.select("employee_code").distinct()
    assert kept.join(bad, "employee_code").count() == 0
    assert set(r.rule for r in quarantine.select("rule").distinct().collect()) <= {
        "unique", "not_null", "max_length"}


REMAINING_SQL = """
WITH x AS (SELECT DISTINCT * FROM hr_extract),
v AS (SELECT employee_code, count(*) AS versions FROM x GROUP BY employee_code)
SELECT count(*) FROM x JOIN v USING (employee_code)
WHERE versions = 1 AND first_name IS NOT NULL AND last_name IS NOT NULL AND hire_date IS NOT NULL
  AND department_name IS NOT NULL AND job_title IS NOT NULL AND salary IS NOT NULL
  AND length(employee_code) <= 50 AND length(first_name) <= 100 AND length(last_name) <= 100
  AND length(job_title) <= 100 AND coalesce(length(gender), 0) <= 20
"""


def test_refresh_keeps_exactly_the_clean_codes(spark, sf001):
    extract = spark.read.parquet(os.path.join(sf001, "hr_extract.parquet"))
    departments = dept_ops.ensure_departments(
        spark.read.parquet(os.path.join(sf001, "departments.parquet")), extract)
    employees, _ = refresh.refreshed_employees(extract, departments)
    assert employees.count() == duck(sf001).execute(REMAINING_SQL).fetchone()[0]
