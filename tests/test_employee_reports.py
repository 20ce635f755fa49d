"""Employee jobs against check SQL and brute-force definitions."""

from __future__ import annotations

import pytest

from churnlake.plans import employee_reports
from conftest import duck, normalise

SQL_JOBS = sorted(n[:-4].lower() for n in dir(employee_reports)
                  if n.endswith("_SQL") and not n.startswith("_") and n != "RULE_POINTS_SQL")

SALARY_PERCENTILE_SQL = f"""
WITH f AS ({employee_reports._EMPLOYEE_FRAME_SQL})
SELECT id, department_name, salary,
  CASE WHEN (SELECT count(*) FROM f) = 1 THEN 0.5 WHEN salary IS NULL THEN NULL ELSE
    (rank() OVER (PARTITION BY department_name ORDER BY salary)
     + count(salary) OVER (PARTITION BY department_name ORDER BY salary
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0
    / count(salary) OVER (PARTITION BY department_name) END AS salary_pct_in_dept
FROM f
"""


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_check_sql(spark, checked_dir, name):
    got = getattr(employee_reports, name)(spark, checked_dir)
    expected = duck(checked_dir).execute(getattr(employee_reports, name.upper() + "_SQL"))
    assert got.columns == [d[0] for d in expected.description]
    assert normalise(got.collect()) == normalise(expected.fetchall())


def test_salary_percentile_matches_sql(spark, checked_dir):
    got = employee_reports.salary_percentile_in_department(spark, checked_dir).collect()
    assert normalise(got) == normalise(duck(checked_dir).execute(SALARY_PERCENTILE_SQL).fetchall())


def test_classification_report_by_definition(spark, sf001):
    pairs = employee_reports._pairs(spark, sf001).collect()
    best = employee_reports.rule_best_f1_threshold(spark, sf001).first().threshold
    report = {r.row_name: r for r in employee_reports.rule_classification_report(spark, sf001).collect()}
    decided = [(p.label, 1 if p.score >= best else 0) for p in pairs]

    def stats(cls):
        tp = sum(1 for a, p in decided if a == cls and p == cls)
        fp = sum(1 for a, p in decided if a != cls and p == cls)
        fn = sum(1 for a, p in decided if a == cls and p != cls)
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        return prec, rec, f1, tp + fn

    for cls in (0, 1):
        exp = stats(cls)
        row = report[str(cls)]
        assert (row.precision, row.recall, row.f1, row.support) == pytest.approx(exp)
    n = len(decided)
    assert report["accuracy"].f1 == pytest.approx(sum(a == p for a, p in decided) / n)
    assert report["accuracy"].precision is None and report["accuracy"].support == n
    s0, s1 = stats(0), stats(1)
    assert report["macro avg"].f1 == pytest.approx((s0[2] + s1[2]) / 2)
    assert report["weighted avg"].recall == pytest.approx((s0[1] * s0[3] + s1[1] * s1[3]) / n)


def test_build_training_frame_columns(spark, sf0001):
    df = employee_reports.build_training_frame(spark, sf0001)
    assert df.columns == ["employee_code", "department_name", "gender", "job_title", "salary",
                          "performance_score", "engagement_score", "absenteeism_rate",
                          "overtime_hours_monthly", "promoted_last_2y", "salary_pct_in_dept",
                          "dept_attrition_rate", "engagement_x_overtime", "dept_market_risk", "label"]
    assert df.where("label NOT IN (0, 1)").count() == 0
