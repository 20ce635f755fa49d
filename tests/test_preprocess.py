"""Preprocessing statistics and the design matrix."""

from __future__ import annotations

import pytest
from churnlake.plans import model_prep
from conftest import duck, normalise


def _numbers(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x double")


MEDIANS_SQL = """
WITH f AS (SELECT * FROM frame)
SELECT 'salary' AS feature, coalesce(median(salary), 0) AS median FROM f
UNION ALL SELECT 'engagement_x_overtime', coalesce(median(engagement_x_overtime), 0) FROM f
UNION ALL SELECT 'salary_pct_in_dept', coalesce(median(salary_pct_in_dept), 0) FROM f
"""


def test_medians_match_duckdb(spark, sf001):
    frame = model_prep._frame(spark, sf001)
    con = duck(sf001)
    con.register("frame", frame.toPandas())
    got = {r.feature: r.median for r in model_prep.numeric_medians(spark, sf001).collect()}
    for feature, median in con.execute(MEDIANS_SQL).fetchall():
        assert got[feature] == pytest.approx(median, rel=1e-12)


def test_one_hot_positions_follow_design_vector(spark, sf0001):
    cats = model_prep.one_hot_categories(spark, sf0001).collect()
    positions = [r.position for r in cats]
    assert positions == list(range(9, 9 + len(cats)))
    by_feature = {}
    for r in cats:
        by_feature.setdefault(r.feature, []).append(r.category)
    for values in by_feature.values():
        assert values == sorted(values, key=lambda s: s.encode("utf-8"))


def test_design_matrix_rows(spark, sf0001):
    m = model_prep.design_matrix(spark, sf0001)
    width = 9 + model_prep.one_hot_categories(spark, sf0001).count() + 1
    employees = model_prep._frame(spark, sf0001).count()
    assert m.count() == employees * width
    per_employee = m.where(f"position >= 9 AND position < {width - 1}").groupBy("employee_code").sum("value")
    assert normalise(per_employee.select("sum(value)").distinct().collect()) == [(3.0,)]
