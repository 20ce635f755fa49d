"""Queries without check SQL, compared with plain-Python computations over
the same tables, and round trips of the writing jobs."""

from __future__ import annotations

import math
import os
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from churnlake.operators import departments as dept_ops
from churnlake.plans import employee_reports, log_reports, migration, model_prep
from conftest import duck, normalise


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _fold(s):
    return unicodedata.normalize("NFKC", s).strip().casefold()


def test_unmatched_names_by_hand(spark, sf001):
    log = _table(sf001, "prediction_logs")
    depts = _table(sf001, "departments")
    exact = {d["department_name"] for d in depts}
    counts = defaultdict(Counter)
    for r in log:
        if r["department_name"] not in exact:
            counts[r["department_name"]][r["prediction_source"]] += 1
    expected = {}
    for name, c in counts.items():
        matches = sorted((d["id"], d["department_name"]) for d in depts
                         if _fold(d["department_name"]) == _fold(name))
        expected[name] = (sum(c.values()), c["batch"], c["api"], matches[0][1] if matches else None)
    got = {r.department_name: (r.predictions, r.batch_rows, r.api_rows, r.suggested_department)
           for r in log_reports.unmatched_department_names(spark, sf001).collect()}
    assert got == expected


def test_new_departments_numbered_in_code_point_order(spark, sf001):
    existing = _table(sf001, "departments")
    extract = _table(sf001, "hr_extract")
    known = {d["department_name"] for d in existing}
    new = sorted({r["department_name"] for r in extract
                  if r["department_name"] is not None and r["department_name"] not in known})
    start = max(d["id"] for d in existing)
    expected = sorted([(d["id"], d["department_name"]) for d in existing]
                      + [(start + i + 1, n) for i, n in enumerate(new)])
    got = dept_ops.ensure_departments(spark.read.parquet(os.path.join(sf001, "departments.parquet")),
                                      spark.read.parquet(os.path.join(sf001, "hr_extract.parquet")))
    assert sorted((r.id, r.department_name) for r in got.collect()) == expected


def test_migration_round_trip(spark, sf0001):
    source = spark.read.parquet(os.path.join(sf0001, "prediction_logs.parquet"))
    copied = migration.migrate_prediction_log(spark, sf0001, run_id="m1")
    assert migration.migrate_prediction_log(spark, sf0001, run_id="m1").count() == source.count()
    assert normalise(copied.collect()) == normalise(migration.migrated_rows(source).collect())
    assert copied.where("isnan(churn_probability) OR isnan(salary)").count() == 0


TRAINING_FRAME_SQL = f"""
WITH f AS ({employee_reports._EMPLOYEE_FRAME_SQL})
SELECT employee_code,
  CASE department_name WHEN 'Sales' THEN 0.53 WHEN 'Technology' THEN 0.32 WHEN 'HR' THEN 0.41
    WHEN 'Finance' THEN 0.38 WHEN 'Operations' THEN 0.47 ELSE 0.40 END::DOUBLE AS dept_attrition_rate,
  engagement_score * overtime_hours_monthly AS engagement_x_overtime,
  CASE department_name WHEN 'Sales' THEN 0.8 WHEN 'Technology' THEN 0.4 WHEN 'HR' THEN 0.5
    WHEN 'Finance' THEN 0.6 WHEN 'Operations' THEN 0.7 ELSE 0.5 END::DOUBLE AS dept_market_risk,
  CASE WHEN attrition_flag THEN 1 ELSE 0 END AS label
FROM f
"""


def test_training_frame_features_match_sql(spark, sf001):
    got = employee_reports.build_training_frame(spark, sf001).select(
        "employee_code", "dept_attrition_rate", "engagement_x_overtime", "dept_market_risk", "label")
    assert normalise(got.collect()) == normalise(duck(sf001).execute(TRAINING_FRAME_SQL).fetchall())


def test_standardization_stats_by_hand(spark, sf0001):
    frame = model_prep._frame(spark, sf0001).toPandas()
    got = {r.feature: r for r in model_prep.standardization_stats(spark, sf0001).collect()}
    for feature, row in got.items():
        values = [v for v in frame[feature] if v is not None and not math.isnan(v)]
        ordered = sorted(values)
        n = len(ordered)
        median = 0.0 if n == 0 else (ordered[(n - 1) // 2] + ordered[n // 2]) / 2
        filled = [median if v is None or math.isnan(v) else v for v in frame[feature]]
        mean = sum(filled) / len(filled)
        std = math.sqrt(sum((v - mean) ** 2 for v in filled) / len(filled))
        assert row.fill == pytest.approx(median, rel=1e-12)
        assert row.mean == pytest.approx(mean, rel=1e-9)
        assert row.std == pytest.approx(std, rel=1e-9, abs=1e-12)
        assert row.scale == (1.0 if row.std == 0 else row.std)


def test_modes_by_hand(spark, sf001):
    frame = model_prep._frame(spark, sf001).toPandas()
    got = {r.feature: r.mode for r in model_prep.categorical_modes(spark, sf001).collect()}
    for feature, mode in got.items():
        counts = Counter(v for v in frame[feature] if v is not None)
        best = max(counts.values())
        assert mode == min((v for v, c in counts.items() if c == best), key=lambda s: s.encode())


def test_insights_by_hand(spark, sf001):
    batch = [r for r in _table(sf001, "prediction_logs") if r["prediction_source"] == "batch"]

    def num(v):
        return None if v is None or (isinstance(v, float) and math.isnan(v)) else v

    def mean(rows):
        ps = [num(r["churn_probability"]) for r in rows if num(r["churn_probability"]) is not None]
        return sum(ps) / len(ps) if ps else None

    by_dept = defaultdict(list)
    for r in batch:
        by_dept[r["department_name"]].append(r)
    means = {d: mean(rows) for d, rows in by_dept.items()}
    top = min(means, key=lambda d: (-means[d], d.encode()))
    expected = [("top_department", top)]
    cohorts = [
        ("engagement", lambda r: num(r["engagement_score"]) is not None and r["engagement_score"] < 3,
         lambda r: num(r["engagement_score"]) is not None and r["engagement_score"] >= 4),
        ("overtime", lambda r: num(r["overtime_hours_monthly"]) is not None and r["overtime_hours_monthly"] > 20,
         lambda r: num(r["overtime_hours_monthly"]) is not None and r["overtime_hours_monthly"] <= 10),
        ("salary", lambda r: num(r["salary"]) is not None and r["salary"] < 40000,
         lambda r: num(r["salary"]) is not None and r["salary"] > 70000),
        ("promotion", lambda r: r["promoted_last_2y"] is False, lambda r: r["promoted_last_2y"] is True),
    ]
    for name, exposed, comparison in cohorts:
        a, b = mean([r for r in batch if exposed(r)]), mean([r for r in batch if comparison(r)])
        if a is not None and b is not None and a > b:
            expected.append((name, None))
    got = log_reports.churn_insights(spark, sf001).collect()
    assert [(r.insight, r.department_name) for r in got] == expected
    assert [r.position for r in got] == list(range(1, len(expected) + 1))
    assert got[0].value == pytest.approx(round(means[top], 4), abs=1e-4)


def test_approx_medians_rank_error(spark, sf001):
    frame = model_prep._frame(spark, sf001).toPandas()
    for r in model_prep.approx_numeric_medians(spark, sf001).collect():
        values = sorted(v for v in frame[r.feature] if v is not None and not math.isnan(v))
        n = len(values)
        positions = [i + 1 for i, v in enumerate(values) if v == r.median]
        assert positions, r.feature
        assert min(abs(p - n / 2) for p in positions) <= 0.001 * n, r.feature
