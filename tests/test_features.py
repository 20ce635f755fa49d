"""Engineered features: percentile, lookups and the guards of add_features."""

from __future__ import annotations

import pytest

from churnlake.operators import features


def _frame(spark, rows):
    return spark.createDataFrame(rows, "id int, department_name string, salary double")


def test_percentile_average_rank_with_ties_and_null(spark):
    df = _frame(spark, [(1, "D", 10.0), (2, "D", 20.0), (3, "D", 20.0), (4, "D", 40.0), (5, "D", None)])
    got = {r.id: r.salary_pct_in_dept for r in features.salary_pct_in_dept(df).collect()}
    assert got == {1: 0.25, 2: 0.625, 3: 0.625, 4: 1.0, 5: None}


def test_percentile_single_row_and_request_mode(spark):
    one = _frame(spark, [(1, "D", 10.0)])
    assert features.salary_pct_in_dept(one).first().salary_pct_in_dept == 0.5
    many = _frame(spark, [(1, "D", 10.0), (2, "E", 99.0)])
    assert {r.salary_pct_in_dept for r in features.salary_pct_in_dept(many).collect()} == {1.0}
    assert {r.salary_pct_in_dept for r in
            features.salary_pct_in_dept(many, features.REQUEST).collect()} == {0.5}


def test_percentile_splits_large_department_into_ranges(spark):
    # Force many value ranges: the result must equal the single-range answer.
    from churnlake.operators import ordered
    rows = [(i, "D" if i % 3 else "E", float(i % 97)) for i in range(3000)]
    df = _frame(spark, rows)
    counts = df.groupBy("department_name", "salary").count().withColumnRenamed("count", "_n")
    split = ordered.totals_before(counts, ["salary"], ["_n"], ["department_name"], rows_per_range=10)
    whole = ordered.totals_before(counts, ["salary"], ["_n"], ["department_name"])
    key = ["department_name", "salary"]
    assert sorted(split.select(*key, "_n_before").collect()) == sorted(whole.select(*key, "_n_before").collect())


@pytest.mark.parametrize("name,rate,risk", [("Marketing", 0.40, 0.5), ("sales", 0.40, 0.5),
                                            (None, 0.40, 0.5), ("Sales", 0.53, 0.8),
                                            ("Operations", 0.47, 0.7), (" Sales", 0.40, 0.5)])
def test_lookups_are_exact_with_defaults(spark, name, rate, risk):
    df = spark.createDataFrame([(name,)], "department_name string")
    row = features.add_features(df).first()
    assert (row.dept_attrition_rate, row.dept_market_risk) == (rate, risk)


def test_add_features_keeps_existing_and_skips_missing_inputs(spark):
    df = spark.createDataFrame([("HR", 7.0, 2.0)],
                               "department_name string, dept_attrition_rate double, engagement_score double")
    out = features.add_features(df)
    row = out.first()
    assert row.dept_attrition_rate == 7.0  # present column left as it is
    assert "engagement_x_overtime" not in out.columns  # overtime missing
    assert "salary_pct_in_dept" not in out.columns  # salary missing
    assert row.dept_market_risk == 0.5


def test_engagement_x_overtime_null_propagates(spark):
    df = spark.createDataFrame([(4.2, 6.0), (None, 6.0)],
                               "engagement_score double, overtime_hours_monthly double")
    vals = [r.engagement_x_overtime for r in features.add_features(df).collect()]
    assert vals[0] == pytest.approx(25.2) and vals[1] is None


def test_small_range_size_really_splits(spark):
    from churnlake.operators import ordered
    df = spark.createDataFrame([(float(i),) for i in range(500)], "v double")
    cuts = ordered.range_cut_points(df, "v", 500, rows_per_range=50)
    assert len(cuts) >= 5
    out = ordered.totals_before(df.withColumn("one", df.v * 0 + 1), ["v"], ["one"], rows_per_range=50)
    assert sorted((r.v, r.one_before) for r in out.collect()) == [(float(i), i) for i in range(500)]
