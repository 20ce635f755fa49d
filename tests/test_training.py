"""Model mechanics: training, scoring range, save and reload."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from churnlake.operators.features import training_frame
from churnlake.plans import training
from churnlake.sources.tables import load_departments, load_employees

# A short boosting run: these tests check the mechanics, not model quality.
FEW_TREES = dict(training.GBT_PARAMS, maxIter=5)


def test_train_save_reload_scores_identically(spark, sf0001, tmp_path):
    employees, departments = load_employees(spark, sf0001), load_departments(spark, sf0001)
    result = training.train_and_evaluate(employees, departments, FEW_TREES)
    run = result.run
    assert run["n_train"] + run["n_test"] == training_frame(employees, departments).count()
    assert run["best_threshold"] is not None and 0 <= run["roc_auc"] <= 1
    path = str(tmp_path / "model")
    frame = training_frame(employees, departments)
    first = training.save_model(result.model, path, frame, run)
    second = training.save_model(result.model, path, frame, dict(run, note="newer"))
    loaded, where, meta = training.load_model(spark, str(tmp_path / "missing"), path)
    assert where == second != first and meta["run"]["note"] == "newer"
    assert meta["run"]["n_test"] == run["n_test"]
    assert len(meta["examples"]) == 3
    a = training.predict_proba(result.model, frame).select("employee_code", "churn_probability")
    b = training.predict_proba(loaded, frame).select("employee_code", "churn_probability")
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_load_model_raises_when_nothing_loads(spark, tmp_path):
    import pytest
    with pytest.raises(FileNotFoundError):
        training.load_model(spark, str(tmp_path / "a"), str(tmp_path / "b"))


def test_unseen_values_and_nulls_score(spark, sf0001):
    employees, departments = load_employees(spark, sf0001), load_departments(spark, sf0001)
    frame = training_frame(employees, departments)
    model = training.fit_churn_model(frame, FEW_TREES)
    # A made-up request with an unknown department, unknown gender and a missing measure.
    odd = spark.createDataFrame(
        [("X1", "Nowhere", "?", "Unknown", None, 3.0, None, 0.1, 40.0, None, 0.5, 0.4, None, 0.5, 0)],
        frame.schema)
    p = training.predict_proba(model, odd).first().churn_probability
    assert 0.0 <= p <= 1.0
    assert os.environ.get("TEST_DATA_DIR")


def test_bulk_model_scoring_rows_and_bands(spark, sf0001):
    from churnlake.functions.scoring import risk_label
    from churnlake.plans import scoring
    employees, departments = load_employees(spark, sf0001), load_departments(spark, sf0001)
    model = training.fit_churn_model(training_frame(employees, departments), FEW_TREES)
    scored = scoring.score_population(training.model_scorer(model), employees, departments)
    joined = employees.join(departments, employees.department_id == departments.id).count()
    assert scored.count() == joined == scored.select("employee_code").distinct().count()
    assert scored.where(risk_label(F.col("churn_probability")) != F.col("churn_risk_label")).count() == 0


def test_band_agreement_with_scorecard(spark, sf0001):
    from churnlake.operators.scorecard import rule_scorer
    from churnlake.plans import scoring
    employees, departments = load_employees(spark, sf0001), load_departments(spark, sf0001)
    same = {r.department_name: r for r in
            scoring.band_agreement(rule_scorer, employees, departments).collect()}
    assert all(r.same_band == r.employees and r.agreement == 1.0 for r in same.values())
    model = training.fit_churn_model(training_frame(employees, departments), FEW_TREES)
    rows = scoring.band_agreement(training.model_scorer(model), employees, departments).collect()
    assert sum(r.employees for r in rows) == sum(r.employees for r in same.values())
    assert all(0.0 <= r.agreement <= 1.0 for r in rows)


def test_holdout_report_and_feature_importance(spark, sf0001):
    employees, departments = load_employees(spark, sf0001), load_departments(spark, sf0001)
    result = training.train_and_evaluate(employees, departments, FEW_TREES)
    report = {r["row_name"]: r for r in result.run["holdout_report"]}
    assert list(report) and set(report) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert report["1"]["f1"] == result.run["f1"]
    assert report["1"]["support"] == result.run["n_test_positive"]
    right = report["0"]["predicted_0"] + report["1"]["predicted_1"]
    assert report["accuracy"]["f1"] == right / result.run["n_test"]

    test = training.stratified_split(training_frame(employees, departments), test_share=0.2, seed=42) \
        .filter("split = 'test'")
    ranked = training.feature_importance(result.model, test).collect()
    assert sorted(r.feature for r in ranked) == sorted(training.MODEL_INPUTS)
    assert {r.base_auc for r in ranked} == {ranked[0].base_auc}
    assert abs(ranked[0].base_auc - result.run["roc_auc"]) < 1e-12
    assert [r["rank"] for r in sorted(ranked, key=lambda r: (-r.importance, r.feature))] == list(range(1, 14))
    assert training.feature_importance(result.model, test).collect() == ranked
