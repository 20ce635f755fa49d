"""The fixed churn scorecard applied to employee frames.

The scorecard stands in for a trained model wherever a deterministic,
explainable score is wanted: scoring, evaluation and reporting can all be
checked exactly against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions.scoring import predicted_label, risk_label, rule_score


def rule_scorer(df: DataFrame, out: str = "churn_probability") -> DataFrame:
    """A scorer: adds the scorecard probability as ``out``.  Any function of
    this shape (DataFrame -> DataFrame adding the probability) can score."""
    return df.withColumn(out, rule_score())


def rule_risk_scores(frame: DataFrame) -> DataFrame:
    """employee_code, rule_score, risk band and the 0/1 serving decision."""
    scored = frame.withColumn("rule_score", rule_score())
    return scored.select(
        "employee_code", "rule_score",
        risk_label(F.col("rule_score")).alias("risk_band"),
        predicted_label(F.col("rule_score")).alias("predicted_label"))


def rule_pairs(frame: DataFrame) -> DataFrame:
    """(label, score) pairs: attrition as 0/1 against the scorecard."""
    return frame.select(
        F.when(F.col("attrition_flag"), F.lit(1)).otherwise(F.lit(0)).alias("label"),
        rule_score().alias("score"))
