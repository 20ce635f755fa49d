"""Risk bands, the serving decision and the fixed churn scorecard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlake.functions.numeric import nan_to_null

# Band cut-offs applied to an unrounded churn probability.
MEDIUM_CUTOFF = 0.4
HIGH_CUTOFF = 0.7

# Serving decision threshold of the deployed classifier.
SERVING_THRESHOLD = 0.33692988753318787

# The scorecard, in whole points (a point is 0.01 of probability):
# base 8; +25 engagement_score < 3; +10 performance_score < 3;
# +18 absenteeism_rate > 0.08; +12 overtime_hours_monthly > 20;
# +7 not promoted in the last two years; +5 department exactly Sales or
# Operations; +8 salary < 45000; the total is clamped to [2, 85].
SCORECARD_BASE = 8
SCORECARD_MIN, SCORECARD_MAX = 2, 85
SCORECARD_DEPARTMENTS = ("Sales", "Operations")


def risk_label(p: Column, medium: float = MEDIUM_CUTOFF, high: float = HIGH_CUTOFF) -> Column:
    """'high', 'medium' or 'low'; null for a null or NaN probability."""
    p = nan_to_null(p)
    return (F.when(p >= high, F.lit("high"))
             .when(p >= medium, F.lit("medium"))
             .when(p.isNotNull(), F.lit("low")))


def predicted_label(p: Column, threshold: float | Column = SERVING_THRESHOLD) -> Column:
    """1 when the probability reaches the threshold, else 0."""
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return F.when(nan_to_null(p) >= t, F.lit(1)).otherwise(F.lit(0))


def _points(cond: Column, points: int) -> Column:
    # A null or NaN input makes the condition null, which adds nothing.
    return F.when(cond, F.lit(points)).otherwise(F.lit(0))


def rule_points(department_name: Column, salary: Column, performance_score: Column,
                engagement_score: Column, absenteeism_rate: Column,
                overtime_hours_monthly: Column, promoted_last_2y: Column) -> Column:
    """Integer scorecard points, clamped to [2, 85]."""
    total = (F.lit(SCORECARD_BASE)
             + _points(nan_to_null(engagement_score) < 3, 25)
             + _points(nan_to_null(performance_score) < 3, 10)
             + _points(nan_to_null(absenteeism_rate) > 0.08, 18)
             + _points(nan_to_null(overtime_hours_monthly) > 20, 12)
             + _points(promoted_last_2y == F.lit(False), 7)
             + _points(department_name.isin(*SCORECARD_DEPARTMENTS), 5)
             + _points(nan_to_null(salary) < 45000, 8))
    return F.least(F.greatest(total, F.lit(SCORECARD_MIN)), F.lit(SCORECARD_MAX))


def rule_score(department_name: Column | None = None, salary: Column | None = None,
               performance_score: Column | None = None,
               engagement_score: Column | None = None,
               absenteeism_rate: Column | None = None,
               overtime_hours_monthly: Column | None = None,
               promoted_last_2y: Column | None = None) -> Column:
    """Scorecard churn probability (points / 100) from the standard columns."""
    pts = rule_points(
        department_name if department_name is not None else F.col("department_name"),
        salary if salary is not None else F.col("salary"),
        performance_score if performance_score is not None else F.col("performance_score"),
        engagement_score if engagement_score is not None else F.col("engagement_score"),
        absenteeism_rate if absenteeism_rate is not None else F.col("absenteeism_rate"),
        overtime_hours_monthly if overtime_hours_monthly is not None else F.col("overtime_hours_monthly"),
        promoted_last_2y if promoted_last_2y is not None else F.col("promoted_last_2y"))
    return pts.cast("double") / F.lit(100.0)
