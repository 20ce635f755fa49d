"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column) -> Column:
    """NaN becomes null; other values, nulls included, pass through."""
    return F.nanvl(col, F.lit(None).cast("double"))


def mean_skipping_nan(col: Column) -> Column:
    """Mean of the non-null, non-NaN values; null when there are none."""
    return F.avg(nan_to_null(col))


def round_half_away(col: Column, places: int = 4) -> Column:
    """Round half away from zero, as reports show probabilities."""
    return F.round(col, places)
