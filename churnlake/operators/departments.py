"""Department dimension operations: lookups per name, unmatched names,
adding missing departments and resolving names to ids."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake.functions import lookups


def department_lookups(names: DataFrame) -> DataFrame:
    """Each distinct department name with its fixed attrition rate and market
    risk (exact match, defaults otherwise)."""
    distinct = names.select("department_name").distinct()
    return distinct.select(
        "department_name",
        lookups.dept_attrition_rate(F.col("department_name")).alias("dept_attrition_rate"),
        lookups.dept_market_risk(F.col("department_name")).alias("dept_market_risk"),
    ).orderBy("department_name")


def folded_name(names: Column) -> Column:
    """NFKC-normalised, trimmed, case-folded text (Spark has no NFKC).

    The vectorised function is built per call so that it ships to executors
    by value; workers need no copy of this package.
    """
    def fold(values: pd.Series) -> pd.Series:
        import unicodedata
        return values.map(
            lambda s: None if s is None else unicodedata.normalize("NFKC", s).strip().casefold())
    return F.pandas_udf(fold, T.StringType())(names)


def unmatched_department_names(log: DataFrame, departments: DataFrame) -> DataFrame:
    """Logged names that equal no department exactly, with row counts by
    source and the department they most likely mean.

    The log is reduced to one row per distinct name before anything else, so
    the Python normalisation runs on distinct names only.
    """
    per_name = log.groupBy("department_name").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(F.col("prediction_source") == F.lit("batch")).alias("batch_rows"),
        F.count_if(F.col("prediction_source") == F.lit("api")).alias("api_rows"))
    known = departments.select(F.col("department_name").alias("_known"))
    unmatched = per_name.join(known, per_name["department_name"] == known["_known"], "left_anti")
    folded_depts = departments.select(
        F.col("id").alias("_sid"), F.col("department_name").alias("_suggest"),
        folded_name(F.col("department_name")).alias("_key"))
    keyed = unmatched.withColumn("_key", folded_name(F.col("department_name")))
    matched = keyed.join(folded_depts, on="_key", how="left")
    return (matched.groupBy("department_name", "predictions", "batch_rows", "api_rows")
            .agg(F.min_by("_suggest", "_sid").alias("suggested_department"))
            .orderBy("department_name"))


def ensure_departments(existing: DataFrame, wanted_names: DataFrame) -> DataFrame:
    """Existing rows unchanged plus one row per wanted name that is not there
    yet, numbered after the largest id in code-point order of the name.

    New names are a distinct, anti-joined set, so the numbering window sees
    only names that are genuinely new.
    """
    wanted = wanted_names.select("department_name").where(
        F.col("department_name").isNotNull()).distinct()
    new = wanted.join(existing.select("department_name"), on="department_name", how="left_anti")
    base = existing.select(F.coalesce(F.max("id"), F.lit(0)).alias("_base")).scalar()
    numbered = new.select(
        (base + F.row_number().over(Window.orderBy(
            F.col("department_name").cast("binary")))).cast("int").alias("id"),
        "department_name")
    return existing.select("id", "department_name").unionByName(numbered)


def resolve_department_ids(df: DataFrame, departments: DataFrame,
                           name: str = "department_name", out: str = "department_id",
                           strict: bool = True) -> DataFrame:
    """Replace an exact department name by its id.  With ``strict`` an
    unknown non-null name raises when the plan runs."""
    d = departments.select(F.col("id").alias("_rid"), F.col("department_name").alias("_rname"))
    joined = df.join(d, F.col(name) == F.col("_rname"), "left")
    rid = F.col("_rid")
    if strict:
        rid = F.when(F.col(name).isNotNull() & rid.isNull(),
                     F.raise_error(F.concat(F.lit("unknown department: "), F.col(name)))
                     ).otherwise(rid)
    return joined.withColumn(out, rid.cast("int")).drop("_rid", "_rname")
