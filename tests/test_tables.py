"""Readers with declared schemas."""

from __future__ import annotations

import os

import pytest

from churnlake.sources import tables


def test_schema_mismatch_raises(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([("1", "HR")], "id string, department_name string") \
        .write.parquet(os.path.join(folder, "departments.parquet"))
    with pytest.raises(tables.SchemaMismatch):
        tables.load_departments(spark, folder)


def test_missing_column_raises(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(1,)], "id int").write.parquet(os.path.join(folder, "departments.parquet"))
    with pytest.raises(tables.SchemaMismatch):
        tables.load_departments(spark, folder)


def test_employees_nan_measures_read_as_null(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "employees.parquet"))
    loaded = tables.load_employees(spark, sf001)
    assert raw.count() == loaded.count()
    nan_rows = raw.where("isnan(engagement_score)").count()
    assert nan_rows > 0
    assert loaded.where("isnan(engagement_score)").count() == 0
    assert loaded.where("engagement_score IS NULL").count() == \
        raw.where("engagement_score IS NULL OR isnan(engagement_score)").count()
