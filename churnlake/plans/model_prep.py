"""Preprocessing statistics and the design matrix over all employees.

Training fits these on its training part; these jobs fit them on every
joined employee so the numbers can be inspected and compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlake.operators import preprocess
from churnlake.operators.features import employee_frame, training_frame, with_label
from churnlake.operators.split import stratified_split as split_rows
from churnlake.session import ensure_checkpoint_dir
from churnlake.sources.tables import load_departments, load_employees


def _frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training frame written once to the checkpoint folder: every
    statistic below reads it again, and a lost executor re-reads it instead
    of recomputing the join and the salary ranking."""
    ensure_checkpoint_dir(spark)
    frame = training_frame(load_employees(spark, tables_dir), load_departments(spark, tables_dir))
    return frame.checkpoint(eager=True)


def _stored_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined and labelled employees without engineered features: jobs that need
    stored columns only read just those and rank no salaries."""
    return with_label(employee_frame(load_employees(spark, tables_dir), load_departments(spark, tables_dir)))


def numeric_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of each numeric feature (0 when all are missing)."""
    return preprocess.exact_medians(_frame(spark, tables_dir))


def approx_numeric_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median of each numeric feature within a rank error of 0.1% of the
    count, from mergeable quantile sketches instead of exact ranking."""
    return preprocess.approx_medians(_frame(spark, tables_dir), accuracy=10_000)


def _fills(frame: DataFrame) -> dict[str, float]:
    return {r["feature"]: float(r["median"]) for r in preprocess.exact_medians(frame).collect()}


def standardization_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill value, mean, population std and scale of each numeric feature."""
    frame = _frame(spark, tables_dir)
    return preprocess.standardization_stats(frame, _fills(frame))


def categorical_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent value of each categorical feature."""
    return preprocess.categorical_modes(_stored_columns(spark, tables_dir))


def _modes(frame: DataFrame) -> dict[str, str | None]:
    return {r["feature"]: r["mode"] for r in preprocess.categorical_modes(frame).collect()}


def one_hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories per feature with their slot and design-vector position."""
    frame = _stored_columns(spark, tables_dir)
    return preprocess.one_hot_categories(frame, _modes(frame))


def design_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(employee_code, position, value) of every employee's design vector,
    with statistics fitted on the same rows."""
    frame = _frame(spark, tables_dir)
    stats = preprocess.fit_stats(frame)
    return preprocess.design_matrix(frame, preprocess.preprocess_stages(stats, frame))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80/20 train/test assignment keeping class shares, seed 42."""
    return split_rows(_stored_columns(spark, tables_dir).select("employee_code", "label"), test_share=0.2, seed=42) \
        .select("employee_code", "label", "split")
