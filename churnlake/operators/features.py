"""Employee frame, engineered features and model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions import lookups
from churnlake.operators.ordered import totals_before
from churnlake.sources.schemas import MEASURES

RAW_INPUTS = ["department_name", "gender", "job_title", "salary", "performance_score",
              "engagement_score", "absenteeism_rate", "overtime_hours_monthly",
              "promoted_last_2y"]
ENGINEERED = ["salary_pct_in_dept", "dept_attrition_rate", "engagement_x_overtime",
              "dept_market_risk"]
NUMERIC_FEATURES = ["salary", "performance_score", "engagement_score", "absenteeism_rate",
                    "overtime_hours_monthly", "salary_pct_in_dept", "dept_attrition_rate",
                    "engagement_x_overtime", "dept_market_risk"]
CATEGORICAL_FEATURES = ["department_name", "gender", "job_title"]
BINARY_FEATURES = ["promoted_last_2y"]
MODEL_INPUTS = NUMERIC_FEATURES + CATEGORICAL_FEATURES + BINARY_FEATURES

POPULATION = "population"
REQUEST = "request"


def employee_frame(employees: DataFrame, departments: DataFrame,
                   with_label: bool = True, keep: tuple[str, ...] = ("employee_code",)) -> DataFrame:
    """Employees inner-joined to departments on department_id = id.

    Returns the kept key columns, the nine raw model inputs and, with
    ``with_label``, ``attrition_flag``.  The departments side is a dimension;
    Spark broadcasts it when its measured size is under the broadcast
    threshold and falls back to a shuffle join otherwise.
    """
    e = employees.alias("e")
    d = departments.select(F.col("id").alias("_dept_id"), "department_name")
    joined = e.join(d, F.col("e.department_id") == F.col("_dept_id"), "inner")
    cols = list(keep) + RAW_INPUTS + (["attrition_flag"] if with_label else [])
    return joined.select(*cols)


def salary_pct_in_dept(df: DataFrame, mode: str = POPULATION,
                       department: str = "department_name", salary: str = "salary",
                       out: str = "salary_pct_in_dept") -> DataFrame:
    """Average-rank percentile of salary within its department, in (0, 1].

    Tied salaries share the mean of their positions; the divisor is the
    number of non-null salaries of the department.  A null salary or
    department gives null.  When the whole input is a single row the value is
    0.5; ``mode="request"`` always gives 0.5 so that a request scores the
    same whatever else arrives with it.

    The ranking runs on one row per (department, salary) with its count, so a
    department with millions of employees but few distinct salaries is cheap,
    and ranges of salary split a big department across tasks.
    """
    if mode == REQUEST:
        return df.withColumn(out, F.lit(0.5))
    if mode != POPULATION:
        raise ValueError(f"unknown mode {mode!r}")
    # One aggregate per (department, salary), null keys included, serves both
    # the ranking and the total row count (the one-row rule), so the input is
    # shuffled once.
    all_counts = df.groupBy(department, salary).agg(F.count(F.lit(1)).alias("_n"))
    counts = all_counts.where(F.col(department).isNotNull() & F.col(salary).isNotNull()
                              & ~F.isnan(F.col(salary)))
    ranked = totals_before(counts, order_by=[salary], values=["_n"],
                           partition_by=[department])
    dept_sizes = counts.groupBy(department).agg(F.sum("_n").alias("_dept_n"))
    pct = (ranked.join(dept_sizes, on=department, how="inner")
           .select(F.col(department).alias("_pd"), F.col(salary).alias("_ps"),
                   ((F.col("_n_before") + (F.col("_n") + 1) / 2.0) / F.col("_dept_n"))
                   .alias("_pct")))
    total_rows = all_counts.select(F.sum("_n")).scalar()
    joined = df.join(pct, (F.col(department) == F.col("_pd")) & (F.col(salary) == F.col("_ps")),
                     "left")
    value = F.when(total_rows == 1, F.lit(0.5)).otherwise(F.col("_pct"))
    return joined.withColumn(out, value).drop("_pd", "_ps", "_pct")


def add_features(df: DataFrame, mode: str = POPULATION) -> DataFrame:
    """Add the four engineered features, each only when its inputs are present
    and the column does not exist yet, in the order salary_pct_in_dept,
    dept_attrition_rate, engagement_x_overtime, dept_market_risk."""
    cols = set(df.columns)
    if {"department_name", "salary"} <= cols and "salary_pct_in_dept" not in cols:
        df = salary_pct_in_dept(df, mode)
    if "department_name" in cols and "dept_attrition_rate" not in cols:
        df = df.withColumn("dept_attrition_rate",
                           lookups.dept_attrition_rate(F.col("department_name")))
    if {"engagement_score", "overtime_hours_monthly"} <= cols and "engagement_x_overtime" not in cols:
        df = df.withColumn("engagement_x_overtime",
                           F.col("engagement_score") * F.col("overtime_hours_monthly"))
    if "department_name" in cols and "dept_market_risk" not in cols:
        df = df.withColumn("dept_market_risk", lookups.dept_market_risk(F.col("department_name")))
    return df


def with_label(df: DataFrame, flag: str = "attrition_flag", out: str = "label") -> DataFrame:
    """0/1 integer label from the boolean attrition flag (null reads as 0)."""
    return df.withColumn(out, F.when(F.col(flag), F.lit(1)).otherwise(F.lit(0)))


def model_inputs(df: DataFrame, with_label_col: bool = False,
                 keep: tuple[str, ...] = ("employee_code",)) -> DataFrame:
    """The 13 model columns (plus kept keys and, for training, the label)."""
    cols = [c for c in keep if c in df.columns] + MODEL_INPUTS
    if with_label_col:
        if "label" not in df.columns:
            df = with_label(df)
        cols.append("label")
    return df.select(*cols)


def training_frame(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Joined, featured and labelled employees, one row per employee."""
    frame = employee_frame(employees, departments, with_label=True)
    frame = frame.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double"))
                               for c in MEASURES})
    frame = add_features(frame, POPULATION)
    return with_label(frame).select("employee_code", *RAW_INPUTS, *ENGINEERED, "label")
