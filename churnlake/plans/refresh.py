"""Data-quality reports and the employee refresh from the HR extract.

The refresh reads the raw extract, extends the departments dimension with
names it has not seen, resolves names to ids, applies the declared defaults,
quarantines rows that break a constraint (with rule and column), and
publishes the new employees table as one snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions.numeric import nan_to_null
from churnlake.operators import departments as dept_ops
from churnlake.operators.constraints import ConstraintSpec, apply_defaults, constraint_report, violating_rows
from churnlake.operators.ordered import totals_before
from churnlake.session import workspace
from churnlake.sources import schemas
from churnlake.sources.lake import dataset_key, publish_partition, publish_snapshot
from churnlake.sources.tables import (load_departments, load_hr_extract, load_prediction_log,
                                      read_table)

FLAG_DEFAULTS = {"promoted_last_2y": False, "attrition_flag": False}
TEXT_LIMITS = {"employee_code": 50, "first_name": 100, "last_name": 100, "job_title": 100,
               "gender": 20}


def lake_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    return workspace(spark, "lake", dataset_key(tables_dir), *parts)


# ---------------------------------------------------------------- reports

def employee_constraint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees against their declared constraints (18 checks)."""
    employees = read_table(spark, tables_dir, "employees")
    spec = ConstraintSpec(
        not_null=["id", "employee_code", "first_name", "last_name", "hire_date", "department_id",
                  "job_title", "salary", "promoted_last_2y", "attrition_flag"],
        unique=["id", "employee_code"],
        max_length=dict(TEXT_LIMITS),
        foreign_keys={"department_id": (load_departments(spark, tables_dir), "id")},
        defaults=FLAG_DEFAULTS)
    return constraint_report(employees, spec)


def _extract_spec(departments: DataFrame) -> ConstraintSpec:
    return ConstraintSpec(
        not_null=["employee_code", "first_name", "last_name", "hire_date", "department_name",
                  "job_title", "salary"],
        max_length=dict(TEXT_LIMITS),
        foreign_keys={"department_name": (departments, "department_name")},
        defaults=FLAG_DEFAULTS)


def extract_constraint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw extract against the employee constraints (15 checks): exact
    duplicate rows first, then the rules on the de-duplicated rows."""
    extract = load_hr_extract(spark, tables_dir)
    distinct = extract.distinct()
    spec = _extract_spec(load_departments(spark, tables_dir))
    spec.unique = ["employee_code"]
    dup = extract.agg(F.count(F.lit(1)).alias("_all")).select(
        F.lit("duplicate_row").alias("rule"), F.lit("*").alias("column"),
        (F.col("_all") - distinct.select(F.count(F.lit(1))).scalar()).cast("long").alias("violations"))
    return dup.unionByName(constraint_report(distinct, spec))


def prediction_log_constraint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prediction log against its constraints plus NaN counts (25 checks)."""
    log = load_prediction_log(spark, tables_dir)
    spec = ConstraintSpec(
        not_null=list(schemas.LOG_COLUMNS), unique=["id"],
        max_length={"department_name": 100, "gender": 20, "job_title": 100, "churn_risk_label": 20},
        nan=["salary", "performance_score", "engagement_score", "absenteeism_rate",
             "overtime_hours_monthly", "churn_probability"])
    return constraint_report(log, spec)


# ---------------------------------------------------------------- departments

def ensure_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments extended by every extract name not present yet; the new
    table is published as a snapshot and returned."""
    extended = dept_ops.ensure_departments(load_departments(spark, tables_dir),
                                           load_hr_extract(spark, tables_dir))
    publish_snapshot(extended, lake_path(spark, tables_dir, "departments"))
    return extended.orderBy("id")


# ---------------------------------------------------------------- refresh

_COMPARED = ["first_name", "last_name", "gender", "hire_date", "birth_date", "department_name",
             "job_title", "salary", "performance_score", "engagement_score", "absenteeism_rate",
             "overtime_hours_monthly", "promoted_last_2y", "attrition_flag"]
CHANGE_KINDS = ["new", "left", "changed", "unchanged", "conflicting"]


def _comparable(df: DataFrame) -> DataFrame:
    df = apply_defaults(df, FLAG_DEFAULTS)
    return df.withColumns({c: nan_to_null(F.col(c)) for c in schemas.MEASURES})


def refresh_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many codes the extract would add, drop, change or keep, and how
    many it holds in conflicting versions.  One full outer join on the code."""
    extract = load_hr_extract(spark, tables_dir).distinct()
    per_code = extract.groupBy("employee_code").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.any_value(F.struct(*[F.col(c) for c in _COMPARED])).alias("_x"))
    per_code = per_code.select("employee_code", "_versions",
                               *[F.col(f"_x.{c}").alias(c) for c in _COMPARED])
    per_code = _comparable(per_code).select(
        "employee_code", "_versions", F.struct(*_COMPARED).alias("_ext"))
    emp = read_table(spark, tables_dir, "employees")
    d = load_departments(spark, tables_dir).select(F.col("id").alias("_did"), "department_name")
    emp = emp.join(d, emp["department_id"] == d["_did"], "left")
    emp = _comparable(emp.select("employee_code", *_COMPARED)).select(
        "employee_code", F.struct(*_COMPARED).alias("_emp"))
    both = per_code.join(emp, on="employee_code", how="full_outer")
    same = F.lit(True)
    for c in _COMPARED:
        same = same & F.col(f"_ext.{c}").eqNullSafe(F.col(f"_emp.{c}"))
    kind = (F.when(F.col("_versions") > 1, F.lit("conflicting"))
             .when(F.col("_emp").isNull(), F.lit("new"))
             .when(F.col("_ext").isNull(), F.lit("left"))
             .when(same, F.lit("unchanged")).otherwise(F.lit("changed")))
    counts = both.groupBy(kind.alias("change")).agg(F.count(F.lit(1)).alias("employees"))
    kinds = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_o"), F.lit(k).alias("change")) for i, k in enumerate(CHANGE_KINDS)])))
    return (kinds.join(counts, on="change", how="left")
            .select("change", F.coalesce(F.col("employees"), F.lit(0)).cast("long").alias("employees"), "_o")
            .orderBy("_o").drop("_o"))


def refreshed_employees(extract: DataFrame, departments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(employees, quarantine) from a raw extract and the extended departments.

    Exact repeats count once; flags default to false; NaN measures become
    null; a row is quarantined when its code has several versions, a
    required value is missing or a text is over its limit.  Ids are dense
    ranks of a hash of the code, assigned without a global sort.
    """
    distinct = extract.distinct()
    prepared = apply_defaults(distinct, FLAG_DEFAULTS)
    prepared = prepared.withColumns({c: nan_to_null(F.col(c)) for c in schemas.MEASURES})
    spec = ConstraintSpec(
        not_null=["first_name", "last_name", "hire_date", "department_name", "job_title", "salary"],
        max_length=dict(TEXT_LIMITS))
    marked = violating_rows(prepared, spec, conflicting_key="employee_code")
    quarantine = marked.where(F.size("violations") > 0).select(
        "*", F.inline("violations")).drop("violations")
    clean = marked.where(F.size("violations") == 0).drop("violations")
    resolved = dept_ops.resolve_department_ids(clean, departments, strict=True)
    keyed = resolved.withColumns({"_h": F.xxhash64(F.col("employee_code")), "_one": F.lit(1)})
    numbered = totals_before(keyed, order_by=["_h", "employee_code"], values=["_one"])
    employees = numbered.withColumn("id", (F.col("_one_before") + 1).cast("long")) \
        .select(*[f.name for f in schemas.EMPLOYEES.fields])
    return employees, quarantine


def refresh_employees_from_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the employees table from the HR extract (see module notes).
    Writes the extended departments, the quarantine and the new employees
    snapshot; returns the published employees."""
    extract = load_hr_extract(spark, tables_dir)
    departments = dept_ops.ensure_departments(load_departments(spark, tables_dir), extract)
    dept_path = publish_snapshot(departments, lake_path(spark, tables_dir, "departments"))
    published_departments = spark.read.schema(schemas.DEPARTMENTS).parquet(dept_path)
    employees, quarantine = refreshed_employees(extract, published_departments)
    emp_path = publish_snapshot(employees, lake_path(spark, tables_dir, "employees"))
    publish_partition(quarantine, lake_path(spark, tables_dir, "quarantine", "hr_extract"),
                      {"snapshot": emp_path.rsplit("=", 1)[-1]})
    return spark.read.schema(schemas.EMPLOYEES).parquet(emp_path)
