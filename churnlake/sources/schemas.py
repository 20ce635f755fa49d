"""Declared schemas of the HR tables, the prediction log and scoring requests."""

from __future__ import annotations

from pyspark.sql import types as T

DEPARTMENTS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("department_name", T.StringType()),
])

_PERSON = [
    T.StructField("employee_code", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("hire_date", T.DateType()),
    T.StructField("birth_date", T.DateType()),
]

_MEASURES = [
    T.StructField("salary", T.DoubleType()),
    T.StructField("performance_score", T.DoubleType()),
    T.StructField("engagement_score", T.DoubleType()),
    T.StructField("absenteeism_rate", T.DoubleType()),
    T.StructField("overtime_hours_monthly", T.DoubleType()),
]

_FLAGS = [
    T.StructField("promoted_last_2y", T.BooleanType()),
    T.StructField("attrition_flag", T.BooleanType()),
]

EMPLOYEES = T.StructType(
    [T.StructField("id", T.LongType())] + _PERSON
    + [T.StructField("department_id", T.IntegerType()),
       T.StructField("job_title", T.StringType())]
    + _MEASURES + _FLAGS)

HR_EXTRACT = T.StructType(
    _PERSON
    + [T.StructField("department_name", T.StringType()),
       T.StructField("job_title", T.StringType())]
    + _MEASURES + _FLAGS)

PREDICTION_LOG = T.StructType(
    [T.StructField("id", T.LongType()),
     T.StructField("department_name", T.StringType()),
     T.StructField("gender", T.StringType()),
     T.StructField("job_title", T.StringType())]
    + _MEASURES
    + [T.StructField("promoted_last_2y", T.BooleanType()),
       T.StructField("churn_probability", T.DoubleType()),
       T.StructField("churn_risk_label", T.StringType()),
       T.StructField("prediction_source", T.StringType()),
       T.StructField("created_at", T.TimestampNTZType())])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

REQUEST_DELIVERIES = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("gateway", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

SCORED_EMPLOYEES = T.StructType([
    T.StructField("prediction_id", T.LongType()),
    T.StructField("employee_code", T.StringType()),
])

EMPLOYEE_EXITS = T.StructType([
    T.StructField("exit_id", T.LongType()),
    T.StructField("employee_code", T.StringType()),
    T.StructField("exit_date", T.DateType()),
])

TRAINING_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("n_estimators", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("subsample", T.DoubleType()),
    T.StructField("colsample_bytree", T.DoubleType()),
    T.StructField("feature_set", T.StringType()),
    T.StructField("metrics", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]))),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "departments": DEPARTMENTS,
    "employees": EMPLOYEES,
    "hr_extract": HR_EXTRACT,
    "prediction_logs": PREDICTION_LOG,
    "score_requests": SCORE_REQUESTS,
    "request_deliveries": REQUEST_DELIVERIES,
    "scored_employees": SCORED_EMPLOYEES,
    "employee_exits": EMPLOYEE_EXITS,
    "training_runs": TRAINING_RUNS,
}

# The nine inputs a scoring request carries, in the order they are validated.
TEXT_INPUTS = ["department_name", "gender", "job_title"]
NUMBER_INPUTS = ["salary", "performance_score", "engagement_score",
                 "absenteeism_rate", "overtime_hours_monthly"]
FLAG_INPUT = "promoted_last_2y"
REQUEST_INPUTS = TEXT_INPUTS + NUMBER_INPUTS + [FLAG_INPUT]

# Measures that may hold NaN in stored tables; readers turn NaN into null.
MEASURES = NUMBER_INPUTS

LOG_COLUMNS = [f.name for f in PREDICTION_LOG.fields]
