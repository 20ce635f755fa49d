"""Upkeep of the prediction log: repair stored rows, and watch whether scoring
inputs still look like the employees the model learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions.scoring import risk_label
from churnlake.operators.features import employee_frame
from churnlake.operators.ordered import totals_before
from churnlake.session import workspace
from churnlake.sources.lake import dataset_key, publish_snapshot
from churnlake.sources.schemas import LOG_COLUMNS, MEASURES
from churnlake.sources.tables import load_departments, load_employees, load_prediction_log, read_table

BINS = 10
LEAST_SHARE = 0.0001
TEXT_FEATURES = ["department_name", "gender", "job_title", "promoted_last_2y"]


def repeated_batch_rows(log: DataFrame, people: DataFrame) -> DataFrame:
    """Ids of batch rows whose employee has a row with a smaller id at the same
    created_at.  Rows without an employee are nobody's copies."""
    scored = log.filter("prediction_source = 'batch'").select("id", "created_at") \
        .join(people.filter("employee_code is not null"), F.col("id") == F.col("prediction_id")) \
        .select("id", "created_at", "employee_code")
    first = scored.groupBy("employee_code", "created_at").agg(F.min("id").alias("first"), F.max("id").alias("last")) \
        .filter("last > first").drop("last")
    return scored.join(first, ["employee_code", "created_at"]).filter("id > first").select("id").distinct()


def repair_prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a corrected log: copies left by repeated batch runs go to a
    quarantine table, and stored bands follow the band rule.  The stored log
    stays as it is."""
    log = load_prediction_log(spark, tables_dir)
    copies = repeated_batch_rows(log, read_table(spark, tables_dir, "scored_employees"))
    root = workspace(spark, "lake", dataset_key(tables_dir), "repaired_log")
    removed = publish_snapshot(log.join(copies, "id", "left_semi").select(LOG_COLUMNS), f"{root}/quarantine")
    label = F.coalesce(risk_label(F.col("churn_probability")), F.col("churn_risk_label"))
    kept = log.join(spark.read.schema("id long").parquet(removed), "id", "left_anti") \
        .withColumn("churn_risk_label", label).select(LOG_COLUMNS)
    return spark.read.schema(kept.schema).parquet(publish_snapshot(kept, f"{root}/log"))


REPAIR_PREDICTION_LOG_SQL = """
WITH copies AS (
  SELECT id FROM prediction_logs JOIN scored_employees ON prediction_id = id
  WHERE prediction_source = 'batch' AND employee_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY employee_code, created_at ORDER BY id) > 1)
SELECT * REPLACE (CASE WHEN lower(CAST(churn_probability AS VARCHAR)) IN ('nan', '-nan') THEN churn_risk_label
  WHEN churn_probability >= 0.7 THEN 'high' WHEN churn_probability >= 0.4 THEN 'medium' ELSE 'low' END
  AS churn_risk_label)
FROM prediction_logs WHERE id NOT IN (SELECT id FROM copies)
"""


def decile_cuts(base: DataFrame, columns: list[str]) -> dict[str, list[float]]:
    """For each column the distinct smallest values that at least 1/10 to 9/10
    of its non-missing values do not exceed: nine numbers at most."""
    values = base.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns]))) \
        .filter("value is not null and not isnan(value)")
    groups = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = groups.groupBy("feature").agg(F.sum("n").alias("total"))
    placed = totals_before(groups, ["value"], ["n"], ["feature"]).join(totals, "feature")
    share = [F.min(F.when(BINS * (F.col("n_before") + F.col("n")) >= k * F.col("total"), F.col("value")))
             for k in range(1, BINS)]
    cuts = placed.groupBy("feature").agg(F.array_sort(F.array_distinct(F.array(*share))).alias("cuts"))
    return {c: [] for c in columns} | {r["feature"]: r["cuts"] for r in cuts.collect()}


def input_drift(base: DataFrame, current: DataFrame) -> DataFrame:
    """Population stability index per month of created_at and feature.

    Bins that only the base has are added once per feature and taken off again
    where the month has them, so months and bins are never crossed."""
    cuts = decile_cuts(base, MEASURES)

    def binned(name: str) -> Column:
        value = F.col(name)
        if name in TEXT_FEATURES:
            key = F.concat(F.lit("="), value.cast("string"))
        else:
            below = sum((F.when(value > c, 1).otherwise(0) for c in cuts[name]), F.lit(0))
            key = F.when(value.isNotNull() & ~F.isnan(value), below.cast("string"))
        return F.struct(F.lit(name).alias("feature"), F.coalesce(key, F.lit("missing")).alias("bin"))

    def term(b: Column, c: Column) -> Column:
        b, c = (F.greatest(F.coalesce(x, F.lit(0.0)), F.lit(LEAST_SHARE)) for x in (b, c))
        return (c - b) * F.log(c / b)

    bins = F.inline(F.array(*map(binned, TEXT_FEATURES + MEASURES)))
    rows = base.select(F.count(F.lit(1))).scalar()
    known = base.select(bins).groupBy("feature", "bin").agg((F.count(F.lit(1)) / rows).alias("b"))
    dated = current.withColumn("month", F.trunc("created_at", "month"))
    months = dated.groupBy("month").agg(F.count(F.lit(1)).alias("predictions"))
    shares = dated.select("month", bins).groupBy("month", "feature", "bin").agg(F.count(F.lit(1)).alias("n")) \
        .join(months, "month")
    absent = known.groupBy("feature").agg(F.sum(term(F.col("b"), F.lit(0.0))).alias("absent"))
    found = F.when(F.col("b").isNotNull(), term(F.col("b"), F.lit(0.0))).otherwise(0.0)
    return shares.join(known, ["feature", "bin"], "left") \
        .groupBy("month", "feature", "predictions") \
        .agg(F.sum(term(F.col("b"), F.col("n") / F.col("predictions")) - found).alias("psi")) \
        .join(absent, "feature", "left") \
        .select("month", "feature", "predictions", (F.col("psi") + F.coalesce("absent", F.lit(0.0))).alias("psi"))


def scoring_input_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's API inputs have moved from the employees the model
    is trained on, to decide when to train again."""
    base = employee_frame(load_employees(spark, tables_dir), load_departments(spark, tables_dir))
    return input_drift(base, load_prediction_log(spark, tables_dir).filter("prediction_source = 'api'"))


_MEASURE_LIST = ", ".join(MEASURES)
_FEATURE_LIST = ", ".join(TEXT_FEATURES)
SCORING_INPUT_DRIFT_SQL = f"""
WITH base AS (SELECT e.*, department_name FROM employees e JOIN departments d ON department_id = d.id),
logged AS (SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month FROM prediction_logs
           WHERE prediction_source = 'api'),
inputs AS (
  SELECT NULL::DATE AS month, true AS is_base, {_FEATURE_LIST}, {_MEASURE_LIST} FROM base
  UNION ALL SELECT month, false, {_FEATURE_LIST}, {_MEASURE_LIST} FROM logged),
measures AS (
  SELECT month, is_base, feature, CASE WHEN lower(CAST(v AS VARCHAR)) NOT IN ('nan', '-nan') THEN v END AS v
  FROM (SELECT month, is_base, unnest([{", ".join(f"'{c}'" for c in MEASURES)}]) AS feature,
          unnest([{_MEASURE_LIST}]) AS v FROM inputs)),
ranked AS (SELECT feature, v, cume_dist() OVER (PARTITION BY feature ORDER BY v) AS share
           FROM measures WHERE is_base AND v IS NOT NULL),
cuts AS (SELECT DISTINCT feature, min(v) AS cut FROM ranked, range(1, 10) k(k)
         WHERE share >= k / 10.0 - 1e-12 GROUP BY feature, k),
binned AS (
  SELECT month, is_base, feature, CASE WHEN v IS NOT NULL THEN CAST(
    (SELECT count(*) FROM cuts c WHERE c.feature = m.feature AND c.cut < m.v) AS VARCHAR) END AS bin
  FROM measures m
  UNION ALL SELECT month, is_base, unnest([{", ".join(f"'{c}'" for c in TEXT_FEATURES)}]),
    unnest([{", ".join(f"CAST({c} AS VARCHAR)" for c in TEXT_FEATURES)}]) FROM inputs),
counts AS (SELECT month, is_base, feature, coalesce('=' || bin, '') AS bin, count(*) AS n FROM binned GROUP BY ALL),
months AS (SELECT month, count(*) AS predictions FROM logged GROUP BY 1),
cells AS (SELECT DISTINCT m.month, predictions, feature, bin FROM months m, counts c WHERE is_base OR c.month = m.month),
shares AS (
  SELECT x.month, x.feature, predictions,
    greatest(coalesce(b.n, 0) / (SELECT count(*) FROM base), 0.0001) AS b,
    greatest(coalesce(c.n, 0) / predictions, 0.0001) AS c
  FROM cells x
  LEFT JOIN counts b ON b.is_base AND b.feature = x.feature AND b.bin = x.bin
  LEFT JOIN counts c ON NOT c.is_base AND c.month = x.month AND c.feature = x.feature AND c.bin = x.bin)
SELECT month, feature, predictions, sum((c - b) * ln(c / b)) AS psi FROM shares GROUP BY ALL
"""
