"""Reports that follow predictions up: who is newly at risk, who left, which
training run to serve, and how requests arrive.

Where a check SQL statement (DuckDB dialect, tables as views) stands beside a
job, the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.functions.scoring import risk_label
from churnlake.operators import reports
from churnlake.operators.ordered import totals_before
from churnlake.sources.tables import load_prediction_log, read_table

# Arrivals are scanned in blocks of this many delivery ids, so that one busy
# gateway is spread over many tasks.
DELIVERIES_PER_BLOCK = 100_000


def _seconds(interval: Column) -> Column:
    return interval.cast("interval second").cast("decimal(18,6)").cast("double")


def request_latency(deliveries: DataFrame, per_block: int = DELIVERIES_PER_BLOCK) -> DataFrame:
    """Deliveries, repeats and late arrivals per hour of received_at.

    A delivery is late when one that arrived before it at the same gateway
    was received later; a repeat is any delivery but a request's first."""
    numbered = deliveries.withColumn("block", F.floor(F.col("delivery_id") / per_block))
    earlier_blocks = Window.partitionBy("gateway").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = numbered.groupBy("gateway", "block").agg(F.max("received_at").alias("newest")) \
        .select("gateway", "block", F.max("newest").over(earlier_blocks).alias("newest_before"))
    in_block = Window.partitionBy("gateway", "block").orderBy("delivery_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    first = deliveries.groupBy("request_id").agg(F.min(F.struct("received_at", "delivery_id")).alias("first"))
    marked = numbered.withColumn("newest_in_block", F.max("received_at").over(in_block)) \
        .join(blocks, ["gateway", "block"]).join(first, "request_id") \
        .withColumn("newest", F.greatest("newest_in_block", "newest_before"))
    late = F.coalesce(F.col("newest") > F.col("received_at"), F.lit(False))
    repeat = F.col("delivery_id") != F.col("first.delivery_id")
    at = F.col("received_at")
    hour = at - F.make_dt_interval(mins=F.minute(at), secs=F.extract(F.lit("SECOND"), at))

    def longest(rows: Column, since: Column) -> Column:
        return F.coalesce(F.max(F.when(rows, _seconds(since))), F.lit(0.0))

    return marked.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("request_id").alias("distinct_requests"),
        F.count_if(repeat).alias("repeats"), F.count_if(late).alias("late"),
        longest(late, F.col("newest") - at).alias("max_delay_seconds"),
        longest(repeat, at - F.col("first.received_at")).alias("max_repeat_seconds"))


def request_latency_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries, repeats and late arrivals per hour, to size the request
    stream's trigger and state retention."""
    return request_latency(read_table(spark, tables_dir, "request_deliveries"))


REQUEST_LATENCY_PROFILE_SQL = """
WITH d AS (
  SELECT *, max(received_at) OVER (PARTITION BY gateway ORDER BY delivery_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest,
    row_number() OVER (PARTITION BY request_id ORDER BY received_at, delivery_id) AS nth,
    min(received_at) OVER (PARTITION BY request_id) AS first_at
  FROM request_deliveries)
SELECT date_trunc('hour', received_at) AS hour, count(*) AS deliveries,
  count(DISTINCT request_id) AS distinct_requests, count_if(nth > 1) AS repeats,
  count(*) FILTER (newest > received_at) AS late,
  coalesce(max(epoch_us(newest) - epoch_us(received_at)) FILTER (newest > received_at), 0) / 1e6 AS max_delay_seconds,
  coalesce(max(epoch_us(received_at) - epoch_us(first_at)) FILTER (nth > 1), 0) / 1e6 AS max_repeat_seconds
FROM d GROUP BY 1
"""


def search_batch_predictions(spark: SparkSession, tables_dir: str, page: int = 2,
                             page_size: int = 12) -> DataFrame:
    """Batch predictions for sales staff on low pay with much overtime and no
    promotion: one page, highest risk first."""
    log = reports.batch_log(load_prediction_log(spark, tables_dir))
    return reports.search_predictions(
        log, [("job_title", "contains", "Sales"), ("salary", "<", 45000.0),
              ("overtime_hours_monthly", ">=", 20.0), ("promoted_last_2y", "=", False)],
        "churn_probability", page, page_size)


SEARCH_BATCH_PREDICTIONS_SQL = """
WITH m AS (
  SELECT *, lower(CAST(churn_probability AS VARCHAR)) IN ('nan', '-nan') AS unknown FROM prediction_logs
  WHERE prediction_source = 'batch' AND contains(job_title, 'Sales') AND salary < 45000
    AND overtime_hours_monthly >= 20 AND NOT promoted_last_2y
    AND lower(CAST(overtime_hours_monthly AS VARCHAR)) NOT IN ('nan', '-nan')
    AND lower(CAST(salary AS VARCHAR)) NOT IN ('nan', '-nan')),
n AS (
  SELECT row_number() OVER (ORDER BY unknown, churn_probability DESC, created_at DESC, id)::INTEGER AS position,
    count(*) OVER () AS matches, * EXCLUDE (unknown) FROM m)
SELECT * FROM n WHERE position BETWEEN 13 AND 24
"""


def scored_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per employee and batch run: department and probability of the
    run's first row for that employee; rows without a probability are left out."""
    log = reports.batch_log(load_prediction_log(spark, tables_dir)).filter(~F.isnan("churn_probability"))
    people = read_table(spark, tables_dir, "scored_employees")
    return log.join(people, log["id"] == people["prediction_id"]).filter("employee_code is not null") \
        .groupBy("employee_code", "created_at") \
        .agg(F.min(F.struct("id", "department_name", "churn_probability")).alias("row")) \
        .select("employee_code", "created_at", "row.department_name", "row.churn_probability")


def new_high_risk_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees at high risk in the latest batch run who were not when they
    were last scored before it."""
    scored = scored_people(spark, tables_dir)
    latest = scored.select(F.max("created_at")).scalar()
    now = F.col("created_at") == latest
    both = scored.withColumn("now", now).groupBy("employee_code").agg(
        F.max(F.when(F.col("now"), F.struct("department_name", "churn_probability"))).alias("last"),
        F.max(F.when(~F.col("now"), F.struct("created_at", "churn_probability"))).alias("previous"))
    band = F.when(F.col("previous").isNotNull(), risk_label(F.col("previous.churn_probability")))
    return both.filter(risk_label(F.col("last.churn_probability")) == "high").select(
        "employee_code", "last.department_name", "last.churn_probability",
        F.col("previous.created_at").alias("previous_created_at"),
        F.col("previous.churn_probability").alias("previous_probability"), band.alias("previous_band")) \
        .filter("previous_band is null or previous_band != 'high'")


_SCORED_SQL = """
WITH s AS (
  SELECT employee_code, created_at, department_name, churn_probability AS p FROM prediction_logs
  JOIN scored_employees ON prediction_id = id
  WHERE prediction_source = 'batch' AND employee_code IS NOT NULL
    AND lower(CAST(churn_probability AS VARCHAR)) NOT IN ('nan', '-nan')
  QUALIFY row_number() OVER (PARTITION BY employee_code, created_at ORDER BY id) = 1)"""

NEW_HIGH_RISK_EMPLOYEES_SQL = _SCORED_SQL + """,
b AS (
  SELECT *, CASE WHEN p >= 0.7 THEN 'high' WHEN p >= 0.4 THEN 'medium' ELSE 'low' END AS band FROM s),
n AS (
  SELECT *, lag(created_at) OVER w AS previous_created_at, lag(p) OVER w AS previous_probability,
    lag(band) OVER w AS previous_band
  FROM b WINDOW w AS (PARTITION BY employee_code ORDER BY created_at))
SELECT employee_code, department_name, p AS churn_probability, previous_created_at, previous_probability,
  previous_band
FROM n WHERE created_at = (SELECT max(created_at) FROM s) AND band = 'high'
  AND previous_band IS DISTINCT FROM 'high'
"""


def batch_score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch run and probability bin: mean predicted risk beside the share
    of employees who left after the run."""
    exits = read_table(spark, tables_dir, "employee_exits").groupBy("employee_code") \
        .agg(F.max("exit_date").alias("last_exit"))
    p = F.col("churn_probability")
    left = F.count_if(F.col("last_exit") > F.to_date("created_at"))
    return scored_people(spark, tables_dir).join(exits, "employee_code", "left") \
        .groupBy("created_at", F.least(F.floor(p * 20), F.lit(19)).cast("int").alias("bin")) \
        .agg(F.count(F.lit(1)).alias("employees"), F.avg(p).alias("mean_probability"), left.alias("leavers")) \
        .withColumn("leave_rate", F.col("leavers") / F.col("employees"))


BATCH_SCORE_CALIBRATION_SQL = _SCORED_SQL + """
SELECT created_at, least(floor(p * 20), 19)::INTEGER AS bin, count(*) AS employees, avg(p) AS mean_probability,
  count_if(gone) AS leavers, count_if(gone) / count(*) AS leave_rate
FROM (SELECT *, EXISTS (SELECT 1 FROM employee_exits e WHERE e.employee_code = s.employee_code
                        AND e.exit_date > CAST(s.created_at AS DATE)) AS gone FROM s)
GROUP BY ALL
"""


def training_run_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All training runs with settings and final metrics, finished runs ranked
    by ROC AUC, to choose the model to serve."""
    runs = read_table(spark, tables_dir, "training_runs")

    def final(name: str) -> Column:
        logged = F.filter("metrics", lambda m: (m["name"] == name) & m["logged_at"].isNotNull()
                          & m["value"].isNotNull() & ~F.isnan(m["value"]))
        return F.array_max(F.transform(logged, lambda m: F.struct(m["logged_at"], m["value"])))["value"].alias(name)

    listed = runs.select(*[c for c in runs.columns if c != "metrics"],
                         *map(final, ["roc_auc", "f1_score", "best_threshold"]))
    # Ranked on one row per distinct value, like every running total here.
    values = listed.filter("status = 'FINISHED' and roc_auc is not null") \
        .groupBy((-F.col("roc_auc")).alias("below")).agg(F.count(F.lit(1)).alias("n"))
    ranks = totals_before(values, order_by=["below"], values=["n"]) \
        .select((-F.col("below")).alias("auc"), (F.col("n_before") + 1).cast("long").alias("auc_rank"))
    return listed.join(ranks, (F.col("status") == "FINISHED") & (F.col("roc_auc") == F.col("auc")), "left").drop("auc")


TRAINING_RUN_COMPARISON_SQL = """
WITH e AS (SELECT run_id, unnest(metrics) AS m FROM training_runs),
f AS (
  SELECT run_id, m.name AS name, m.value AS value FROM e
  WHERE m.name IS NOT NULL AND m.logged_at IS NOT NULL
    AND lower(CAST(m.value AS VARCHAR)) NOT IN ('nan', '-nan')
  QUALIFY row_number() OVER (PARTITION BY run_id, m.name ORDER BY m.logged_at DESC, m.value DESC) = 1),
r AS (
  SELECT t.* EXCLUDE (metrics),
    (SELECT max(value) FROM f WHERE f.run_id = t.run_id AND name = 'roc_auc') AS roc_auc,
    (SELECT max(value) FROM f WHERE f.run_id = t.run_id AND name = 'f1_score') AS f1_score,
    (SELECT max(value) FROM f WHERE f.run_id = t.run_id AND name = 'best_threshold') AS best_threshold
  FROM training_runs t)
SELECT *, CASE WHEN status = 'FINISHED' AND roc_auc IS NOT NULL THEN
  1 + (SELECT count(*) FROM r o WHERE o.status = 'FINISHED' AND o.roc_auc > r.roc_auc) END AS auc_rank
FROM r
"""
