"""Prediction-log reports: filters, KPIs, rankings, histogram, contrasts,
insights and top-k panels.

Every function takes the log (or a slice of it) as a DataFrame and returns a
small DataFrame; the heavy part of each is a partial/final aggregation or a
per-task top-k, so the log is never gathered in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.functions.numeric import mean_skipping_nan, nan_to_null, round_half_away
from churnlake.functions.scoring import risk_label
from churnlake.operators.ordered import rows_around
from churnlake.sources.schemas import LOG_COLUMNS

P = "churn_probability"
DEEP = 100_000  # rows before a page that are not sorted to skip them
ALL = "all"


# ---------------------------------------------------------------- slices

def by_source(log: DataFrame, source: str) -> DataFrame:
    """Rows of one prediction source ('batch' or 'api'); a partition filter
    on a log partitioned by source, a pushed-down filter otherwise."""
    return log.where(F.col("prediction_source") == F.lit(source))


def batch_log(log: DataFrame) -> DataFrame:
    return by_source(log, "batch")


def api_log(log: DataFrame) -> DataFrame:
    return by_source(log, "api")


def filter_predictions(log: DataFrame, risk: str = ALL, department: str = ALL,
                       min_probability: float = 0.0) -> DataFrame:
    """Report filters: exact band, exact department, probability >= minimum.
    The value 'all' turns an equality off; a NaN probability meets no minimum."""
    if risk != ALL:
        log = log.where(F.col("churn_risk_label") == F.lit(risk))
    if department != ALL:
        log = log.where(F.col("department_name") == F.lit(department))
    return log.where(nan_to_null(F.col(P)) >= F.lit(float(min_probability)))


def predictions_newest_first(log: DataFrame, source: str) -> DataFrame:
    """All rows of a source, newest first, ties by id (a distributed sort)."""
    return by_source(log, source).select(*LOG_COLUMNS) \
        .orderBy(F.col("created_at").desc(), F.col("id").asc())


# ---------------------------------------------------------------- KPIs

def summary_kpis(log: DataFrame, department: str = "All") -> DataFrame:
    """Row count, mean probability to 4 places, high-band count, department.
    An empty input gives 0, 0.0, 0."""
    return log.agg(
        F.count(F.lit(1)).alias("predictions"),
        F.coalesce(round_half_away(mean_skipping_nan(F.col(P))), F.lit(0.0)).alias("mean_probability"),
        F.count_if(F.col("churn_risk_label") == F.lit("high")).alias("high_count"),
    ).withColumn("department", F.lit(department))


def api_kpis(log: DataFrame) -> DataFrame:
    """Count, high-band count and rounded mean probability of the given rows."""
    return summary_kpis(log).select("predictions", "high_count", "mean_probability")


def risk_label_counts(log: DataFrame) -> DataFrame:
    """Rows per stored band, largest first; empty bands do not appear."""
    return log.groupBy("churn_risk_label").agg(F.count(F.lit(1)).alias("predictions")) \
        .orderBy(F.col("predictions").desc(), F.col("churn_risk_label"))


def department_avg_risk(log: DataFrame) -> DataFrame:
    """Unrounded mean probability and row count per exact department name,
    highest mean first."""
    return log.groupBy("department_name").agg(
        mean_skipping_nan(F.col(P)).alias("mean_probability"),
        F.count(F.lit(1)).alias("predictions"),
    ).orderBy(F.col("mean_probability").desc_nulls_last(), F.col("department_name"))


def department_volume(log: DataFrame) -> DataFrame:
    """Rows per exact department name, largest first."""
    return log.groupBy("department_name").agg(F.count(F.lit(1)).alias("predictions")) \
        .orderBy(F.col("predictions").desc(), F.col("department_name"))


def probability_histogram(log: DataFrame, bins: int = 20) -> DataFrame:
    """Counts over ``bins`` equal bins of [0, 1]; 1.0 falls in the last bin
    and NaN is left out.  Only non-empty bins appear."""
    return (log.where(nan_to_null(F.col(P)).isNotNull()).groupBy(_bin(bins).alias("bin"))
            .agg(F.count(F.lit(1)).alias("predictions"))
            .select("bin", (F.col("bin") / F.lit(float(bins))).alias("lower"),
                    ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"), "predictions")
            .orderBy("bin"))


def distinct_departments(log: DataFrame) -> DataFrame:
    """Sorted distinct non-null department names."""
    return log.select("department_name").where(F.col("department_name").isNotNull()) \
        .distinct().orderBy("department_name")


def top_risk_department(log: DataFrame) -> DataFrame:
    """The department with the highest mean probability (ties to the smallest
    name) and that mean to 4 places; no row for an empty log."""
    means = log.groupBy("department_name").agg(mean_skipping_nan(F.col(P)).alias("_m"))
    return (means.where(F.col("_m").isNotNull())
            .orderBy(F.col("_m").desc(), F.col("department_name")).limit(1)
            .select("department_name", round_half_away(F.col("_m")).alias("mean_probability")))


# ---------------------------------------------------------------- shared cells

def _bin(bins: int) -> Column:
    return F.least(F.floor(nan_to_null(F.col(P)) * F.lit(bins)), F.lit(bins - 1)).cast("int")


def report_cells(log: DataFrame, min_probability: float = 0.0, bins: int = 20) -> DataFrame:
    """Rows, probability sum and probability count per source, department, band,
    probability bin, side of every contrast, and whether the probability
    reaches the minimum.  All counts, means, bins and contrasts of a report
    follow from these few thousand cells, so the log is read once for them."""
    p = nan_to_null(F.col(P))
    sides = [F.when(c.exposed, True).when(c.comparison, False).alias(c.name) for c in contrasts()]
    return log.groupBy("prediction_source", "department_name", "churn_risk_label", _bin(bins).alias("bin"),
                       F.coalesce(p >= F.lit(float(min_probability)), F.lit(False)).alias("likely"), *sides).agg(
        F.count(F.lit(1)).alias("n"), F.sum(p).alias("p_sum"), F.count(p).alias("p_n"))


def filter_cells(cells: DataFrame, risk: str = ALL, department: str = ALL) -> DataFrame:
    """The cells of the rows that ``filter_predictions`` keeps."""
    if risk != ALL:
        cells = cells.where(F.col("churn_risk_label") == F.lit(risk))
    if department != ALL:
        cells = cells.where(F.col("department_name") == F.lit(department))
    return cells.where("likely")


def histogram_from_cells(cells: DataFrame, bins: int = 20) -> DataFrame:
    """Counts over equal bins of [0, 1]; see ``probability_histogram``."""
    return cells.where(F.col("bin").isNotNull()).groupBy("bin").agg(F.sum("n").cast("long").alias("predictions")) \
        .select("bin", (F.col("bin") / F.lit(float(bins))).alias("lower"),
                ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"), "predictions").orderBy("bin")


def kpis_from_cells(cells: DataFrame, department: str = "All") -> DataFrame:
    return cells.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("predictions"),
        F.coalesce(round_half_away(F.sum("p_sum") / F.sum("p_n")), F.lit(0.0)).alias("mean_probability"),
        F.coalesce(F.sum(F.when(F.col("churn_risk_label") == "high", F.col("n"))), F.lit(0))
        .cast("long").alias("high_count"),
    ).withColumn("department", F.lit(department))


def band_counts_from_cells(cells: DataFrame) -> DataFrame:
    return cells.groupBy("churn_risk_label").agg(F.sum("n").cast("long").alias("predictions")) \
        .orderBy(F.col("predictions").desc(), F.col("churn_risk_label"))


def department_risk_from_cells(cells: DataFrame) -> DataFrame:
    return cells.groupBy("department_name").agg(
        (F.sum("p_sum") / F.sum("p_n")).alias("mean_probability"),
        F.sum("n").cast("long").alias("predictions"),
    ).orderBy(F.col("mean_probability").desc_nulls_last(), F.col("department_name"))


def department_volume_from_cells(cells: DataFrame) -> DataFrame:
    return cells.groupBy("department_name").agg(F.sum("n").cast("long").alias("predictions")) \
        .orderBy(F.col("predictions").desc(), F.col("department_name"))


# ---------------------------------------------------------------- contrasts

@dataclass(frozen=True)
class Contrast:
    """Two cohorts of the log whose mean probabilities are compared."""
    name: str
    exposed: Column
    comparison: Column
    exposed_name: str
    comparison_name: str
    action: str


def _measure(name: str) -> Column:
    return nan_to_null(F.col(name))


def contrasts() -> list[Contrast]:
    """The four standard contrasts, in the order insights list them."""
    return [
        Contrast("engagement", _measure("engagement_score") < 3, _measure("engagement_score") >= 4,
                 "engagement below 3", "engagement of 4 and up",
                 "Ask the first group what would raise their score."),
        Contrast("overtime", _measure("overtime_hours_monthly") > 20,
                 _measure("overtime_hours_monthly") <= 10,
                 "over 20 overtime hours", "10 overtime hours at most",
                 "See which tasks cause the extra hours."),
        Contrast("salary", _measure("salary") < 40000, _measure("salary") > 70000,
                 "a salary under 40000", "a salary over 70000",
                 "Check the first group's pay for its jobs."),
        Contrast("promotion", F.col("promoted_last_2y") == F.lit(False),
                 F.col("promoted_last_2y") == F.lit(True),
                 "no promotion in two years", "a promotion in two years",
                 "List who is due for a next step."),
    ]


def contrast_by_name(name: str) -> Contrast:
    for c in contrasts():
        if c.name == name:
            return c
    raise KeyError(name)


def _contrast_aggs(c: Contrast, prefix: str = "") -> list[Column]:
    p = nan_to_null(F.col(P))
    return [
        F.count_if(F.coalesce(c.exposed, F.lit(False))).alias(f"{prefix}exposed_rows"),
        F.count_if(F.coalesce(c.comparison, F.lit(False))).alias(f"{prefix}comparison_rows"),
        F.avg(F.when(c.exposed, p)).alias(f"{prefix}exposed_mean"),
        F.avg(F.when(c.comparison, p)).alias(f"{prefix}comparison_mean"),
    ]


def _fired(prefix: str = "") -> Column:
    return F.coalesce(
        (F.col(f"{prefix}exposed_rows") > 0) & (F.col(f"{prefix}comparison_rows") > 0)
        & (F.col(f"{prefix}exposed_mean") > F.col(f"{prefix}comparison_mean")),
        F.lit(False))


def risk_contrast(log: DataFrame, contrast: Contrast) -> DataFrame:
    """Cohort sizes, mean probabilities and whether the exposed mean is
    strictly higher, both cohorts being non-empty.  No significance test."""
    return log.agg(*_contrast_aggs(contrast)).withColumn("fired", _fired())


def insights(log: DataFrame) -> DataFrame:
    """Ordered insights: the top-risk department, then every contrast that
    fires; a single 'no_data' row for an empty log."""
    cs = contrasts()
    return _insights(log.agg(F.count(F.lit(1)).alias("_rows"), *[a for c in cs for a in _contrast_aggs(c, f"{c.name}_")]),
                     top_risk_department(log))


def insights_from_cells(cells: DataFrame) -> DataFrame:
    """The same from report cells."""
    aggs = [F.coalesce(F.sum("n"), F.lit(0)).alias("_rows")]
    for c in contrasts():
        for name, side in (("exposed", F.col(c.name)), ("comparison", ~F.col(c.name))):
            aggs += [F.coalesce(F.sum(F.when(side, F.col("n"))), F.lit(0)).alias(f"{c.name}_{name}_rows"),
                     F.try_divide(F.sum(F.when(side, F.col("p_sum"))), F.sum(F.when(side, F.col("p_n"))))
                     .alias(f"{c.name}_{name}_mean")]
    top = department_risk_from_cells(cells).where(F.col("mean_probability").isNotNull()).limit(1) \
        .select("department_name", round_half_away(F.col("mean_probability")).alias("mean_probability"))
    return _insights(cells.agg(*aggs), top)


def _insights(facts: DataFrame, top_department: DataFrame) -> DataFrame:
    """Insight rows from one row of cohort sizes and means, and the top department."""
    cs = contrasts()
    position = F.lit(2)
    candidates = []
    for c in cs:
        fired = _fired(f"{c.name}_")
        candidates.append(F.struct(
            F.when(fired, position).alias("position"), F.lit(c.name).alias("insight"),
            F.lit(None).cast("string").alias("department_name"),
            F.lit(None).cast("double").alias("value"),
            F.format_string(
                f"Mean risk %.3f with {c.exposed_name} (%d rows), %.3f with {c.comparison_name} (%d rows)",
                *[F.col(f"{c.name}_{x}") for x in ("exposed_mean", "exposed_rows", "comparison_mean",
                                                   "comparison_rows")]).alias("title"), F.lit(c.action).alias("action")))
        position = position + F.when(fired, 1).otherwise(0)
    candidates.append(F.struct(
        F.when(F.col("_rows") == 0, F.lit(1)).alias("position"), F.lit("no_data").alias("insight"),
        F.lit(None).cast("string").alias("department_name"),
        F.lit(None).cast("double").alias("value"),
        F.lit("The log is empty").alias("title"),
        F.lit("Run a scoring job, then report again.").alias("action")))
    rest = (facts.select(F.inline(F.array(*candidates)))
            .where(F.col("position").isNotNull()))
    top = top_department.select(
        F.lit(1).alias("position"), F.lit("top_department").alias("insight"),
        "department_name", F.col("mean_probability").alias("value"),
        F.format_string("Top department by mean risk: %s, %s",
                        F.col("department_name"),
                        F.col("mean_probability").cast("string")).alias("title"),
        F.lit("Open its watchlist.").alias("action"))
    return top.unionByName(rest).orderBy("position")


# ---------------------------------------------------------------- top-k

def _ranked(top: DataFrame, order: list[Column], name: str, offset: int = 0) -> DataFrame:
    # ``top`` holds at most k rows after a limit, so this window sorts k rows.
    return top.select(
        (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("int").alias(name),
        *LOG_COLUMNS)


def top_risk(log: DataFrame, k: int = 10) -> DataFrame:
    """The k rows with the highest probability, then newest, then lowest id.
    A NaN probability ranks last."""
    order = [nan_to_null(F.col(P)).desc_nulls_last(), F.col("created_at").desc(),
             F.col("id").asc()]
    return _ranked(log.orderBy(*order).limit(k), order, "rank").orderBy("rank")


def recent_predictions(log: DataFrame, k: int = 10) -> DataFrame:
    """The k newest rows by created_at, ties by id."""
    order = [F.col("created_at").desc(), F.col("id").asc()]
    return _ranked(log.orderBy(*order).limit(k), order, "rank").orderBy("rank")


def browse_predictions(log: DataFrame, column: str | None = None, value=None,
                       page: int = 1, page_size: int = 12,
                       order_by: list[tuple[str, bool]] | None = None) -> DataFrame:
    """One page of rows, optionally restricted to ``column == value``;
    positions are 1-based over the whole ordering.

    ``order_by`` lists (column, descending) pairs; the default is newest
    first.  The id always breaks remaining ties, so pages never overlap.  A deep
    page is cut out by counts of ranges before anything is sorted.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size start at 1")
    if column is not None:
        log = log.where(F.col(column) == F.lit(value))
    keys = order_by if order_by is not None else [("created_at", True)]
    keys = [(c, desc) for c, desc in keys if c != "id"] + [("id", False)]
    order = [F.col(c).desc() if desc else F.col(c).asc() for c, desc in keys]
    start = skipped = (page - 1) * page_size
    if start >= DEEP:
        log, skipped = rows_around(log, keys, start, page_size)
    window = log.orderBy(*order).offset(skipped).limit(page_size) if skipped else \
        log.orderBy(*order).limit(page_size)
    return _ranked(window, order, "position", offset=start).orderBy("position")


def _meets(column: str, relation: str, value) -> Column:
    c = F.col(column)
    if relation == "contains":
        return c.contains(value)
    if isinstance(value, float):
        c = F.nanvl(c, F.lit(None).cast("double"))
    return {"=": c == value, "<": c < value, "<=": c <= value, ">": c > value, ">=": c >= value}[relation]


def search_predictions(log: DataFrame, conditions: list[tuple[str, str, object]], sort_by: str,
                       page: int = 1, page_size: int = 12) -> DataFrame:
    """One page of the rows that meet all (column, relation, value) conditions,
    by a numeric column descending (NaN last), then newest first; ``matches``
    counts all such rows.  NaN meets no comparison."""
    for condition in conditions:
        log = log.where(_meets(*condition))
    found = log.withColumn("_sort", F.nanvl(F.col(sort_by), F.lit(None).cast("double")))
    rows = browse_predictions(found, page=page, page_size=page_size,
                              order_by=[("_sort", True), ("created_at", True)])
    return rows.select("position", log.select(F.count(F.lit(1))).scalar().alias("matches"), *log.columns)


# ---------------------------------------------------------------- trends

def job_title_risk(log: DataFrame) -> DataFrame:
    """Rows, mean probability and high-band rows per exact job title, ranked
    by mean (ties by title).  The rank window sees one row per title."""
    per_title = log.groupBy("job_title").agg(
        F.count(F.lit(1)).alias("predictions"),
        mean_skipping_nan(F.col(P)).alias("mean_probability"),
        F.count_if(F.col("churn_risk_label") == F.lit("high")).alias("high_count"))
    order = [F.col("mean_probability").desc_nulls_last(), F.col("job_title")]
    return per_title.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")) \
        .orderBy("rank")


def monthly_volume(log: DataFrame) -> DataFrame:
    """Rows, mean probability and high-band share per calendar month of
    created_at; a late row counts in the month it carries."""
    month = F.date_trunc("month", F.col("created_at")).cast("date").alias("month")
    return log.groupBy(month).agg(
        F.count(F.lit(1)).alias("predictions"),
        mean_skipping_nan(F.col(P)).alias("mean_probability"),
        (F.count_if(F.col("churn_risk_label") == F.lit("high")) / F.count(F.lit(1)))
        .alias("high_share")).orderBy("month")


def run_drift(batch: DataFrame) -> DataFrame:
    """Per batch run: mean probability and high-band share, and their change
    from the previous run.  The lag runs over one row per run."""
    runs = batch.groupBy("created_at").agg(
        F.count(F.lit(1)).alias("predictions"),
        mean_skipping_nan(F.col(P)).alias("mean_probability"),
        (F.count_if(F.col("churn_risk_label") == F.lit("high")) / F.count(F.lit(1)))
        .alias("high_share"))
    previous = Window.orderBy("created_at")
    return runs.select(
        "created_at", "predictions", "mean_probability", "high_share",
        (F.col("mean_probability") - F.lag("mean_probability").over(previous))
        .alias("mean_change"),
        (F.col("high_share") - F.lag("high_share").over(previous)).alias("high_share_change"),
    ).orderBy("created_at")


# ---------------------------------------------------------------- runs and audits

def batch_run_summary(batch: DataFrame) -> DataFrame:
    """Per batch run (rows sharing created_at): rows, mean probability and
    stored band counts."""
    band = F.col("churn_risk_label")
    return batch.groupBy("created_at").agg(
        F.count(F.lit(1)).alias("predictions"),
        mean_skipping_nan(F.col(P)).alias("mean_probability"),
        F.count_if(band == F.lit("low")).alias("low"),
        F.count_if(band == F.lit("medium")).alias("medium"),
        F.count_if(band == F.lit("high")).alias("high"),
    ).orderBy("created_at")


def latest_run_department_risk(batch: DataFrame) -> DataFrame:
    """Per-department rows and mean probability of the newest batch run only.
    The newest timestamp is a scalar subquery, so the filter is evaluated
    once and no join with the log is needed."""
    latest = batch.select(F.max("created_at")).scalar()
    return batch.where(F.col("created_at") == latest).groupBy("department_name").agg(
        F.count(F.lit(1)).alias("predictions"),
        mean_skipping_nan(F.col(P)).alias("mean_probability"),
    ).orderBy(F.col("mean_probability").desc_nulls_last(), "department_name")


def repeated_appends(batch: DataFrame) -> DataFrame:
    """Per batch run: rows, distinct rows ignoring id (null equals null, NaN
    equals NaN) and the extra copies.  Grouping on all columns spreads a run
    across tasks; the second aggregation sees one row per distinct row."""
    content = [c for c in LOG_COLUMNS if c != "id"]
    per_row = batch.groupBy(*content).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy("created_at").agg(
        F.sum("_copies").alias("predictions"),
        F.count(F.lit(1)).alias("distinct_predictions"),
    ).withColumn("extra_copies", F.col("predictions") - F.col("distinct_predictions")) \
        .orderBy("created_at")


def band_disagreements(log: DataFrame) -> DataFrame:
    """Rows whose stored band differs from the band rule on their stored
    probability; a NaN probability has no band and always disagrees."""
    expected = risk_label(F.col(P))
    return (log.select("id", "prediction_source", "created_at", P, "churn_risk_label",
                       expected.alias("expected_label"))
            .where(F.col("expected_label").isNull()
                   | (F.col("expected_label") != F.col("churn_risk_label"))
                   | F.col("churn_risk_label").isNull()))
