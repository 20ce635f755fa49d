"""The churn report: every panel from one consistent read of the log.

All panels derive from one DataFrame of the log, whose file listing is taken
once when it is created; runs published later (new folders) are not seen by
any panel, so the panels always describe the same rows.  Each panel is small
(an aggregate or a top-k); all aggregates come from a single scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.operators import reports
from churnlake.session import ensure_checkpoint_dir
from churnlake.sources.tables import load_prediction_log


def risk_report(log: DataFrame, risk: str = reports.ALL, department: str = reports.ALL,
                min_probability: float = 0.0, browse_column: str | None = None,
                browse_value=None, page: int = 1, page_size: int = 12) -> dict[str, DataFrame]:
    """All panels of the report, keyed by panel name."""
    batch = reports.batch_log(log)
    api = reports.api_log(log)
    filtered = reports.filter_predictions(batch, risk, department, min_probability)
    label = department if department != reports.ALL else "All"
    # Nine panels follow from one small table of cells.  It is checkpointed, so
    # the log is read once for all of them, and once for each list of rows.
    ensure_checkpoint_dir(log.sparkSession)
    all_cells = reports.report_cells(log, min_probability).checkpoint(eager=True)
    batch_cells, api_cells = (all_cells.where(F.col("prediction_source") == source) for source in ("batch", "api"))
    cells = reports.filter_cells(batch_cells, risk, department)
    return {
        "summary_kpis": reports.kpis_from_cells(cells, label),
        "risk_band_counts": reports.band_counts_from_cells(cells),
        "department_average_risk": reports.department_risk_from_cells(cells),
        "department_volume": reports.department_volume_from_cells(cells),
        "probability_histogram": reports.histogram_from_cells(cells),
        "department_options": reports.distinct_departments(batch_cells),
        "api_kpis": reports.kpis_from_cells(api_cells).select("predictions", "high_count",
                                                              "mean_probability"),
        "api_risk_band_counts": reports.band_counts_from_cells(api_cells),
        "insights": reports.insights_from_cells(cells),
        "top_risk": reports.top_risk(filtered, 10),
        "recent_api": reports.recent_predictions(api, 10),
        "browse": reports.browse_predictions(filtered, browse_column, browse_value, page, page_size),
    }


PANEL_ORDER = {
    "summary_kpis": [], "risk_band_counts": ["predictions", "churn_risk_label"],
    "department_average_risk": ["mean_probability", "department_name"],
    "department_volume": ["predictions", "department_name"], "probability_histogram": ["bin"],
    "department_options": ["department_name"], "api_kpis": [],
    "api_risk_band_counts": ["predictions", "churn_risk_label"], "insights": ["position"],
    "top_risk": ["rank"], "recent_api": ["rank"], "browse": ["position"],
}
DESCENDING = {"predictions", "mean_probability"}


def report_rows(panels: dict[str, DataFrame]) -> DataFrame:
    """Panels as (panel, row, payload) rows; each panel keeps its order.
    Every panel is small, so numbering it needs no partitioning."""
    out = None
    for name, order in PANEL_ORDER.items():
        panel = panels[name]
        keys = [F.col(c).desc() if c in DESCENDING else F.col(c).asc() for c in order] or [F.lit(1)]
        rows = panel.select(
            F.lit(name).alias("panel"),
            F.row_number().over(Window.orderBy(*keys)).cast("int").alias("row"),
            F.to_json(F.struct(*panel.columns)).alias("payload"))
        out = rows if out is None else out.unionByName(rows)
    return out


def risk_report_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report panel with no filters set, browsing the Sales
    Representative job title, as (panel, row, payload) rows."""
    panels = risk_report(load_prediction_log(spark, tables_dir),
                         browse_column="job_title", browse_value="Sales Representative")
    return report_rows(panels)
