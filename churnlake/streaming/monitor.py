"""All-history monitoring of the prediction log as a stream.

Counts and probability sums per (source, department, band) are kept in
Spark's state store; there is no time window, so late rows simply count and
the state stays as small as the number of groups.  Each trigger publishes
the complete result as a new snapshot keyed by the batch id, so a restart
from the checkpoint never double counts.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlake.functions.numeric import nan_to_null
from churnlake.sources.lake import list_dirs, publish_partition
from churnlake.sources.schemas import PREDICTION_LOG

GROUPS = ["prediction_source", "department_name", "churn_risk_label"]
DEFAULT_TRIGGER_SECONDS = 30


def log_source(spark: SparkSession, folder: str, table: str = "prediction_logs",
               max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PREDICTION_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may be one file or a folder of part files.
    return reader.parquet(posixpath.join(folder, f"{{{table}.parquet}}"))


def monitor_counts(log: DataFrame) -> DataFrame:
    """Row count and probability sum (NaN left out) per group."""
    return log.groupBy(*GROUPS).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.sum(nan_to_null(F.col("churn_probability"))).alias("probability_sum"))


def with_mean(counts: DataFrame) -> DataFrame:
    return counts.withColumn("mean_probability",
                             F.col("probability_sum") / F.col("predictions"))


def start_monitor(spark: SparkSession, source_folder: str, out_root: str, checkpoint: str,
                  query_name: str = "prediction_monitor", available_now: bool = False,
                  trigger_seconds: int = DEFAULT_TRIGGER_SECONDS,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the monitor table current; complete output every trigger."""
    counts = monitor_counts(log_source(spark, source_folder,
                                       max_files_per_trigger=max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_partition(with_mean(batch), out_root, {"batch_id": f"{batch_id:012d}"})

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint).queryName(query_name))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def current_monitor(spark: SparkSession, out_root: str) -> DataFrame:
    """The most recently published monitor table."""
    batches = sorted(n for n in list_dirs(spark, out_root) if n.startswith("batch_id="))
    if not batches:
        return spark.createDataFrame(
            [], "prediction_source string, department_name string, churn_risk_label string, "
                "predictions bigint, probability_sum double, mean_probability double")
    return spark.read.parquet(posixpath.join(out_root, batches[-1])).select(
        *GROUPS, "predictions", "probability_sum", "mean_probability")


def rollup(table: DataFrame, source: str) -> dict[str, DataFrame]:
    """Report panels of one source computed from the monitor table alone:
    KPIs, band counts, department risk and volume.  The log is not read
    again; means treat every counted row as having a probability."""
    from churnlake.operators import reports
    cells = table.where(F.col("prediction_source") == F.lit(source)).select(
        "department_name", "churn_risk_label", F.col("predictions").alias("n"),
        F.col("probability_sum").alias("p_sum"), F.col("predictions").alias("p_n"))
    return {
        "summary_kpis": reports.kpis_from_cells(cells),
        "risk_band_counts": reports.band_counts_from_cells(cells),
        "department_average_risk": reports.department_risk_from_cells(cells),
        "department_volume": reports.department_volume_from_cells(cells),
    }
