"""Session helpers and the shared working folder of the jobs."""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

WORKSPACE_NAME = "churnlake"
# Version of the on-disk layout of lake tables, models and stream state.  It
# changes whenever that layout does, so state written by an older layout is
# never read by newer code.
LAYOUT_VERSION = "layout-3"


def build_session(master: str | None = None, app_name: str = "churnlake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect.

    Adaptive execution is on so that shuffle partitions coalesce and skewed
    joins split at run time; the session time zone is UTC because the tables
    carry zone-less timestamps.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Stream state lives on disk, not in the executors' heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Lake tables, saved models and stream checkpoints of the jobs live under it
    so that any executor or a restarted driver can reach them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can read and write (HDFS, object store or a shared mount)")
    return root


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path under the jobs' working folder inside the shared root."""
    return posixpath.join(shared_root(spark), WORKSPACE_NAME, LAYOUT_VERSION, *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, reusing the configured folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(posixpath.join(shared_root(spark), "rdd"))
