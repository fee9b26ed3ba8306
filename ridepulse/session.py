"""Spark session construction and the shared working folder.

Jobs that write (report runs, streams, the quality split) keep their outputs
under the folder the cluster names in ``spark.checkpoint.dir``. On a local
session without that setting, a fresh folder is made for the run.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Streaming state on disk. Commits write changes only, and writes do not look up the old value for a row count.
_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_STORE_CONF = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(app_name: str = "ridepulse", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session tuned for these reports.

    AQE is on so that join strategies, partition coalescing and skew splits are
    decided from runtime sizes. Arrow is on for the few pandas-backed steps.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config(map=STATE_STORE_CONF)
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and streaming checkpoints.

    Uses ``spark.checkpoint.dir`` when the session names one. A local session
    without it gets a new private folder, which is also registered as the
    checkpoint directory so that ``DataFrame.checkpoint`` works.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    sc = spark.sparkContext
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs that write")
    folder = tempfile.mkdtemp(prefix="ridepulse-")
    sc.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    return folder


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A path under the work root, e.g. ``job_folder(spark, 'adhoc_reports')``."""
    return os.path.join(work_root(spark), "ridepulse", *parts)
