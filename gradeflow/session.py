"""Spark session settings and shared-storage helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every gradeflow job relies on. AQE re-plans joins and coalesces
# shuffle partitions from runtime sizes, and splits skewed join partitions: one
# cohort, subject or student may hold a large share of all rows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Small shuffles (a report of a few MB partitioned into hundreds of cohort
    # runs) keep several tasks instead of one that writes every file in turn;
    # large stages are still cut at the advisory partition size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "gradeflow", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``master`` is left to the cluster launcher unless given. The web UI is
    off: gradeflow jobs are batch jobs and open no ports of their own.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {"spark.ui.enabled": "false", **RECOMMENDED_CONF, **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables and checkpoints go there, never to a machine-local
    temporary folder, so that any executor can read them after a loss.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for intermediate tables")
        # A single-machine session has no shared storage to name; its own
        # scratch folder is visible to all of its tasks.
        path = tempfile.mkdtemp(prefix="gradeflow-")
    if not spark.sparkContext.getCheckpointDir():
        # The setting may have been made after the context started.
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_shared_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def new_stored_path(spark: SparkSession, name: str) -> str:
    """A fresh location beside the session's checkpoints for rows that a job reads again."""
    shared_dir(spark)
    return f"{spark.sparkContext.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"
