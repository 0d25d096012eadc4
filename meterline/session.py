"""Spark session settings and the shared storage folder.

Jobs that store tables (facts, marts, history, stream checkpoints) keep them
below one shared folder: the cluster's ``spark.checkpoint.dir``. That folder
must be visible to every executor (HDFS, S3, a shared mount). Only a
single-machine session that names none gets a temporary one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall time for the zone-less timestamps,
# adaptive execution for runtime re-planning (coalescing, skew joins, runtime
# broadcast), and ANSI arithmetic so overflow raises instead of wrapping.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on to a running session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def get_session(master: str | None = None, app_name: str = "meterline",
                extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when none is set."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        return None


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder.

    On a cluster the session must name one (``spark.checkpoint.dir``):
    stored tables must live where every executor can read them. A
    single-machine session (``local`` master) that names none gets a fresh
    scratch folder, since its only executor is the local process.
    """
    root = checkpoint_dir(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; stored tables need a folder "
                "shared by all executors")
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
        root = checkpoint_dir(spark) or root
    return os.path.join(root.rstrip("/"), *parts) if parts else root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job below the shared folder."""
    return shared_dir(spark, "meterline", job, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several later passes over it.

    The rows are checkpointed in the shared folder, which also cuts the
    lineage: a lost executor does not recompute the inputs, and a table may be
    overwritten with rows that were computed from it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
