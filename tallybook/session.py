"""Session and work-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "tallybook", master: str | None = None) -> SparkSession:
    """Create or reuse a session configured for ledger jobs.

    Adaptive execution stays on so shuffle partitions coalesce for small
    reports and skewed joins split at run time; the UI is off because batch
    jobs have no one looking at it.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``; jobs never fall back to a
    machine-local folder, because executors can be lost and their local disks
    with them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
