"""Spark session helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "dugout", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    Adaptive execution stays on so Spark re-plans joins and coalesces shuffle
    partitions at run time; skewed join partitions are split by AQE.  The
    session time zone is pinned to UTC because all timestamps in the inputs
    are zone-less wall-clock times.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints below it, so on
    a cluster everything they leave behind is on shared storage.  Where the
    setting is absent, a folder below the session's warehouse is used: every
    executor has to reach the warehouse as well.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(
            context.getConf().get("spark.checkpoint.dir", None)
            or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return context.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/dugout/{name}-{uuid.uuid4().hex[:12]}"
