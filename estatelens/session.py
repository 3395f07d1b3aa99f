"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_ROOT = None


def build_session(master: str | None = None, app_name: str = "estatelens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs in this package.

    Adaptive execution re-plans joins and coalesces or splits skewed shuffle
    partitions at run time; the session time zone is pinned to UTC so that
    deed dates and export timestamps do not shift between machines.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if master and master.startswith("local"):
        conf["spark.driver.memory"] = os.environ.get("ESTATELENS_DRIVER_MEMORY",
                                                     "8g")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs store intermediate tables, streaming checkpoints and report tables
    below it. When the setting is absent on a local session (tests, a laptop)
    a fresh folder is created once per process and registered as the
    checkpoint directory; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    global _LOCAL_WORK_ROOT
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if _LOCAL_WORK_ROOT is not None:
        return _LOCAL_WORK_ROOT
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    _LOCAL_WORK_ROOT = tempfile.mkdtemp(prefix="estatelens-")
    spark.sparkContext.setCheckpointDir(_LOCAL_WORK_ROOT)
    return _LOCAL_WORK_ROOT


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder, for one run of a job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
