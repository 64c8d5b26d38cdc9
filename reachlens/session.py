"""Spark session defaults for report and ingestion jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Session settings every job relies on: UTC clock, adaptive execution and
# Arrow transfer for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "reachlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables, which all executors must share.

    ``spark.checkpoint.dir`` names it. A local session without that setting gets a temporary
    folder of its own; on a cluster such a folder would be lost with its machine, so there
    the setting is required."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set on the session")
    return tempfile.mkdtemp(prefix="reachlens-")
