"""Spark session settings for the loader and its reports."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution (coalescing small shuffles,
# splitting skewed join partitions), no zone shift on timestamps, and the UI off.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "auditlake", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the loader's settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints and work tables, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, or an error naming the setting to configure."""
    value = checkpoint_dir(spark)
    if not value:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for work tables and checkpoints")
    return value


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, with a checkpoint that survives lost executors.

    A local session without a checkpoint folder gets a new temporary one; a cluster has to name a shared one.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context._jsc.sc().getCheckpointDir().isDefined():
        local = context.master.startswith("local") and not checkpoint_dir(spark)
        context.setCheckpointDir(tempfile.mkdtemp(prefix="auditlake-checkpoints-") if local else require_checkpoint_dir(spark))
    return df.checkpoint()
