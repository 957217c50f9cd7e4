"""Spark session settings and the shared storage folder for persisted tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar, ANSI casts (with try_* where input
# is dirty), adaptive execution for partition coalescing and skew handling. The
# JVM never compiles methods above 8,000 bytes of code; the cleaning rules would
# make one and run interpreted, so Spark splits such code instead.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "parkledger", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the SQL settings the jobs need on an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Persisted tables, staging areas and stream checkpoints live below it, so
    that every executor can read them and a lost executor loses nothing.
    """
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if not checkpoint_dir:
        checkpoint_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not checkpoint_dir:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...)")
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh, never-used folder below the storage root."""
    return f"{storage_root(spark)}/parkledger/{kind}-{uuid.uuid4().hex[:12]}"


def ship_package_code() -> None:
    """Send this package's Python functions to executors by value.

    Executor-side Python (the landed-file decoder) then runs even where the
    package is not installed on the workers.
    """
    import parkledger
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(parkledger)
