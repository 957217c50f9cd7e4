"""Readers for the source tables and the persisted tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table, stored as `<source_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def ticket_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of the yearly ticket files, split into the ten text fields."""
    return read_source(spark, source_dir, "ticket_rows")


def ticket_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delta lines delivered after the yearly files, with batch and arrival time."""
    return read_source(spark, source_dir, "ticket_arrivals")


def landed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "landed_files")


def landed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Files below `<folder>/<resource>/`, in the shape of the landed-files table.

    A file's kind follows from its name. Its id is a hash of its path, so it
    stays the same from run to run.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    inside = F.regexp_replace(F.expr("substring_index(path, '/', -2)"), "/[^/]*$", "")
    return found.select(
        F.xxhash64("path").alias("file_id"),
        inside.alias("resource_name"),
        "path",
        F.lit(None).cast("string").alias("format"),
        F.col("modificationTime").alias("modified_at"),
        "length",
        "content",
    )


def portal_resources(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "portal_resources")
