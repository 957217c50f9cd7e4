"""Writing and replacing year-partitioned Parquet tables."""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from parkledger.schemas import FACT_PARTITION, RAW_PARTITION

# Upper bound on rows per written file, so a task holding a long date range
# still writes files of a few hundred megabytes at most.
MAX_ROWS_PER_FILE = 5_000_000

# Settings for writes that sort their rows: what one task reads from files or from
# a shuffle, and into how many parts a shuffle is cut before small ones are joined.
SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
}


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    fs, p = _fs_and_path(spark, path)
    return [found.getPath().getName() for found in fs.listStatus(p)] if fs.exists(p) else []


def file_state(spark: SparkSession, path: str) -> str:
    """A text that changes when the table's files do: names, lengths and times of what lies directly in `path`."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return ""
    # The whole list crosses to Python at once; reading a file changes its access time only.
    listed = spark.sparkContext._jvm.org.apache.commons.lang3.ArrayUtils.toString(fs.listStatus(p))
    return re.sub(r"access_time=\d+", "", listed)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file whose presence records that a step committed.

    It is written under another name and renamed, so it is there whole or not
    at all. A marker that is there already stays.
    """
    fs, p = _fs_and_path(spark, path)
    _, draft = _fs_and_path(spark, f"{path}.{uuid.uuid4().hex[:8]}.draft")
    out = fs.create(draft, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(draft, p) and not fs.exists(p):
        raise OSError(f"cannot write {path}")


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The marker's text, None if it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


@contextmanager
def small_tasks(spark: SparkSession):
    """While the block runs, tasks get few enough rows to sort them in memory, however large the tables are.

    Ticket rows take up to 25 times their size in a file once they are sorted.
    """
    before = {name: spark.conf.get(name, None) for name in SMALL_TASKS}
    for name, value in SMALL_TASKS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores when it arrives in fewer splits.

    Large inputs already come in many splits and pass through untouched; a
    source held in one unsplittable file gets one round-robin shuffle so the
    cleaning work is not stuck in a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def write_raw_partitions(df: DataFrame, path: str, mode: str, overwrite: str = "static") -> None:
    """Write raw rows partitioned by year, sorted by date within each year.

    No shuffle: each task sorts its own rows by (year, date) and writes one
    sorted file per year it holds.
    """
    with small_tasks(df.sparkSession):
        (
            df.sortWithinPartitions(RAW_PARTITION, "date_of_infraction")
            .write.mode(mode)
            .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
            .option("partitionOverwriteMode", overwrite)
            .partitionBy(RAW_PARTITION)
            .parquet(path)
        )


def write_fact_partitions(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    overwrite: str = "static",
    ranged: bool = True,
) -> None:
    """Write fact rows partitioned by infraction_year, sorted by date and id.

    Rows are range-partitioned on (date, ticket_id) first, so each write task
    holds a contiguous date range and writes one or two year folders instead
    of one file per year per task, and Parquet row groups cover narrow date
    ranges that later date filters can skip. The ticket_id component spreads
    even a single very busy day over many tasks. Small staged batches, and rows
    that lie in ranges of dates already, skip the range step (`ranged=False`).
    Zstandard halves the hexadecimal ids, the largest column; Snappy cannot.
    """
    with small_tasks(df.sparkSession):
        if ranged:
            df = df.repartitionByRange("infraction_date", "ticket_id")
        (
            df.sortWithinPartitions(FACT_PARTITION, "infraction_date", "ticket_id")
            .write.mode(mode)
            .option("compression", "zstd")
            .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
            .option("partitionOverwriteMode", overwrite)
            .partitionBy(FACT_PARTITION)
            .parquet(path)
        )


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None, partition_by: list[str] | None = None) -> None:
    """Replace a whole table."""
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
