"""The raw ticket table, split by the year of each row's date.

Jobs here change the table: a full load, the reload of chosen years, and the
default refresh that decides which years to reload. A year's batch is written
first and then put in place of the year's old rows in one step. A restart with
the same run folder skips the years that are in place, so no year is added twice
and no half-written year is ever seen.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkledger.functions.naming import resource_year, resource_year_py
from parkledger.operators.raw import clean_rows, raw_rows, rejected_rows
from parkledger.plans import year_table as YT
from parkledger.plans.storage import path_exists, write_raw_partitions
from parkledger.schemas import RAW_COLUMNS, RAW_PARTITION, RAW_SCHEMA

LOG = logging.getLogger(__name__)

RAW_TABLE_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField(RAW_PARTITION, T.IntegerType())])

Step = Callable[[int, str], None]


class RawTableMissing(Exception):
    """The raw table has never been created."""


class RefreshFailed(RuntimeError):
    """At least one year of a refresh could not be loaded."""

    def __init__(self, report: list[tuple[int, str, int]]):
        super().__init__(f"years failed: {[y for y, s, _ in report if s == 'error']}")
        self.report = report


def ensure_raw_table(spark: SparkSession, path: str) -> None:
    """Create an empty raw table with the fixed schema when none exists."""
    if not path_exists(spark, path):
        spark.createDataFrame([], RAW_TABLE_SCHEMA).write.mode("overwrite").partitionBy(RAW_PARTITION).parquet(path)


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """The raw table with its fixed schema; RawTableMissing when absent."""
    if not path_exists(spark, path):
        raise RawTableMissing(path)
    return YT.read_years(spark, path, RAW_TABLE_SCHEMA)


def write_rejected_rows(lines: DataFrame, path: str) -> None:
    """Quarantine the lines that never reach staging, beside the raw table."""
    rejected_rows(lines).write.mode("overwrite").parquet(path)


def year_batch(lines: DataFrame, year: int) -> DataFrame:
    """Cleaned rows of the source lines whose resource names the given year.

    The portal's resources, a few dozen names, are looked up first. Each name is
    then searched for its year once instead of once a line, and a filter on plain
    names lets the scan skip files and row groups of other years.
    """
    names = [row["resource_name"] for row in lines.select("resource_name").distinct().collect()]
    named = [name for name in names if resource_year_py(name) == year]
    return raw_rows(clean_rows(lines.filter(F.col("resource_name").isin(named))))


def batch_path(run_dir: str, year: int) -> str:
    """Where a reload in `run_dir` writes a year's batch, strays included."""
    return f"{run_dir}/year-{year}/batch"


def staged_batch(spark: SparkSession, run_dir: str, year: int) -> DataFrame:
    return spark.read.schema(RAW_TABLE_SCHEMA).parquet(batch_path(run_dir, year))


def append_rows(spark: SparkSession, table_path: str, rows: DataFrame, stage: str) -> int:
    """Write raw rows to `stage` and add them to the table. Returns how many; the same `stage` again adds nothing."""
    done = YT.changes(spark, table_path).get(stage)
    if done:
        return done.rows
    write_raw_partitions(rows, stage, mode="overwrite")
    count = spark.read.schema(RAW_TABLE_SCHEMA).parquet(stage).count()
    YT.change_years(spark, table_path, stage, count)
    return count


def replace_year(spark: SparkSession, table_path: str, year: int, batch: DataFrame, stage: str, on_step: Step | None = None) -> int:
    """Put a batch in place of a year's rows; its rows of other years are added to those. Returns the rows written.

    An empty batch changes nothing. `stage` is where the batch is written; the
    same folder again means the same step, which is not repeated.
    """
    done = YT.changes(spark, table_path).get(stage)
    if done:
        return done.rows
    notify = on_step or (lambda year, step: None)
    if not path_exists(spark, f"{stage}/_SUCCESS"):
        write_raw_partitions(batch, stage, mode="overwrite")
    notify(year, "staged")
    rows = spark.read.schema(RAW_TABLE_SCHEMA).parquet(stage).count()
    if rows:
        YT.change_years(spark, table_path, stage, rows, replaced=[year])
    notify(year, "committed")
    return rows


def reload_years(
    spark: SparkSession,
    table_path: str,
    lines: DataFrame,
    years: list[int],
    run_dir: str,
    on_step: Step | None = None,
) -> dict[int, int]:
    """Replace each year's rows with a fresh batch; strays are appended to their own years.

    For year y the batch is every cleaned line of a resource named for y. Years
    that no batch touches are neither read nor written. Returns rows written per
    year.

    `run_dir` holds the run's batches; re-running with the same folder resumes
    an interrupted run. `on_step(year, step)` is told after each step ('staged',
    'committed').
    """
    ensure_raw_table(spark, table_path)
    return {year: replace_year(spark, table_path, year, year_batch(lines, year), batch_path(run_dir, year), on_step) for year in years}


def available_years(resources: DataFrame) -> list[int]:
    """Distinct years named by the portal's resources, ascending."""
    years = resources.select(resource_year(F.col("name")).alias("y")).filter(F.col("y").isNotNull()).distinct()
    return sorted(r["y"] for r in years.collect())


def choose_years(
    available: list[int],
    loaded_rows: int | None,
    years: list[int] | None = None,
    full_refresh: bool = False,
    today: dt.date | None = None,
) -> list[int]:
    """Years an ingest run loads.

    Listed years when given; every available year on a full refresh or a
    first run (table missing, `loaded_rows` None, or empty); otherwise this
    year if the portal offers it, else the latest year it offers.
    """
    if years:
        return sorted(set(years))
    if full_refresh or not loaded_rows:
        return list(available)
    today = today or dt.date.today()
    if today.year in available:
        return [today.year]
    return [max(available)] if available else []


def raw_row_count(spark: SparkSession, table_path: str) -> int | None:
    """1 when the raw table holds rows, 0 when empty, None when it is missing."""
    try:
        return 0 if read_raw_table(spark, table_path).isEmpty() else 1
    except RawTableMissing:
        return None


def default_refresh_load(
    spark: SparkSession,
    table_path: str,
    lines: DataFrame,
    resources: DataFrame,
    run_dir: str,
    years: list[int] | None = None,
    full_refresh: bool = False,
    today: dt.date | None = None,
    raise_on_error: bool = True,
) -> list[tuple[int, str, int]]:
    """Choose the years, reload each, and report (year, status, rows_written).

    A year whose load raises is reported as 'error' and the others still run;
    the run then fails as a whole with RefreshFailed unless told otherwise.
    """
    chosen = choose_years(available_years(resources), raw_row_count(spark, table_path), years, full_refresh, today)
    report: list[tuple[int, str, int]] = []
    for year in chosen:
        try:
            rows = reload_years(spark, table_path, lines, [year], run_dir)[year]
            report.append((year, "ok" if rows > 0 else "skipped", rows))
        except Exception:
            LOG.exception("loading year %d failed", year)
            report.append((year, "error", 0))
    if raise_on_error and any(status == "error" for _, status, _ in report):
        raise RefreshFailed(report)
    return report


REFRESH_REPORT_SCHEMA = "year int, status string, rows_written bigint"
