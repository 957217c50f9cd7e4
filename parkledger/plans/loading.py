"""Raw-table jobs over a folder of source tables: loads, reloads, refresh choice, audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkledger.functions.naming import resource_year
from parkledger.operators.raw import stray_rows as stray_groups
from parkledger.plans import raw_table as RT
from parkledger.plans.warehouse import private_warehouse, shared_warehouse
from parkledger.plans.year_table import undo_change
from parkledger.schemas import RAW_COLUMNS
from parkledger.session import new_folder
from parkledger.sources.tables import portal_resources, ticket_rows


def _raw_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return RT.read_raw_table(spark, path)
    except RT.RawTableMissing:
        return None


def loaded_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct years held in the raw table (partition values, stray rows included)."""
    wh = shared_warehouse(spark, source_dir)
    wh.raw()
    raw = _raw_or_none(spark, wh.path("raw_tickets"))
    if raw is None:
        return spark.createDataFrame([], "year int")
    return raw.select(F.col("year").cast("int")).distinct()


def year_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows stored per year of the raw table, repeats included."""
    raw = shared_warehouse(spark, source_dir).raw()
    return raw.groupBy(F.col("year").cast("int").alias("year")).agg(F.count(F.lit(1)).alias("rows"))


def source_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years the portal offers, with how many resources carry each."""
    named = portal_resources(spark, source_dir).select(resource_year(F.col("name")).alias("source_year"))
    return (
        named.filter(F.col("source_year").isNotNull())
        .groupBy("source_year")
        .agg(F.count(F.lit(1)).alias("resources"))
        .orderBy("source_year")
    )


def rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source lines dropped before staging, with the reason, written beside the raw table."""
    wh = shared_warehouse(spark, source_dir)
    path = wh.materialize("rejected_rows", lambda p: RT.write_rejected_rows(ticket_rows(spark, source_dir), p))
    return spark.read.parquet(path)


def stray_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned rows dated outside their file's resource year, per file and row year."""
    return stray_groups(ticket_rows(spark, source_dir))


def _chosen_years(spark, source_dir, years, full_refresh, today) -> list[int]:
    wh = shared_warehouse(spark, source_dir)
    wh.raw()
    available = RT.available_years(portal_resources(spark, source_dir))
    loaded = RT.raw_row_count(spark, wh.path("raw_tickets"))
    return RT.choose_years(available, loaded, years, full_refresh, today)


def refresh_slice(
    spark: SparkSession,
    source_dir: str,
    years: list[int] | None = None,
    full_refresh: bool = False,
    today: dt.date | None = None,
) -> DataFrame:
    """Source lines of the years an ingest run would refresh, unchanged."""
    chosen = _chosen_years(spark, source_dir, years, full_refresh, today)
    lines = ticket_rows(spark, source_dir)
    return lines.filter(resource_year(F.col("resource_name")).isin(chosen))


def private_raw_table(spark: SparkSession, source_dir: str) -> str:
    """The loaded raw table as a table of its own, for jobs that change it."""
    return private_warehouse(spark, source_dir, "raw").path("raw_tickets")


def reload_years(spark: SparkSession, source_dir: str, years: list[int] | None = None) -> DataFrame:
    """The raw table after reloading the given years (default 2019 and 2023) from the source."""
    years = [2019, 2023] if years is None else years
    table = private_raw_table(spark, source_dir)
    RT.reload_years(spark, table, ticket_rows(spark, source_dir), years, new_folder(spark, "reload"))
    return RT.read_raw_table(spark, table).select(*RAW_COLUMNS)


def undo_year_reload(spark: SparkSession, source_dir: str, years: list[int] | None = None, undo: int = 2023) -> DataFrame:
    """The raw table after years (default 2019 and 2023) are reloaded and one of them is taken back.

    The batch of the year to undo stands for a truncated file: it ends on 30
    June. Undoing needs no source files: the year's old rows are still there,
    and what the batch added to other years goes with it.
    """
    table, run_dir = private_raw_table(spark, source_dir), new_folder(spark, "reload")
    for year in sorted([2019, 2023] if years is None else years):
        batch = RT.year_batch(ticket_rows(spark, source_dir), year)
        if year == undo:
            batch = batch.filter(F.col("date_of_infraction") < F.lit(dt.date(year, 7, 1)))
        RT.replace_year(spark, table, year, batch, RT.batch_path(run_dir, year))
    undo_change(spark, table, RT.batch_path(run_dir, undo))
    return RT.read_raw_table(spark, table).select(*RAW_COLUMNS)


def stray_reload_growth(spark: SparkSession, source_dir: str, years: list[int] | None = None, runs: int = 3) -> DataFrame:
    """How the raw table grows when the same years (default 2019 and 2023) are reloaded again and again.

    A year's batch also holds strays, rows dated in another year, and each
    reload appends them anew. One row per run, kept in a table of its own: run,
    strays_appended, raw_rows (rows of the raw table after the run).
    """
    years = sorted([2019, 2023] if years is None else years)
    schema = "run int, strays_appended bigint, raw_rows bigint"
    table, record = private_raw_table(spark, source_dir), new_folder(spark, "reload-record")
    for run in range(1, runs + 1):
        run_dir = new_folder(spark, "reload")
        RT.reload_years(spark, table, ticket_rows(spark, source_dir), years, run_dir)
        strays = sum(RT.staged_batch(spark, run_dir, year).filter(F.col("year") != year).count() for year in years)
        row = (run, strays, RT.read_raw_table(spark, table).count())
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(record)
    return spark.read.schema(schema).parquet(record)


def default_refresh_load(
    spark: SparkSession,
    source_dir: str,
    years: list[int] | None = None,
    full_refresh: bool = False,
    today: dt.date | None = None,
) -> DataFrame:
    """Per chosen year: 'ok', 'skipped' or 'error', and the rows written."""
    table = private_raw_table(spark, source_dir)
    report = RT.default_refresh_load(
        spark,
        table,
        ticket_rows(spark, source_dir),
        portal_resources(spark, source_dir),
        new_folder(spark, "refresh"),
        years=years,
        full_refresh=full_refresh,
        today=today,
    )
    return spark.createDataFrame(report, RT.REFRESH_REPORT_SCHEMA)
