"""Single steps of the ticket flow, each applied to the whole source tables.

Every step the larger jobs compose - header normalisation, date parsing,
time padding, keys, calendar parts, deduplication and so on - is exposed
here on its own, so a data team can inspect what one rule does to every
row, and test it, without running the whole load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkledger.functions import calendar as K
from parkledger.functions import cleaning as C
from parkledger.functions.keys import infraction_code_id, location_key, ticket_id
from parkledger.functions.naming import resource_year
from parkledger.operators.fact import dedup_tickets as dedup
from parkledger.operators.raw import clean_rows, raw_rows
from parkledger.plans import landing as G
from parkledger.plans import raw_table as RT
from parkledger.plans import reports as P
from parkledger.plans.fact_table import cleaned_arrivals
from parkledger.plans.loading import private_raw_table
from parkledger.plans.storage import write_raw_partitions
from parkledger.plans.warehouse import fresh_warehouse, shared_warehouse
from parkledger.schemas import RAW_COLUMNS, SOURCE_FIELDS, STAGED_COLUMNS
from parkledger.session import new_folder
from parkledger.sources.tables import landed_files, ticket_arrivals, ticket_rows


# ----- files ---------------------------------------------------------------------------
def source_files_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed files whose resource name carries a year, with that year."""
    files = landed_files(spark, source_dir).select(
        "file_id", "resource_name", "path", resource_year(F.col("resource_name")).alias("source_year")
    )
    return files.filter(F.col("source_year").isNotNull())


def _parts(spark: SparkSession, source_dir: str) -> DataFrame:
    return G.parsed_landing(spark, source_dir).filter(F.col("kind") == "part")


def csv_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every kept CSV line of every landed file or member, as its ten fields."""
    lines = G.parsed_landing(spark, source_dir).filter(F.col("kind") == "line")
    return lines.select("file_id", "member", *SOURCE_FIELDS)


def csv_encoding_fallback(spark: SparkSession, source_dir: str) -> DataFrame:
    """The encoding chosen for each landed file or member."""
    return _parts(spark, source_dir).filter(F.col("encoding").isNotNull()).select("file_id", "member", "encoding")


def csv_quote_fallback(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quoting mode chosen for each landed file or member."""
    return _parts(spark, source_dir).filter(F.col("quoting").isNotNull()).select("file_id", "member", "quoting")


def normalize_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each file's header after trimming, lower-casing and '_' for spaces."""
    parts = _parts(spark, source_dir).filter(F.col("header").isNotNull())
    return parts.select("file_id", "member", F.col("header").alias("columns"))


def conform_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of files with a year, mapped onto the ten known fields (absent ones NULL)."""
    lines = G.parsed_landing(spark, source_dir).filter((F.col("kind") == "line") & F.col("source_year").isNotNull())
    return lines.select("source_year", *SOURCE_FIELDS)


# ----- cleaning rules ---------------------------------------------------------------------
def parse_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each source line's date text and the date it parses to (NULL when invalid)."""
    lines = ticket_rows(spark, source_dir)
    return lines.select("date_of_infraction", C.parse_ticket_date(F.col("date_of_infraction")).alias("parsed_date"))


def normalize_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each source line's time text and its padded clock time."""
    lines = ticket_rows(spark, source_dir)
    return lines.select("time_of_infraction", C.normalize_time(F.col("time_of_infraction")).alias("normalized_time"))


def coerce_numerics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each source line's code and fine text with their numeric values."""
    lines = ticket_rows(spark, source_dir)
    return lines.select(
        "infraction_code",
        C.parse_code(F.col("infraction_code")).alias("code_value"),
        "set_fine_amount",
        C.parse_fine(F.col("set_fine_amount")).alias("fine_value"),
    )


def clean_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each source line's description and locations before and after cleaning."""
    lines = ticket_rows(spark, source_dir)
    return lines.select(
        "infraction_description",
        C.clean_description(F.col("infraction_description")).alias("clean_description"),
        "location1",
        C.clean_location(F.col("location1")).alias("clean_location1"),
        "location2",
        C.clean_location(F.col("location2")).alias("clean_location2"),
    )


def drop_undated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source lines read, lines kept and lines dropped for an unparseable date."""
    dated = C.parse_ticket_date(F.col("date_of_infraction")).isNotNull()
    return ticket_rows(spark, source_dir).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(dated).alias("kept"),
        F.count_if(~dated).alias("dropped_undated"),
    )


def table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The persisted raw table, read back with its fixed schema and year column."""
    wh = shared_warehouse(spark, source_dir)
    wh.raw()
    return RT.read_raw_table(spark, wh.path("raw_tickets"))


def raw_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """A new raw table created empty, then appended with every source line and every arrival."""
    path = fresh_warehouse(spark, source_dir).path("raw_tickets")
    RT.ensure_raw_table(spark, path)
    write_raw_partitions(raw_rows(clean_rows(ticket_rows(spark, source_dir))), path, mode="append")
    write_raw_partitions(cleaned_arrivals(ticket_arrivals(spark, source_dir)), path, mode="append")
    return RT.read_raw_table(spark, path).select(*RAW_COLUMNS)


def replace_year(spark: SparkSession, source_dir: str, year: int = 2023) -> DataFrame:
    """Rows written when one year's partition is replaced by a fresh batch."""
    table = private_raw_table(spark, source_dir)
    written = RT.reload_years(spark, table, ticket_rows(spark, source_dir), [year], new_folder(spark, "replace"))
    return spark.createDataFrame(sorted(written.items()), "year int, rows_written bigint")


def require_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows that have both a date and a tag (an empty tag would pass)."""
    raw = table_scan(spark, source_dir)
    return raw.filter(F.col("date_of_infraction").isNotNull() & F.col("tag_number_masked").isNotNull()).select(
        *RAW_COLUMNS
    )


# ----- enrichment and keys ------------------------------------------------------------------
def calendar_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staged date with year, month, day, weekday number and name, ISO week, quarter."""
    d = F.col("infraction_date")
    return P.staged_tickets(spark, source_dir).select(
        "infraction_date",
        F.year(d).alias("infraction_year"),
        F.month(d).alias("infraction_month"),
        F.dayofmonth(d).alias("infraction_day"),
        K.day_of_week_num(d).alias("day_of_week_num"),
        K.day_of_week_name(d).alias("day_of_week_name"),
        F.weekofyear(d).alias("iso_week"),
        F.quarter(d).alias("infraction_quarter"),
    )


def infraction_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    t = F.col("time_of_infraction")
    return P.staged_tickets(spark, source_dir).select("time_of_infraction", K.infraction_hour(t).alias("infraction_hour"))


def time_of_day_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    hour = K.infraction_hour(F.col("time_of_infraction"))
    return P.staged_tickets(spark, source_dir).select(
        "time_of_infraction", hour.alias("infraction_hour"), K.time_of_day_bucket(hour).alias("time_of_day_bucket")
    )


def weekend_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    d = F.col("infraction_date")
    return P.staged_tickets(spark, source_dir).select("infraction_date", K.is_weekend(d).alias("is_weekend"))


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket id, code id and location key of every staged row."""
    staged = P.staged_tickets(spark, source_dir)
    return staged.select(
        *STAGED_COLUMNS,
        ticket_id().alias("ticket_id"),
        F.when(F.col("infraction_code").isNotNull(), infraction_code_id()).alias("infraction_code_id"),
        F.when(F.col("location1").isNotNull(), location_key()).alias("location_key"),
    )


def location_display(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.dim_locations(spark, source_dir).select("location1", "location2", "location_display")


def year_month_label(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.monthly_rollup(spark, source_dir).select("year", "month", "year_month")


def dedup_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """One staged row per ticket key: the survivor of its duplicates."""
    return dedup(P.staged_tickets(spark, source_dir)).select(*STAGED_COLUMNS)


def kpi_violation_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total tickets with the number of violation types from the code dimension."""
    return P.kpi_summary(spark, source_dir).select("total_tickets", "unique_violation_types")
