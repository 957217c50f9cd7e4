"""Report and view jobs over a folder of source tables.

Each function takes a session and the source folder and returns a DataFrame.
They share the application's warehouse for that folder, so the raw table,
the fact and the marts are written once and every report reads them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkledger.operators import approx as A
from parkledger.operators import dims as D
from parkledger.operators import drilldown as X
from parkledger.operators import history as H
from parkledger.operators import quality as Q
from parkledger.operators import raw as W
from parkledger.operators import reports as R
from parkledger.operators import rollup as M
from parkledger.plans.warehouse import shared_warehouse
from parkledger.schemas import RAW_COLUMNS
from parkledger.sources.tables import ticket_rows


# ----- views and tables --------------------------------------------------------
def raw_ticket_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed raw table, written partitioned by year and read back."""
    return shared_warehouse(spark, source_dir).raw().select(*RAW_COLUMNS)


def staged_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_warehouse(spark, source_dir).staged()


def enriched_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_warehouse(spark, source_dir).enriched()


def fact_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deduplicated, keyed fact table (full refresh)."""
    return shared_warehouse(spark, source_dir).fact()


def dedup_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year: staged rows, fact rows and the rows the deduplication removed."""
    wh = shared_warehouse(spark, source_dir)
    staged = (
        wh.raw()
        .filter(F.col("tag_number_masked").isNotNull())
        .groupBy(F.col("year").alias("infraction_year"))
        .agg(F.count(F.lit(1)).alias("staged_rows"))
    )
    fact = wh.fact().groupBy("infraction_year").agg(F.count(F.lit(1)).alias("fact_rows"))
    joined = staged.join(fact, "infraction_year", "left")
    return joined.select(
        F.col("infraction_year").cast("int"),
        "staged_rows",
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
        (F.col("staged_rows") - F.coalesce(F.col("fact_rows"), F.lit(0))).cast("bigint").alias("removed_rows"),
    )


def cleaning_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values that cleaning discards, per yearly resource and field, to notice when a file's format changes."""
    return W.cleaning_losses(ticket_rows(spark, source_dir))


# ----- history ---------------------------------------------------------------------
def infraction_code_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which description and standard fine each code had, and when."""
    return shared_warehouse(spark, source_dir).infraction_code_history()


def ticket_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version in which a ticket was published, with the time it held."""
    return shared_warehouse(spark, source_dir).ticket_history()


def street_year_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets per street and year, house numbers and spellings put together."""
    return H.street_year_trend(shared_warehouse(spark, source_dir).street_years())


# ----- rollup --------------------------------------------------------------------
def monthly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_warehouse(spark, source_dir).monthly()


def monthly_distincts(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.monthly_distincts(monthly_rollup(spark, source_dir))


def monthly_conditional_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.monthly_conditional_counts(monthly_rollup(spark, source_dir))


def monthly_top_code(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.monthly_top_code(fact_tickets(spark, source_dir))


def monthly_rollup_by_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly tickets and fines per infraction code, written partitioned by year."""
    return shared_warehouse(spark, source_dir).monthly_by_code()


def fine_revenue_composition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fines of each infraction code and their share, per year and over all years."""
    return M.fine_revenue_composition(monthly_rollup_by_code(spark, source_dir))


# ----- dimensions -----------------------------------------------------------------
def code_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.code_variants(shared_warehouse(spark, source_dir).code_variants())


def code_lifetime(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.code_lifetime(shared_warehouse(spark, source_dir).code_variants())


def top_variant_per_code(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.top_variant_per_code(shared_warehouse(spark, source_dir).code_variants())


def dim_infraction_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_warehouse(spark, source_dir).dim_infraction_codes()


def dim_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_warehouse(spark, source_dir).dim_locations()


def fact_with_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with their code and location dimension columns, for tools that expect a star schema."""
    wh = shared_warehouse(spark, source_dir)
    return D.with_dimensions(wh.fact(), wh.dim_infraction_codes())


def top_streets(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_warehouse(spark, source_dir).top_streets()


# ----- report extracts --------------------------------------------------------------
def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = shared_warehouse(spark, source_dir)
    return R.kpi_summary(wh.monthly(), wh.dim_infraction_codes())


def annual_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.annual_trend(monthly_rollup(spark, source_dir))


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.monthly_trend(monthly_rollup(spark, source_dir))


def monthly_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.monthly_seasonality(monthly_rollup(spark, source_dir))


def time_of_day_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.time_of_day_split(monthly_rollup(spark, source_dir))


def violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.violations(dim_infraction_codes(spark, source_dir))


def fine_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.fine_distribution(fact_tickets(spark, source_dir))


def hour_day_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.hour_day_heatmap(fact_tickets(spark, source_dir))


def day_of_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.day_of_week(fact_tickets(spark, source_dir))


# ----- dashboard figures --------------------------------------------------------------
def year_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.year_kpis(monthly_trend(spark, source_dir), kpi_summary(spark, source_dir))


def year_time_of_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.year_time_of_day(monthly_rollup(spark, source_dir))


def year_monthly_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.year_monthly_series(monthly_rollup(spark, source_dir), monthly_seasonality(spark, source_dir))


def time_of_day_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.time_of_day_share(year_time_of_day(spark, source_dir))


def _ranked_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.violations_ranked(dim_infraction_codes(spark, source_dir))


def _shares_with_code(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.violation_share(_ranked_violations(spark, source_dir), kpi_summary(spark, source_dir))


def violation_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return _shares_with_code(spark, source_dir).select(*R.VIOLATION_COLUMNS, "share_pct")


def modal_fine_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.modal_fine_flag(fine_distribution(spark, source_dir))


def heatmap_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.heatmap_grid(hour_day_heatmap(spark, source_dir))


def heatmap_intensity(spark: SparkSession, source_dir: str) -> DataFrame:
    heat = hour_day_heatmap(spark, source_dir)
    return X.heatmap_intensity(X.heatmap_grid(heat), heat)


def top_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.top_violations(_ranked_violations(spark, source_dir))


def violations_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.violations_sorted(_shares_with_code(spark, source_dir))


def violation_search(spark: SparkSession, source_dir: str, term: str = "park") -> DataFrame:
    return X.violation_search(violations(spark, source_dir), term)


def violation_active_years(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.violation_active_years(violations(spark, source_dir))


def partial_year_flag(spark: SparkSession, source_dir: str, partial_from: int = 2023) -> DataFrame:
    return X.partial_year_flag(monthly_rollup(spark, source_dir), partial_from)


def violation_table_view(spark: SparkSession, source_dir: str, term: str = "", sort_by: str = "tickets") -> DataFrame:
    return X.violation_table_view(_shares_with_code(spark, source_dir), term, sort_by)


# ----- checks ------------------------------------------------------------------------------
def _models(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    wh = shared_warehouse(spark, source_dir)
    return {
        "stage_tickets": wh.staged(),
        "enrich_tickets": wh.enriched(),
        "build_fact_full": wh.fact(),
        "dim_infraction_codes": wh.dim_infraction_codes(),
        "dim_locations": wh.dim_locations(),
        "monthly_rollup": wh.monthly(),
        "top_streets": wh.top_streets(),
    }


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_not_null(_models(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_unique(_models(spark, source_dir))


def run_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.run_quality_checks(_models(spark, source_dir))


# ----- sketches ----------------------------------------------------------------------------
def approx_monthly_distincts(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_monthly_distincts(fact_tickets(spark, source_dir))


def approx_monthly_top_code(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_monthly_top_code(fact_tickets(spark, source_dir))


def approx_top_streets(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_top_streets(staged_tickets(spark, source_dir))
