"""The Spark jobs against independent DuckDB statements of the same rules."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F
import pytest

from parkledger.operators.reference_sql import statements
from parkledger.plans import reports as P
from tests.frames import assert_same_rows

JOBS = {
    "stage_tickets": P.staged_tickets,
    "enrich_tickets": P.enriched_tickets,
    "build_fact_full": P.fact_tickets,
    "monthly_rollup": P.monthly_rollup,
    "monthly_rollup_by_code": P.monthly_rollup_by_code,
    "fine_revenue_composition": P.fine_revenue_composition,
    "fact_dimension_join": P.fact_with_dimensions,
    "cleaning_losses": P.cleaning_losses,
    "infraction_code_history": P.infraction_code_history,
    "street_year_trend": P.street_year_trend,
    "code_variants": P.code_variants,
    "dim_infraction_codes": P.dim_infraction_codes,
    "dim_locations": P.dim_locations,
    "top_streets": P.top_streets,
    "kpi_summary": P.kpi_summary,
    "annual_trend": P.annual_trend,
    "monthly_seasonality": P.monthly_seasonality,
    "time_of_day_split": P.time_of_day_split,
    "violations": P.violations,
    "fine_distribution": P.fine_distribution,
    "hour_day_heatmap": P.hour_day_heatmap,
    "day_of_week": P.day_of_week,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ticket_rows AS SELECT * FROM read_parquet('{folder}/ticket_rows.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, source, name):
    folder, con = source
    expected = con.execute(statements()[name]).fetchdf()
    got = JOBS[name](spark, folder).toPandas()
    assert_same_rows(got, expected, name)


def test_raw_table_matches_reference_sql(spark, source):
    folder, con = source
    expected = con.execute(f"SELECT * EXCLUDE (source_file, resource_name) FROM ({_raw_only()})").fetchdf()
    got = P.raw_ticket_table(spark, folder).drop("loaded_at").toPandas()
    assert_same_rows(got, expected, "load_raw_tickets")


def _raw_only() -> str:
    from parkledger.operators.raw import RAW_TICKETS_SQL

    return RAW_TICKETS_SQL


def test_rejected_rows_match_reference_sql(spark, source):
    from parkledger.operators.raw import RAW_TICKETS_SQL
    from parkledger.plans import loading as L

    folder, con = source
    expected = con.execute(
        f"""
        WITH typed AS (SELECT * FROM ({RAW_TICKETS_SQL.replace('WHERE date_of_infraction IS NOT NULL', '')}))
        SELECT count(*) FILTER (WHERE date_of_infraction IS NULL) AS bad_date,
               count(*) FILTER (WHERE date_of_infraction IS NOT NULL AND tag_number_masked IS NULL) AS no_tag
        FROM typed
        """
    ).fetchone()
    got = {r["reason"]: r["n"] for r in L.rejected_rows(spark, folder).groupBy("reason").agg(F.count("*").alias("n")).collect()}
    assert (got.get("bad_date", 0), got.get("no_tag", 0)) == expected
