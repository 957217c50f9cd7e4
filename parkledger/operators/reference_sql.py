"""DuckDB statements of the pipeline's results, for testing the Spark jobs.

Each statement runs over views named after the source tables (`ticket_rows`
and so on) and re-states the cleaning, staging, deduplication and reporting
rules independently of the DataFrame code.
"""

from __future__ import annotations

from parkledger.operators.dims import (
    CODE_VARIANTS_SQL,
    DIM_INFRACTION_CODES_SQL,
    DIM_LOCATIONS_SQL,
    FACT_WITH_DIMENSIONS_SQL,
    TOP_STREETS_SQL,
)
from parkledger.operators.fact import FACT_TICKETS_SQL
from parkledger.operators.history import INFRACTION_CODE_HISTORY_SQL, STREET_TOTALS_SQL, STREET_YEAR_TREND_SQL
from parkledger.operators.raw import CLEANING_LOSSES_SQL, RAW_TICKETS_SQL
from parkledger.operators.reports import (
    ANNUAL_TREND_SQL,
    DAY_OF_WEEK_SQL,
    FINE_DISTRIBUTION_SQL,
    HOUR_DAY_HEATMAP_SQL,
    KPI_SUMMARY_SQL,
    MONTHLY_SEASONALITY_SQL,
    TIME_OF_DAY_SPLIT_SQL,
    VIOLATIONS_SQL,
)
from parkledger.operators.rollup import FINE_REVENUE_COMPOSITION_SQL, MONTHLY_ROLLUP_BY_CODE_SQL, MONTHLY_ROLLUP_SQL
from parkledger.operators.staging import ENRICHED_TICKETS_SQL, STAGED_TICKETS_SQL

_CHAIN = (
    ("raw", RAW_TICKETS_SQL),
    ("staged", STAGED_TICKETS_SQL),
    ("enriched", ENRICHED_TICKETS_SQL),
    ("fact", FACT_TICKETS_SQL),
    ("monthly", MONTHLY_ROLLUP_SQL),
    ("codes", DIM_INFRACTION_CODES_SQL),
    ("locations", DIM_LOCATIONS_SQL),
    ("totals", STREET_TOTALS_SQL),
)


def over_tickets(final_select: str) -> str:
    """A full statement: the named layers as CTEs, then `final_select` over them."""
    ctes = ",\n".join(f"{name} AS ({body})" for name, body in _CHAIN)
    return f"WITH {ctes}\n{final_select}"


def statements() -> dict[str, str]:
    """Reference statement per query name."""
    return {
        "stage_tickets": over_tickets("SELECT * FROM staged"),
        "enrich_tickets": over_tickets("SELECT * FROM enriched"),
        "build_fact_full": over_tickets("SELECT * FROM fact"),
        "monthly_rollup": over_tickets("SELECT * FROM monthly"),
        "monthly_rollup_by_code": over_tickets(MONTHLY_ROLLUP_BY_CODE_SQL),
        "fine_revenue_composition": over_tickets(FINE_REVENUE_COMPOSITION_SQL),
        "fact_dimension_join": over_tickets(FACT_WITH_DIMENSIONS_SQL),
        "cleaning_losses": CLEANING_LOSSES_SQL,
        "infraction_code_history": over_tickets(INFRACTION_CODE_HISTORY_SQL),
        "street_year_trend": over_tickets(STREET_YEAR_TREND_SQL),
        "code_variants": over_tickets(CODE_VARIANTS_SQL),
        "dim_infraction_codes": over_tickets("SELECT * FROM codes"),
        "dim_locations": over_tickets("SELECT * FROM locations"),
        "top_streets": over_tickets(TOP_STREETS_SQL),
        "kpi_summary": over_tickets(KPI_SUMMARY_SQL),
        "annual_trend": over_tickets(ANNUAL_TREND_SQL),
        "monthly_seasonality": over_tickets(MONTHLY_SEASONALITY_SQL),
        "time_of_day_split": over_tickets(TIME_OF_DAY_SPLIT_SQL),
        "violations": over_tickets(VIOLATIONS_SQL),
        "fine_distribution": over_tickets(FINE_DISTRIBUTION_SQL),
        "hour_day_heatmap": over_tickets(HOUR_DAY_HEATMAP_SQL),
        "day_of_week": over_tickets(DAY_OF_WEEK_SQL),
    }
