"""Declared data checks: columns that must never be NULL and columns that must be unique."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (model, column) pairs declared never NULL, in declaration order.
NOT_NULL_CHECKS = [
    ("stage_tickets", "tag_number_masked"),
    ("stage_tickets", "infraction_date"),
    ("enrich_tickets", "tag_number_masked"),
    ("enrich_tickets", "infraction_date"),
    ("build_fact_full", "ticket_id"),
    ("build_fact_full", "tag_number_masked"),
    ("build_fact_full", "infraction_date"),
    ("dim_infraction_codes", "infraction_code_id"),
    ("dim_infraction_codes", "infraction_code"),
    ("dim_locations", "location_key"),
    ("dim_locations", "location1"),
    ("monthly_rollup", "year"),
    ("monthly_rollup", "month"),
    ("monthly_rollup", "year_month"),
    ("top_streets", "street_address"),
    ("top_streets", "ticket_count"),
]

# (model, column) pairs declared unique.
UNIQUE_CHECKS = [
    ("build_fact_full", "ticket_id"),
    ("dim_infraction_codes", "infraction_code_id"),
    ("dim_infraction_codes", "infraction_code"),
    ("dim_locations", "location_key"),
    ("monthly_rollup", "year_month"),
    ("top_streets", "street_address"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(models: dict[str, DataFrame], checks: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per declared column: how many rows of its model hold NULL there.

    Each model is scanned once: all of its declared columns are counted in a
    single aggregate, then turned into rows.
    """
    checks = NOT_NULL_CHECKS if checks is None else checks
    frames = []
    for model in dict.fromkeys(m for m, _ in checks):
        cols = [c for m, c in checks if m == model]
        counts = models[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(
            counts.unpivot([], cols, "column_name", "failures").select(
                F.lit(model).alias("model"), "column_name", F.col("failures").cast("bigint")
            )
        )
    return _union(frames)


def check_unique(models: dict[str, DataFrame], checks: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per declared column: distinct non-NULL values that occur in more than one row."""
    frames = []
    for model, col in UNIQUE_CHECKS if checks is None else checks:
        repeated = (
            models[model]
            .filter(F.col(col).isNotNull())
            .groupBy(col)
            .agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1)
        )
        frames.append(
            repeated.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
                F.lit(model).alias("model"), F.lit(col).alias("column_name"), "failures"
            )
        )
    return _union(frames)


def run_quality_checks(models: dict[str, DataFrame]) -> DataFrame:
    """All declared checks with their test name, failures and outcome."""
    nn = check_not_null(models).withColumn("test", F.lit("not_null"))
    un = check_unique(models).withColumn("test", F.lit("unique"))
    both = nn.unionByName(un)
    return both.select("model", "column_name", "test", "failures", (F.col("failures") == 0).alias("passed"))
