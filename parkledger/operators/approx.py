"""Sketch-based variants of the rollup's distinct counts and top items, for very large inputs.

The sketches are mergeable partial aggregates: each task builds one per
group and the shuffle carries sketches, not rows or distinct values, so
memory per group stays fixed however many tickets or addresses a month has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MONTH = ["infraction_year", "infraction_month"]

# Relative standard deviation asked of the distinct-count sketch (HLL++).
DISTINCT_RSD = 0.01
# Items a frequent-items sketch tracks; its count error stays well below
# 0.1% of the rows it has seen.
TRACKED_ITEMS = 10_000


def approx_monthly_distincts(fact: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL codes and qualifiers per month."""
    return fact.groupBy(*_MONTH).agg(
        F.approx_count_distinct("infraction_code", DISTINCT_RSD).alias("unique_infraction_codes"),
        F.approx_count_distinct("location1", DISTINCT_RSD).alias("unique_streets"),
    ).select(
        F.col("infraction_year").alias("year"),
        F.col("infraction_month").alias("month"),
        F.col("unique_infraction_codes").cast("bigint"),
        F.col("unique_streets").cast("bigint"),
    )


def approx_monthly_top_code(fact: DataFrame) -> DataFrame:
    """A most frequent non-NULL code per month from a frequent-items sketch.

    Months whose codes are all NULL still get a row, with a NULL code.
    """
    months = fact.groupBy(*_MONTH).agg(F.count(F.lit(1)).alias("tickets"))
    coded = fact.filter(F.col("infraction_code").isNotNull())
    tops = coded.groupBy(*_MONTH).agg(
        F.expr(f"approx_top_k(infraction_code, 1, {TRACKED_ITEMS})").alias("top")
    )
    joined = months.join(tops, _MONTH, "left")
    return joined.select(
        F.col("infraction_year").alias("year"),
        F.col("infraction_month").alias("month"),
        F.col("top")[0]["item"].cast("int").alias("top_infraction_code"),
    )


def approx_top_streets(staged: DataFrame, n: int = 100) -> DataFrame:
    """About the n busiest addresses with estimated ticket counts.

    Counts the staged rows behind the location dimension (qualifier present,
    address neither NULL nor empty) with one frequent-items sketch, which
    equals summing the dimension's counts over qualifiers.
    """
    rows = staged.filter(
        F.col("location1").isNotNull() & F.col("location2").isNotNull() & (F.col("location2") != "")
    )
    sketch = rows.agg(F.expr(f"approx_top_k(location2, {n}, {TRACKED_ITEMS})").alias("top"))
    return sketch.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("street_address"), F.col("t.count").cast("bigint").alias("ticket_count")
    )
