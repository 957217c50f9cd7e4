"""The dashboard's report extracts, computed from the rollup, the fact and the code dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkledger.functions.rounding import money_mean, ratio_half_even
from parkledger.schemas import BUCKETS, MONEY_SUM_TYPE


def _dollars(c):
    """Round money to whole dollars, half away from zero, kept as decimal(20,2)."""
    return F.round(c, 0).cast(MONEY_SUM_TYPE)


def kpi_summary(monthly: DataFrame, dim_codes: DataFrame) -> DataFrame:
    """Total tickets, revenue, revenue per ticket and the number of violation types.

    The dimension's row count joins the rollup's totals through one aggregate
    over the union of both inputs, so no join is needed for a scalar.
    """
    parts = monthly.select(
        F.col("ticket_count").alias("tickets"),
        F.col("total_fines_cad").alias("fines"),
        F.lit(0).cast("bigint").alias("codes"),
    ).unionByName(
        dim_codes.select(
            F.lit(0).cast("bigint").alias("tickets"),
            F.lit(None).cast(MONEY_SUM_TYPE).alias("fines"),
            F.lit(1).cast("bigint").alias("codes"),
        )
    )
    totals = parts.agg(
        F.coalesce(F.sum("tickets"), F.lit(0)).cast("bigint").alias("total_tickets"),
        F.sum("fines").cast(MONEY_SUM_TYPE).alias("fines"),
        F.coalesce(F.sum("codes"), F.lit(0)).cast("bigint").alias("unique_violation_types"),
    )
    return totals.select(
        "total_tickets",
        _dollars(F.col("fines")).alias("total_revenue_cad"),
        money_mean(F.coalesce(F.col("fines"), F.lit(0)), F.col("total_tickets"), as_decimal=True)
        .cast("decimal(10,2)")
        .alias("avg_fine_cad"),
        "unique_violation_types",
    )


def annual_trend(monthly: DataFrame) -> DataFrame:
    """Tickets and revenue (whole dollars) per year."""
    return (
        monthly.groupBy("year")
        .agg(F.sum("ticket_count").alias("tickets"), _dollars(F.sum("total_fines_cad")).alias("revenue_cad"))
        .select(F.col("year").cast("int"), "tickets", "revenue_cad")
    )


def monthly_trend(monthly: DataFrame) -> DataFrame:
    """The rollup as the month-by-month extract, revenue rounded to dollars."""
    return monthly.select(
        "year",
        "month",
        "year_month",
        "ticket_count",
        _dollars(F.col("total_fines_cad")).alias("total_fines_cad"),
        "avg_fine_cad",
        "morning_ticket_count",
        "afternoon_ticket_count",
        "evening_ticket_count",
        "night_ticket_count",
        "weekend_ticket_count",
    )


def monthly_seasonality(monthly: DataFrame) -> DataFrame:
    """Mean tickets per calendar month over the months present (ties to even), and the total."""
    per_month = monthly.groupBy("month").agg(
        F.count(F.lit(1)).alias("months"), F.sum("ticket_count").alias("total_tickets")
    )
    return per_month.select(
        F.col("month").cast("int"),
        ratio_half_even(F.col("total_tickets"), F.col("months")).alias("avg_monthly_tickets"),
        "total_tickets",
    )


def bucket_totals(monthly: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Sum of each time-of-day bucket's monthly counts, as (by..., bucket, tickets) rows."""
    by = by or []
    sums = [
        F.coalesce(F.sum(f"{b.lower()}_ticket_count"), F.lit(0)).cast("bigint").alias(b) for b in BUCKETS
    ]
    wide = monthly.groupBy(*by).agg(*sums) if by else monthly.agg(*sums)
    return wide.unpivot(by, BUCKETS, "bucket", "tickets")


def time_of_day_split(monthly: DataFrame) -> DataFrame:
    """Four rows, Morning to Night, with the bucket totals over all months."""
    return bucket_totals(monthly)


def violations_ranked(dim_codes: DataFrame, n: int = 100) -> DataFrame:
    """The n codes with most tickets (ties to the smaller code), with code and position."""
    top = dim_codes.orderBy(F.desc("total_tickets"), F.asc("infraction_code")).limit(n)
    return top.select(
        "infraction_code",
        "infraction_description",
        "standard_fine_amount",
        "total_tickets",
        "first_seen_date",
        "last_seen_date",
    )


VIOLATION_COLUMNS = [
    "infraction_description",
    "standard_fine_amount",
    "total_tickets",
    "first_seen_date",
    "last_seen_date",
]


def violations(dim_codes: DataFrame, n: int = 100) -> DataFrame:
    """The 100 most ticketed codes' standard description, fine, count and dates."""
    return violations_ranked(dim_codes, n).select(*VIOLATION_COLUMNS)


def fine_distribution(fact: DataFrame) -> DataFrame:
    """Fact tickets at each positive fine amount."""
    return (
        fact.filter(F.col("set_fine_amount") > 0)
        .groupBy("set_fine_amount")
        .agg(F.count(F.lit(1)).alias("ticket_count"))
    )


def hour_day_heatmap(fact: DataFrame) -> DataFrame:
    """Tickets per weekday and hour; hours 24 and above are their own cells."""
    valid = (
        F.col("infraction_hour").isNotNull()
        & (F.col("infraction_hour") >= 0)
        & F.col("day_of_week_name").isNotNull()
        & (F.col("day_of_week_name") != "")
    )
    return (
        fact.filter(valid)
        .groupBy("day_of_week_num", "day_of_week_name", "infraction_hour")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def day_of_week(fact: DataFrame) -> DataFrame:
    """Tickets and mean fine (half up, 2 places) per weekday."""
    per_day = (
        fact.filter(F.col("day_of_week_name").isNotNull() & (F.col("day_of_week_name") != ""))
        .groupBy("day_of_week_num", "day_of_week_name")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.sum("set_fine_amount").alias("fines"),
            F.count("set_fine_amount").alias("fined"),
        )
    )
    return per_day.select(
        "day_of_week_num",
        "day_of_week_name",
        "tickets",
        money_mean(F.col("fines"), F.col("fined")).alias("avg_fine"),
    )


# ----- reference SQL (DuckDB) -------------------------------------------------------
# Over relations named `monthly`, `codes` and `fact` (see MONTHLY_ROLLUP_SQL,
# DIM_INFRACTION_CODES_SQL, FACT_TICKETS_SQL).
KPI_SUMMARY_SQL = """
SELECT CAST(t AS BIGINT) AS total_tickets,
       CAST(round(f, 0) AS DECIMAL(20,2)) AS total_revenue_cad,
       CASE WHEN t > 0 THEN CAST((sign(c) * ((2 * abs(c) + t) // (2 * t))) / 100.0 AS DECIMAL(10,2)) END
         AS avg_fine_cad,
       CAST((SELECT count(*) FROM codes) AS BIGINT) AS unique_violation_types
FROM (SELECT coalesce(sum(ticket_count), 0) AS t, sum(total_fines_cad) AS f,
             CAST(coalesce(sum(total_fines_cad), 0) * 100 AS BIGINT) AS c FROM monthly)
"""

ANNUAL_TREND_SQL = """
SELECT year, CAST(sum(ticket_count) AS BIGINT) AS tickets,
       CAST(round(sum(total_fines_cad), 0) AS DECIMAL(20,2)) AS revenue_cad
FROM monthly GROUP BY year
"""

MONTHLY_SEASONALITY_SQL = """
SELECT month, CAST(round_even(sum(ticket_count) / count(*), 0) AS DOUBLE) AS avg_monthly_tickets,
       CAST(sum(ticket_count) AS BIGINT) AS total_tickets
FROM monthly GROUP BY month
"""

TIME_OF_DAY_SPLIT_SQL = """
SELECT 'Morning' AS bucket, CAST(coalesce(sum(morning_ticket_count), 0) AS BIGINT) AS tickets FROM monthly
UNION ALL SELECT 'Afternoon', CAST(coalesce(sum(afternoon_ticket_count), 0) AS BIGINT) FROM monthly
UNION ALL SELECT 'Evening', CAST(coalesce(sum(evening_ticket_count), 0) AS BIGINT) FROM monthly
UNION ALL SELECT 'Night', CAST(coalesce(sum(night_ticket_count), 0) AS BIGINT) FROM monthly
"""

VIOLATIONS_SQL = """
SELECT infraction_description, standard_fine_amount, total_tickets, first_seen_date, last_seen_date
FROM codes ORDER BY total_tickets DESC, infraction_code ASC LIMIT 100
"""

FINE_DISTRIBUTION_SQL = """
SELECT set_fine_amount, CAST(count(*) AS BIGINT) AS ticket_count
FROM fact WHERE set_fine_amount > 0 GROUP BY 1
"""

HOUR_DAY_HEATMAP_SQL = """
SELECT day_of_week_num, day_of_week_name, infraction_hour, CAST(count(*) AS BIGINT) AS tickets
FROM fact WHERE infraction_hour IS NOT NULL AND infraction_hour >= 0 AND day_of_week_name <> ''
GROUP BY 1, 2, 3
"""

DAY_OF_WEEK_SQL = """
SELECT day_of_week_num, day_of_week_name, CAST(n AS BIGINT) AS tickets,
       CASE WHEN fined > 0 THEN sign(c) * ((2 * abs(c) + fined) // (2 * fined)) / 100.0 END AS avg_fine
FROM (SELECT day_of_week_num, day_of_week_name, count(*) AS n, count(set_fine_amount) AS fined,
             CAST(sum(set_fine_amount) * 100 AS BIGINT) AS c
      FROM fact WHERE day_of_week_name <> '' GROUP BY 1, 2)
"""
