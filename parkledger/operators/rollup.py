"""Monthly rollup of the fact: counts, fines, distinct counts, bucket counts, top code."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkledger.functions.calendar import year_month_label
from parkledger.functions.rounding import money_mean
from parkledger.schemas import MONEY_SUM_TYPE, MONTHLY_COLUMNS

_MONTH = ["infraction_year", "infraction_month"]


def _bucket_count(name: str):
    return F.count_if(F.col("time_of_day_bucket") == name)


def cell_counts(fact: DataFrame) -> DataFrame:
    """Per (year, month, code, qualifier): tickets and their additive measures.

    The rollup's only pass over the fact. It runs partially before its
    shuffle and leaves at most one row per (month, code, qualifier), so a
    month or code holding a third of all tickets never reaches one task as
    raw rows; every later step works on these few cells.
    """
    return fact.groupBy(*_MONTH, "infraction_code", "location1").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("set_fine_amount").alias("fines"),
        F.count("set_fine_amount").alias("fined"),
        F.count_if(F.col("is_weekend")).alias("weekend"),
        _bucket_count("Morning").alias("morning"),
        _bucket_count("Afternoon").alias("afternoon"),
        _bucket_count("Evening").alias("evening"),
        _bucket_count("Night").alias("night"),
    )


def _top_code(n_col: str = "n"):
    """Most frequent non-NULL code, ties to the smallest: max of (count, -code)."""
    rank = F.when(
        F.col("infraction_code").isNotNull(),
        F.struct(F.col(n_col).alias("n"), (-F.col("infraction_code").cast("bigint")).alias("neg_code")),
    )
    return F.max(rank)


def monthly_from_cells(cells: DataFrame) -> DataFrame:
    """One row per month from the cells.

    Each cell first learns its code's monthly total (a window over the cells
    of one month and code), so the top code, the distinct counts and the sums
    come out of one month-level aggregate.
    """
    code_total = F.sum("n").over(Window.partitionBy(*_MONTH, "infraction_code"))
    ranked = cells.withColumn("code_n", code_total)
    return ranked.groupBy(*_MONTH).agg(
        F.sum("n").alias("ticket_count"),
        F.sum("fines").cast(MONEY_SUM_TYPE).alias("total_fines_cad"),
        F.sum("fined").alias("fined"),
        F.count_distinct("infraction_code").alias("unique_infraction_codes"),
        F.count_distinct("location1").alias("unique_streets"),
        F.sum("weekend").alias("weekend_ticket_count"),
        F.sum("morning").alias("morning_ticket_count"),
        F.sum("afternoon").alias("afternoon_ticket_count"),
        F.sum("evening").alias("evening_ticket_count"),
        F.sum("night").alias("night_ticket_count"),
        _top_code("code_n").alias("top"),
    )


def monthly_rollup(fact: DataFrame) -> DataFrame:
    """One row per month present in the fact, in the rollup's column order."""
    months = monthly_from_cells(cell_counts(fact))
    return months.select(
        F.col("infraction_year").alias("year"),
        F.col("infraction_month").alias("month"),
        year_month_label(F.col("infraction_year"), F.col("infraction_month")).alias("year_month"),
        "ticket_count",
        "total_fines_cad",
        money_mean(F.col("total_fines_cad"), F.col("fined")).alias("avg_fine_cad"),
        "unique_infraction_codes",
        "unique_streets",
        "weekend_ticket_count",
        "morning_ticket_count",
        "afternoon_ticket_count",
        "evening_ticket_count",
        "night_ticket_count",
        (-F.col("top.neg_code")).cast("int").alias("top_infraction_code"),
    ).select(*MONTHLY_COLUMNS)


def monthly_distincts(monthly: DataFrame) -> DataFrame:
    return monthly.select("year", "month", "unique_infraction_codes", "unique_streets")


def monthly_conditional_counts(monthly: DataFrame) -> DataFrame:
    return monthly.select(
        "year",
        "month",
        "weekend_ticket_count",
        "morning_ticket_count",
        "afternoon_ticket_count",
        "evening_ticket_count",
        "night_ticket_count",
    )


def monthly_top_code(fact: DataFrame) -> DataFrame:
    """Exact most frequent code per month with its ticket count (0 when none)."""
    counts = fact.groupBy(*_MONTH, "infraction_code").agg(F.count(F.lit(1)).alias("n"))
    top = counts.groupBy(*_MONTH).agg(_top_code().alias("top"))
    return top.select(
        F.col("infraction_year").alias("year"),
        F.col("infraction_month").alias("month"),
        (-F.col("top.neg_code")).cast("int").alias("top_infraction_code"),
        F.coalesce(F.col("top.n"), F.lit(0)).cast("bigint").alias("top_code_tickets"),
    )


def monthly_rollup_by_code(fact: DataFrame, codes: DataFrame) -> DataFrame:
    """Tickets and fines per month and infraction code, with the code's description.

    Tickets without a code have a row of their own in each month.
    """
    cells = fact.groupBy(*_MONTH, "infraction_code").agg(
        F.count(F.lit(1)).alias("ticket_count"), F.sum("set_fine_amount").cast(MONEY_SUM_TYPE).alias("total_fines_cad")
    )
    described = cells.join(codes.select("infraction_code", "infraction_description"), "infraction_code", "left")
    return described.select(
        F.col("infraction_year").alias("year"),
        F.col("infraction_month").alias("month"),
        year_month_label(F.col("infraction_year"), F.col("infraction_month")).alias("year_month"),
        "infraction_code",
        "infraction_description",
        "ticket_count",
        "total_fines_cad",
    )


def fine_revenue_composition(by_code: DataFrame) -> DataFrame:
    """Each code's fines and its share of them, per year and (year NULL) over all years, from the rollup by code."""
    code = ["infraction_code", "infraction_description"]
    fines = F.sum("total_fines_cad").cast(MONEY_SUM_TYPE).alias("fines_cad")
    yearly = by_code.groupBy("year", *code).agg(fines)
    overall = by_code.groupBy(*code).agg(fines).select(F.lit(None).cast("int").alias("year"), *code, "fines_cad")
    total = F.sum("fines_cad").over(Window.partitionBy("year"))
    share = F.when(total != 0, F.lit(100.0) * F.col("fines_cad").cast("double") / total.cast("double"))
    return yearly.unionByName(overall).withColumn("share_pct", share)


# ----- reference SQL (DuckDB) -------------------------------------------------------
# Monthly rollup over a relation named `fact` (see FACT_TICKETS_SQL).
MONTHLY_ROLLUP_SQL = """
SELECT
  CAST(y AS INTEGER) AS year,
  CAST(m AS INTEGER) AS month,
  printf('%d-%02d', y, m) AS year_month,
  CAST(ticket_count AS BIGINT) AS ticket_count,
  CAST(total_fines_cad AS DECIMAL(20,2)) AS total_fines_cad,
  CASE WHEN fined > 0 THEN
    sign(cents) * ((2 * abs(cents) + fined) // (2 * fined)) / 100.0 END AS avg_fine_cad,
  CAST(unique_infraction_codes AS BIGINT) AS unique_infraction_codes,
  CAST(unique_streets AS BIGINT) AS unique_streets,
  CAST(weekend AS BIGINT) AS weekend_ticket_count,
  CAST(morning AS BIGINT) AS morning_ticket_count,
  CAST(afternoon AS BIGINT) AS afternoon_ticket_count,
  CAST(evening AS BIGINT) AS evening_ticket_count,
  CAST(night AS BIGINT) AS night_ticket_count,
  CAST(top_code AS INTEGER) AS top_infraction_code
FROM (
  SELECT
    infraction_year AS y, infraction_month AS m,
    count(*) AS ticket_count,
    sum(set_fine_amount) AS total_fines_cad,
    CAST(sum(set_fine_amount) * 100 AS BIGINT) AS cents,
    count(set_fine_amount) AS fined,
    count(DISTINCT infraction_code) AS unique_infraction_codes,
    count(DISTINCT location1) AS unique_streets,
    count(*) FILTER (WHERE is_weekend) AS weekend,
    count(*) FILTER (WHERE time_of_day_bucket = 'Morning') AS morning,
    count(*) FILTER (WHERE time_of_day_bucket = 'Afternoon') AS afternoon,
    count(*) FILTER (WHERE time_of_day_bucket = 'Evening') AS evening,
    count(*) FILTER (WHERE time_of_day_bucket = 'Night') AS night
  FROM fact GROUP BY 1, 2
) totals
LEFT JOIN (
  SELECT y, m, arg_max(c, (n, -c)) AS top_code FROM (
    SELECT infraction_year AS y, infraction_month AS m, infraction_code AS c, count(*) AS n
    FROM fact WHERE infraction_code IS NOT NULL GROUP BY 1, 2, 3
  ) GROUP BY 1, 2
) tops USING (y, m)
"""

# Over relations named `fact` and `codes`.
MONTHLY_ROLLUP_BY_CODE_SQL = """
SELECT infraction_year AS year, infraction_month AS month,
       printf('%d-%02d', infraction_year, infraction_month) AS year_month,
       f.infraction_code, c.infraction_description,
       count(*) AS ticket_count, sum(f.set_fine_amount) AS total_fines_cad
FROM fact f LEFT JOIN codes c ON f.infraction_code = c.infraction_code
GROUP BY ALL
"""
FINE_REVENUE_COMPOSITION_SQL = """
SELECT * FROM (
WITH periods AS (
    SELECT infraction_year AS year, infraction_code, set_fine_amount FROM fact
    UNION ALL SELECT NULL, infraction_code, set_fine_amount FROM fact
), fines AS (
    SELECT year, infraction_code, sum(set_fine_amount) AS fines_cad FROM periods GROUP BY ALL
), totals AS (
    SELECT year, sum(set_fine_amount) AS total FROM periods GROUP BY ALL
)
SELECT f.year, f.infraction_code, c.infraction_description, f.fines_cad,
       CASE WHEN total <> 0 THEN 100.0::DOUBLE * fines_cad::DOUBLE / total::DOUBLE END AS share_pct
FROM fines f JOIN totals t ON f.year IS NOT DISTINCT FROM t.year
LEFT JOIN codes c ON f.infraction_code = c.infraction_code
)
"""
