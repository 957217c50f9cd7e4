"""The dashboard's interactive figures, computed as DataFrames instead of in the browser.

Year selection, time-of-day shares, the weekday-by-hour grid and the
violation table's search, share and sort all derive from the small report
tables; nothing here scans the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkledger.functions.calendar import month_label, weekday_name_of_num
from parkledger.functions.rounding import money_mean, ratio_half_up
from parkledger.operators.reports import VIOLATION_COLUMNS, bucket_totals
from parkledger.schemas import MONEY_SUM_TYPE

SORT_KEYS = ["description", "fine", "tickets", "share"]


def _scalar(df: DataFrame, column: str):
    """Read one value of a one-row aggregate (a count or a total) on the driver."""
    row = df.select(column).first()
    return None if row is None else row[0]


def year_kpis(monthly_trend: DataFrame, kpi: DataFrame) -> DataFrame:
    """Per-year tickets, revenue (sum of rounded monthly revenue) and revenue per ticket.

    The all-years row (year NULL) repeats the KPI summary's figures.
    """
    per_year = monthly_trend.groupBy("year").agg(
        F.sum("ticket_count").alias("tickets"),
        F.sum("total_fines_cad").cast(MONEY_SUM_TYPE).alias("revenue_cad"),
    )
    years = per_year.select(
        F.col("year").cast("int"),
        "tickets",
        "revenue_cad",
        F.coalesce(money_mean(F.coalesce(F.col("revenue_cad"), F.lit(0)), F.col("tickets")), F.lit(0.0)).alias(
            "avg_fine_cad"
        ),
    )
    overall = kpi.select(
        F.lit(None).cast("int").alias("year"),
        F.col("total_tickets").alias("tickets"),
        F.col("total_revenue_cad").alias("revenue_cad"),
        F.col("avg_fine_cad").cast("double").alias("avg_fine_cad"),
    )
    return years.unionByName(overall)


def year_time_of_day(monthly: DataFrame) -> DataFrame:
    """Bucket totals per year, plus the all-years totals with year NULL."""
    per_year = bucket_totals(monthly, ["year"]).select(F.col("year").cast("int"), "bucket", "tickets")
    overall = bucket_totals(monthly).select(F.lit(None).cast("int").alias("year"), "bucket", "tickets")
    return per_year.unionByName(overall)


def year_monthly_series(monthly: DataFrame, seasonality: DataFrame) -> DataFrame:
    """Tickets per month of each year, plus the seasonal mean per month with year NULL."""
    per_year = monthly.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        month_label(F.col("month")).alias("month_label"),
        F.col("ticket_count").cast("double").alias("tickets"),
    )
    overall = seasonality.select(
        F.lit(None).cast("int").alias("year"),
        F.col("month").cast("int"),
        month_label(F.col("month")).alias("month_label"),
        F.col("avg_monthly_tickets").cast("double").alias("tickets"),
    )
    return per_year.unionByName(overall)


def time_of_day_share(year_tod: DataFrame) -> DataFrame:
    """Each bucket's percentage (half up, one place) of its own period's bucket total."""
    period = Window.partitionBy("year")
    total = F.sum("tickets").over(period)
    return year_tod.select("year", "bucket", "tickets", ratio_half_up(F.col("tickets"), total, 100, 1).alias("pct"))


def violation_share(violations_with_code: DataFrame, kpi: DataFrame) -> DataFrame:
    """Top violations with their share (half up, 2 places) of all fact tickets."""
    total = _scalar(kpi, "total_tickets") or 0
    return violations_with_code.withColumn(
        "share_pct", ratio_half_up(F.col("total_tickets"), F.lit(total).cast("bigint"), 100, 2)
    )


def modal_fine_flag(fines: DataFrame) -> DataFrame:
    """Flag every fine amount whose ticket count equals the largest count.

    The window runs over one row per fine amount, after the counting.
    """
    top = F.max("ticket_count").over(Window.partitionBy(F.lit(0)))
    return fines.select("set_fine_amount", "ticket_count", (F.col("ticket_count") == top).alias("is_modal"))


def heatmap_grid(heatmap: DataFrame) -> DataFrame:
    """All 168 weekday-by-hour cells (hours 0-23), zero where the heatmap has no count."""
    spark = heatmap.sparkSession
    cells = spark.range(0, 7 * 24, numPartitions=1).select(
        (F.col("id") / 24).cast("int").alias("day_of_week_num"), (F.col("id") % 24).cast("int").alias("infraction_hour")
    )
    counts = heatmap.filter(F.col("infraction_hour").between(0, 23)).select(
        F.col("day_of_week_num").cast("int"), F.col("infraction_hour").cast("int"), "tickets"
    )
    # At most 168 cells survive the hour filter, so the counts side is tiny.
    joined = cells.join(F.broadcast(counts), ["day_of_week_num", "infraction_hour"], "left")
    return joined.select(
        "day_of_week_num",
        weekday_name_of_num(F.col("day_of_week_num")).alias("day_of_week_name"),
        "infraction_hour",
        F.coalesce(F.col("tickets"), F.lit(0)).cast("bigint").alias("tickets"),
    )


def heatmap_intensity(grid: DataFrame, heatmap: DataFrame) -> DataFrame:
    """0.06 + 0.88 x tickets / busiest cell (hours 24+ included), half up to 3 places."""
    busiest = _scalar(heatmap.agg(F.max("tickets").alias("m")), "m")
    m = F.lit(busiest).cast("bigint")
    # 1000 x intensity = (60 M + 880 tickets) / M, rounded half up as a whole number.
    scaled = ratio_half_up(F.lit(60) * m + F.lit(880) * F.col("tickets"), m, 1, 0)
    return grid.withColumn("intensity", scaled / F.lit(1000))


def top_violations(violations_with_code: DataFrame, n: int = 15) -> DataFrame:
    """The first n violations in report order, numbered from 1.

    The input is the bounded top-100 table, so an unpartitioned window over
    it is a single small task.
    """
    order = Window.orderBy(F.desc("total_tickets"), F.asc("infraction_code"))
    ranked = violations_with_code.withColumn("position", F.row_number().over(order))
    return ranked.filter(F.col("position") <= n).select("position", *VIOLATION_COLUMNS)


def _sort_order(sort_by: str):
    code = F.asc("infraction_code")
    if sort_by == "description":
        return [F.asc(F.collate(F.col("infraction_description"), "UNICODE")), code]
    if sort_by == "fine":
        return [F.desc_nulls_last("standard_fine_amount"), code]
    if sort_by in ("tickets", "share"):
        return [F.desc("total_tickets"), code]
    raise ValueError(f"unknown sort column {sort_by!r}; expected one of {SORT_KEYS}")


def sorted_positions(df: DataFrame, sort_by: str) -> DataFrame:
    """Rows numbered 1.. in the column's first-click direction, ties to the smaller code."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*_sort_order(sort_by))))


def violations_sorted(shares: DataFrame) -> DataFrame:
    """The violation table in each clickable column's order, one block per sort column."""
    blocks = [
        sorted_positions(shares, key).select(
            F.lit(key).alias("sort_by"), "position", *VIOLATION_COLUMNS, "share_pct"
        )
        for key in SORT_KEYS
    ]
    out = blocks[0]
    for b in blocks[1:]:
        out = out.unionByName(b)
    return out


def search_filter(term: str):
    """Case-insensitive literal substring test on the description; '' keeps all."""
    if term == "":
        return F.lit(True)
    return F.lower(F.col("infraction_description")).contains(F.lower(F.lit(term)))


def violation_search(violations_df: DataFrame, term: str = "park") -> DataFrame:
    return violations_df.filter(search_filter(term))


def active_years_label():
    """'first–last' with an en dash."""
    return F.concat_ws("–", F.year("first_seen_date").cast("string"), F.year("last_seen_date").cast("string"))


def violation_active_years(violations_df: DataFrame) -> DataFrame:
    return violations_df.select(
        "infraction_description",
        "total_tickets",
        F.year("first_seen_date").alias("first_year"),
        F.year("last_seen_date").alias("last_year"),
        active_years_label().alias("active_years"),
    )


def partial_year_flag(monthly: DataFrame, partial_from: int = 2023) -> DataFrame:
    """The rollup's years, flagged incomplete from `partial_from` on."""
    years = monthly.select(F.col("year").cast("int")).distinct()
    return years.select("year", (F.col("year") >= partial_from).alias("is_partial"))


def violation_table_view(shares: DataFrame, term: str = "", sort_by: str = "tickets") -> DataFrame:
    """Search, share, active years and one sort, as the table shows them."""
    found = shares.filter(search_filter(term))
    return sorted_positions(found, sort_by).select(
        "position", *VIOLATION_COLUMNS, "share_pct", active_years_label().alias("active_years")
    )
