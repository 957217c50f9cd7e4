"""How codes, tickets and streets changed over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkledger.functions.cleaning import WHITESPACE
from parkledger.operators.dims import variant_rank
from parkledger.operators.fact import CORRECTED_FIELDS
from parkledger.schemas import TICKET_KEY


# ----- infraction codes ---------------------------------------------------------------
def infraction_code_history(staged: DataFrame) -> DataFrame:
    """Periods in which a code kept its most frequent description and fine, month by month.

    The windows run over months of a code, never over its tickets.
    """
    month = F.trunc("infraction_date", "month").alias("month")
    variants = (
        staged.filter(F.col("infraction_code").isNotNull())
        .groupBy("infraction_code", month, "infraction_description", "set_fine_amount")
        .agg(F.count("*").alias("occurrence_count"))
    )
    months = variants.groupBy("infraction_code", "month").agg(F.min(variant_rank()).alias("best"), F.sum("occurrence_count").alias("tickets"))
    months = months.withColumn("pair", F.struct("best.infraction_description", "best.set_fine_amount"))
    by_month = Window.partitionBy("infraction_code").orderBy("month")
    starts = (~F.col("pair").eqNullSafe(F.lag("pair").over(by_month))).cast("int")
    numbered = months.withColumn("starts", starts).withColumn("period", F.sum("starts").over(by_month))
    periods = numbered.groupBy("infraction_code", "period").agg(
        F.min("month").alias("valid_from"), F.min("pair").alias("pair"), F.sum("tickets").alias("ticket_count")
    )
    following = F.lead("valid_from").over(Window.partitionBy("infraction_code").orderBy("valid_from"))
    return periods.select(
        "infraction_code",
        "valid_from",
        F.date_sub(following, 1).alias("valid_to"),
        "pair.infraction_description",
        F.col("pair.set_fine_amount").alias("standard_fine_amount"),
        "ticket_count",
    )


# ----- tickets --------------------------------------------------------------------------
def ticket_history(fact: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Every version of each ticket: its fact row, then what staged `arrivals` changed.

    A delivery that equals the one before it adds nothing. A ticket's date is
    part of its key, so tickets of days without any arrival have one version and
    are not shuffled. The others meet the arrivals in one shuffle on the ticket
    key, which all windows share.
    """
    days = F.broadcast(arrivals.select("infraction_date").distinct())
    version = F.struct(*CORRECTED_FIELDS).alias("fields")
    no_time, no_arrival = F.lit(None).cast("timestamp"), F.lit(None).cast("bigint").alias("arrival_id")
    met = fact.join(days, "infraction_date", "left_semi")
    first = met.select(*TICKET_KEY, version, no_time.alias("arrived_at"), no_arrival, F.lit(0).alias("later"))
    later = arrivals.select(*TICKET_KEY, version, F.col("arrived_at").cast("timestamp"), F.col("arrival_id").cast("bigint"), F.lit(1).alias("later"))
    in_order = Window.partitionBy(*TICKET_KEY).orderBy("later", "arrived_at", "arrival_id")
    deliveries = first.unionByName(later).withColumn("before", F.lag("fields").over(in_order))
    versions = deliveries.filter(~F.col("fields").eqNullSafe(F.col("before"))).select(
        *TICKET_KEY,
        F.row_number().over(in_order).alias("version"),
        *[F.col(f"fields.{c}").alias(c) for c in CORRECTED_FIELDS],
        F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(in_order).alias("valid_to"),
    )
    single = fact.join(days, "infraction_date", "left_anti").select(
        *TICKET_KEY, F.lit(1).alias("version"), *CORRECTED_FIELDS, no_time.alias("valid_from"), no_time.alias("valid_to")
    )
    return versions.unionByName(single)


# ----- streets --------------------------------------------------------------------------
def street_name(address: Column) -> Column:
    """The street of an address: no house number, one space between words, AVE and ST as the short forms."""
    spaced = F.regexp_replace(address, f"[{WHITESPACE}]+", " ")
    unnumbered = F.regexp_replace(spaced, "^[0-9]+ ", "")
    return F.regexp_replace(F.regexp_replace(unnumbered, "(?<![^ ])AV(?![^ ])", "AVE"), "(?<![^ ])STREET(?![^ ])", "ST")


def street_years(fact: DataFrame) -> DataFrame:
    """Tickets and fines per street and year; tickets without an address count under a NULL street."""
    return fact.groupBy(street_name(F.col("location2")).alias("street"), F.col("infraction_year").cast("int").alias("year")).agg(
        F.count("*").alias("ticket_count"), F.sum("set_fine_amount").alias("total_fines_cad")
    )


def street_year_trend(totals: DataFrame) -> DataFrame:
    """Each street's tickets per year, their change from the year before and the street's rank in the year.

    Ranks come from the distinct ticket counts of a year, which are far fewer
    than its streets, so no task has to sort all streets of a year.
    """
    streets = totals.filter(F.col("street").isNotNull())
    counts = streets.groupBy("year", "ticket_count").agg(F.count("*").alias("streets"))
    above = Window.partitionBy("year").orderBy(F.desc("ticket_count")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("year", "ticket_count", (F.coalesce(F.sum("streets").over(above), F.lit(0)) + 1).alias("year_rank"))
    years_after = totals.select((F.col("year") + 1).alias("year"), F.lit(True).alias("has_past")).distinct()
    by_year = Window.partitionBy("street").orderBy("year")
    past = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("ticket_count").over(by_year))
    compared = streets.withColumn("past", F.coalesce(past, F.lit(0)))
    return compared.join(ranks, ["year", "ticket_count"]).join(years_after, "year", "left").select(
        "street",
        "year",
        "ticket_count",
        "total_fines_cad",
        F.when(F.col("has_past"), F.col("ticket_count") - F.col("past")).alias("ticket_change"),
        "year_rank",
    )


# ----- reference SQL (DuckDB) -------------------------------------------------------
# Over relations named `staged` and `fact` (see STAGED_TICKETS_SQL, FACT_TICKETS_SQL).
INFRACTION_CODE_HISTORY_SQL = """
SELECT infraction_code, min(month) AS valid_from,
  CAST(lead(min(month)) OVER (PARTITION BY infraction_code ORDER BY min(month)) - INTERVAL 1 DAY AS DATE) AS valid_to,
  any_value(pair).d AS infraction_description, any_value(pair).f AS standard_fine_amount,
  CAST(sum(tickets) AS BIGINT) AS ticket_count
FROM (
  SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY infraction_code ORDER BY month) AS period
  FROM (
    SELECT *, pair IS DISTINCT FROM lag(pair) OVER (PARTITION BY infraction_code ORDER BY month) AS changed
    FROM (
      SELECT infraction_code, month, sum(n) AS tickets,
        first({'d': infraction_description, 'f': set_fine_amount}
              ORDER BY n DESC, infraction_description NULLS LAST, set_fine_amount NULLS LAST) AS pair
      FROM (
        SELECT infraction_code, CAST(date_trunc('month', infraction_date) AS DATE) AS month,
          infraction_description, set_fine_amount, count(*) AS n
        FROM staged WHERE infraction_code IS NOT NULL GROUP BY ALL
      ) GROUP BY ALL
    )
  )
) GROUP BY infraction_code, period
"""

STREET_YEAR_TREND_SQL = r"""
SELECT street, year, ticket_count, total_fines_cad,
  CASE WHEN year - 1 IN (SELECT infraction_year FROM fact) THEN ticket_count - coalesce(
    (SELECT p.ticket_count FROM totals p WHERE p.street = t.street AND p.year = t.year - 1), 0) END AS ticket_change,
  rank() OVER (PARTITION BY year ORDER BY ticket_count DESC) AS year_rank
FROM totals t
"""
STREET_TOTALS_SQL = r"""
SELECT array_to_string(list_transform(
    CASE WHEN len(words) > 1 AND regexp_full_match(words[1], '[0-9]+') THEN words[2:] ELSE words END,
    lambda w: CASE w WHEN 'AV' THEN 'AVE' WHEN 'STREET' THEN 'ST' ELSE w END), ' ') AS street,
  infraction_year AS year, count(*) AS ticket_count, sum(set_fine_amount) AS total_fines_cad
FROM (SELECT *, regexp_split_to_array(location2, '[\s\x0b\x1c-\x1f\x{85}\p{Z}]+') AS words FROM fact WHERE location2 IS NOT NULL)
GROUP BY ALL
"""
