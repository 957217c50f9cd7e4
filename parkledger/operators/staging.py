"""Staging and enrichment: the two view layers between raw rows and the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkledger.functions import calendar as K
from parkledger.schemas import STAGED_COLUMNS


def _upper_trim_or_null(name: str):
    return F.nullif(F.upper(F.trim(F.col(name))), F.lit(""))


def stage_tickets(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw rows that have a date and a tag, with staging's light normalisation.

    Text is trimmed of spaces only (tabs stay), locations and province are
    upper-cased and NULL when blank, the time is padded and cut to four
    characters, an empty officer id becomes NULL. `keep` lists extra input
    columns carried in front.
    """
    keep = keep or []
    return raw.filter(F.col("date_of_infraction").isNotNull() & F.col("tag_number_masked").isNotNull()).select(
        *[F.col(k) for k in keep],
        F.col("tag_number_masked"),
        F.col("date_of_infraction").alias("infraction_date"),
        F.col("infraction_code"),
        F.trim(F.col("infraction_description")).alias("infraction_description"),
        F.col("set_fine_amount"),
        F.lpad(F.coalesce(F.col("time_of_infraction"), F.lit("0000")), 4, "0").alias("time_of_infraction"),
        _upper_trim_or_null("location1").alias("location1"),
        _upper_trim_or_null("location2").alias("location2"),
        F.nullif(F.col("officer_tag_number"), F.lit("")).alias("officer_tag_number"),
        _upper_trim_or_null("province").alias("province"),
    )


def enrichment_columns(year: bool = True) -> list:
    """Calendar, hour, bucket and weekend columns computed from a staged row; without the year if it is there already."""
    d = F.col("infraction_date")
    hour = K.infraction_hour(F.col("time_of_infraction"))
    return [
        *([F.year(d).alias("infraction_year")] if year else []),
        F.month(d).alias("infraction_month"),
        F.dayofmonth(d).alias("infraction_day"),
        K.day_of_week_num(d).alias("day_of_week_num"),
        K.day_of_week_name(d).alias("day_of_week_name"),
        F.weekofyear(d).alias("iso_week"),
        F.quarter(d).alias("infraction_quarter"),
        hour.alias("infraction_hour"),
        K.time_of_day_bucket(hour).alias("time_of_day_bucket"),
        K.is_weekend(d).alias("is_weekend"),
    ]


def enrich_tickets(staged: DataFrame) -> DataFrame:
    """Staged rows followed by their calendar and time-of-day attributes."""
    return staged.select(*[F.col(c) for c in STAGED_COLUMNS], *enrichment_columns())


# ----- reference SQL (DuckDB) -------------------------------------------------------
# Staging and enrichment over a relation named `raw` (see RAW_TICKETS_SQL).
STAGED_TICKETS_SQL = """
SELECT
  tag_number_masked,
  date_of_infraction AS infraction_date,
  infraction_code,
  trim(infraction_description) AS infraction_description,
  set_fine_amount,
  lpad(coalesce(time_of_infraction, '0000'), 4, '0') AS time_of_infraction,
  nullif(upper(trim(location1)), '') AS location1,
  nullif(upper(trim(location2)), '') AS location2,
  nullif(officer_tag_number, '') AS officer_tag_number,
  nullif(upper(trim(province)), '') AS province
FROM raw
WHERE date_of_infraction IS NOT NULL AND tag_number_masked IS NOT NULL
"""

ENRICHED_TICKETS_SQL = """
SELECT *,
  CASE WHEN infraction_hour IS NULL THEN NULL
       WHEN infraction_hour BETWEEN 6 AND 11 THEN 'Morning'
       WHEN infraction_hour BETWEEN 12 AND 17 THEN 'Afternoon'
       WHEN infraction_hour BETWEEN 18 AND 22 THEN 'Evening'
       ELSE 'Night' END AS time_of_day_bucket,
  dayofweek(infraction_date) IN (0, 6) AS is_weekend
FROM (
  SELECT *,
    CAST(year(infraction_date) AS INTEGER) AS infraction_year,
    CAST(month(infraction_date) AS INTEGER) AS infraction_month,
    CAST(day(infraction_date) AS INTEGER) AS infraction_day,
    CAST(dayofweek(infraction_date) AS INTEGER) AS day_of_week_num,
    dayname(infraction_date) AS day_of_week_name,
    CAST(weekofyear(infraction_date) AS INTEGER) AS iso_week,
    CAST(quarter(infraction_date) AS INTEGER) AS infraction_quarter,
    CASE WHEN regexp_full_match(time_of_infraction, '[0-9]{4}')
         THEN CAST(left(time_of_infraction, 2) AS INTEGER) END AS infraction_hour
  FROM staged
)
"""
