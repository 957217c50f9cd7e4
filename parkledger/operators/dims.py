"""Infraction-code and location dimensions, and the top-streets report.

Both dimensions read staged rows, before deduplication, so their counts can
exceed the fact's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkledger.functions.keys import infraction_code_id, location_key

DIM_CODE_COLUMNS = [
    "infraction_code_id",
    "infraction_code",
    "infraction_description",
    "standard_fine_amount",
    "total_tickets",
    "first_seen_date",
    "last_seen_date",
]
DIM_LOCATION_COLUMNS = ["location_key", "location1", "location2", "location_display", "ticket_count"]


def code_variants_with_dates(staged: DataFrame) -> DataFrame:
    """Per (code, description, fine) among rows with a code: count, first and last date.

    Carrying the dates lets the code's lifetime figures come from this one
    aggregate instead of a second scan of the staged rows.
    """
    return (
        staged.filter(F.col("infraction_code").isNotNull())
        .groupBy("infraction_code", "infraction_description", "set_fine_amount")
        .agg(
            F.count(F.lit(1)).alias("occurrence_count"),
            F.min("infraction_date").alias("first_seen_date"),
            F.max("infraction_date").alias("last_seen_date"),
        )
    )


def code_variants(variants: DataFrame) -> DataFrame:
    return variants.select("infraction_code", "infraction_description", "set_fine_amount", "occurrence_count")


def code_lifetime(variants: DataFrame) -> DataFrame:
    """Per code: all its tickets and its first and last date."""
    return variants.groupBy("infraction_code").agg(
        F.sum("occurrence_count").alias("total_tickets"),
        F.min("first_seen_date").alias("first_seen_date"),
        F.max("last_seen_date").alias("last_seen_date"),
    )


def variant_rank():
    """Smallest is best: most rows, then smaller description, then smaller fine, NULLs last."""
    return F.struct(
        (-F.col("occurrence_count")).alias("neg_count"),
        F.col("infraction_description").isNull().alias("desc_is_null"),
        F.col("infraction_description").alias("infraction_description"),
        F.col("set_fine_amount").isNull().alias("fine_is_null"),
        F.col("set_fine_amount").alias("set_fine_amount"),
    )


def top_variant_per_code(variants: DataFrame) -> DataFrame:
    """The most frequent (description, fine) pair per code, chosen as one pair."""
    best = variants.groupBy("infraction_code").agg(F.min(variant_rank()).alias("best"))
    return best.select(
        "infraction_code",
        F.col("best.infraction_description").alias("infraction_description"),
        F.col("best.set_fine_amount").alias("standard_fine_amount"),
    )


def dim_infraction_codes_from_variants(variants: DataFrame) -> DataFrame:
    """Each code's standard variant together with its lifetime figures.

    The variant pick and the lifetime sums group by the same code, so one
    aggregate over the variants yields both halves of the dimension.
    """
    agg = variants.groupBy("infraction_code").agg(
        F.min(variant_rank()).alias("best"),
        F.sum("occurrence_count").alias("total_tickets"),
        F.min("first_seen_date").alias("first_seen_date"),
        F.max("last_seen_date").alias("last_seen_date"),
    )
    return agg.select(
        infraction_code_id().alias("infraction_code_id"),
        "infraction_code",
        F.col("best.infraction_description").alias("infraction_description"),
        F.col("best.set_fine_amount").alias("standard_fine_amount"),
        "total_tickets",
        "first_seen_date",
        "last_seen_date",
    )


def location_display() -> Column:
    """Label of a location: its qualifier, and its address if it has one."""
    has_address = F.col("location2").isNotNull() & (F.col("location2") != "")
    return F.when(has_address, F.concat(F.col("location1"), F.lit(" at "), F.col("location2"))).otherwise(F.col("location1"))


def with_dimensions(fact: DataFrame, codes: DataFrame) -> DataFrame:
    """Fact rows with the columns of their code and location dimension rows.

    The location dimension holds every location that has a qualifier, and its
    key and label follow from the location alone. They are therefore computed
    in place, and the fact is not shuffled to meet its largest dimension.
    """
    standard = codes.select(
        "infraction_code",
        "infraction_code_id",
        F.col("infraction_description").alias("standard_description"),
        "standard_fine_amount",
    )
    located = F.col("location1").isNotNull()
    return fact.join(standard, "infraction_code", "left").select(
        *[F.col(c) for c in fact.columns],
        "infraction_code_id",
        "standard_description",
        "standard_fine_amount",
        F.when(located, location_key()).alias("location_key"),
        F.when(located, location_display()).alias("location_display"),
    )


def dim_locations(staged: DataFrame) -> DataFrame:
    """Ticket counts per (qualifier, address) with a key and a display label."""
    counts = (
        staged.filter(F.col("location1").isNotNull())
        .groupBy("location1", "location2")
        .agg(F.count(F.lit(1)).alias("ticket_count"))
    )
    return counts.select(
        location_key().alias("location_key"),
        "location1",
        "location2",
        location_display().alias("location_display"),
        "ticket_count",
    )


def street_totals(locations: DataFrame) -> DataFrame:
    """Tickets per non-empty address, summed across qualifiers."""
    return (
        locations.filter(F.col("location2").isNotNull() & (F.col("location2") != ""))
        .groupBy(F.col("location2").alias("street_address"))
        .agg(F.sum("ticket_count").alias("ticket_count"))
    )


def top_streets(locations: DataFrame, n: int = 100) -> DataFrame:
    """The n addresses with most tickets; ties to the smaller address."""
    return street_totals(locations).orderBy(F.desc("ticket_count"), F.asc("street_address")).limit(n)


# ----- reference SQL (DuckDB) -------------------------------------------------------
# Over a relation named `staged` (see STAGED_TICKETS_SQL).
CODE_VARIANTS_SQL = """
SELECT infraction_code, infraction_description, set_fine_amount, count(*) AS occurrence_count
FROM staged WHERE infraction_code IS NOT NULL
GROUP BY 1, 2, 3
"""

DIM_INFRACTION_CODES_SQL = """
SELECT md5(CAST(v.infraction_code AS VARCHAR)) AS infraction_code_id,
       v.infraction_code, v.infraction_description, v.set_fine_amount AS standard_fine_amount,
       CAST(c.total_tickets AS BIGINT) AS total_tickets, c.first_seen_date, c.last_seen_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY infraction_code
      ORDER BY occurrence_count DESC, infraction_description ASC NULLS LAST, set_fine_amount ASC NULLS LAST) AS rn
  FROM (SELECT infraction_code, infraction_description, set_fine_amount, count(*) AS occurrence_count
        FROM staged WHERE infraction_code IS NOT NULL GROUP BY 1, 2, 3)
) v
JOIN (
  SELECT infraction_code, count(*) AS total_tickets, min(infraction_date) AS first_seen_date,
         max(infraction_date) AS last_seen_date
  FROM staged WHERE infraction_code IS NOT NULL GROUP BY 1
) c ON v.infraction_code = c.infraction_code
WHERE v.rn = 1
"""

DIM_LOCATIONS_SQL = """
SELECT md5(concat_ws('-', location1, coalesce(location2, ''))) AS location_key,
       location1, location2,
       CASE WHEN location2 IS NOT NULL AND location2 <> '' THEN location1 || ' at ' || location2
            ELSE location1 END AS location_display,
       CAST(count(*) AS BIGINT) AS ticket_count
FROM staged WHERE location1 IS NOT NULL
GROUP BY location1, location2
"""

# Over a relation named `locations` (see DIM_LOCATIONS_SQL).
TOP_STREETS_SQL = """
SELECT location2 AS street_address, CAST(sum(ticket_count) AS BIGINT) AS ticket_count
FROM locations WHERE location2 IS NOT NULL AND location2 <> ''
GROUP BY 1 ORDER BY ticket_count DESC, street_address ASC LIMIT 100
"""

# Over relations named `fact`, `codes` and `locations`.
FACT_WITH_DIMENSIONS_SQL = """
SELECT f.*, c.infraction_code_id, c.infraction_description AS standard_description, c.standard_fine_amount,
       l.location_key, l.location_display
FROM fact f
LEFT JOIN codes c ON f.infraction_code = c.infraction_code
LEFT JOIN locations l ON f.location1 = l.location1 AND f.location2 IS NOT DISTINCT FROM l.location2
"""
