"""Deduplication, keys, incremental slices and keyed upserts of the fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkledger.functions.keys import ticket_id
from parkledger.operators.staging import enrichment_columns
from parkledger.schemas import FACT_COLUMNS, FACT_PARTITION, SURVIVOR_ORDER, TICKET_KEY


#: The ticket key as the fact is laid out: by date, and a busy date by the rest.
KEY_RANGES = ["infraction_date", "tag_number_masked", "time_of_infraction", "location2", "infraction_code"]


def _survivor_rank():
    """Sort key of a row within its ticket: each order column ascending, NULLs last."""
    fields = []
    for c in SURVIVOR_ORDER:
        fields.append(F.col(c).isNull().alias(f"{c}_is_null"))
        fields.append(F.col(c).alias(c))
    return F.struct(*fields)


def _survivors(staged: DataFrame, *order: Column | str) -> DataFrame:
    """The first row of each ticket key in survivor order; within a task, tickets lie in the given order.

    Expressed as a grouped minimum rather than a window. Rows are dealt out by
    ranges of the key, dates first: the grouping needs no other shuffle. The
    survivor order covers every non-key column, so rows it cannot tell apart are
    identical. `order` names key columns or what follows from the key.
    """
    best = F.min(_survivor_rank()).alias("best")
    named = [c for c in order if isinstance(c, str)]
    groups = staged.repartitionByRange(*KEY_RANGES).groupBy(*order, *[c for c in TICKET_KEY if c not in named])
    found = groups.agg(best)
    return found.select(*[c for c in found.columns if c != "best"], *[F.col(f"best.{c}").alias(c) for c in SURVIVOR_ORDER])


def dedup_tickets(staged: DataFrame) -> DataFrame:
    """One staged row per ticket key: the first in survivor order."""
    return _survivors(staged).select(*TICKET_KEY, *SURVIVOR_ORDER)


def build_fact(staged: DataFrame) -> DataFrame:
    """Deduplicate, enrich and key staged rows into fact rows.

    The grouping sorts tickets by year, date and id, which is the order in which
    the fact is written, so its rows are sorted once. Other attributes depend
    only on the date and time and are added to the survivors alone.
    """
    year = F.year("infraction_date").alias(FACT_PARTITION)
    survivors = _survivors(staged, year, "infraction_date", ticket_id().alias("ticket_id"))
    return survivors.select("*", *enrichment_columns(year=False)).select(*FACT_COLUMNS)


def incremental_slice(enriched: DataFrame, high_water) -> DataFrame:
    """Enriched rows dated on or after the high-water date; all rows when it is None.

    `high_water` is a Python date read from a one-row aggregate, so the filter
    becomes a literal that reaches the scan and prunes year partitions.
    """
    if high_water is None:
        return enriched
    return enriched.filter(
        (F.col("infraction_year") >= F.lit(high_water.year)) & (F.col("infraction_date") >= F.lit(high_water))
    )


def upsert_by_ticket_id(fact: DataFrame, batch: DataFrame) -> DataFrame:
    """Fact rows whose ticket_id is not in the batch, plus every batch row."""
    kept = fact.join(batch.select("ticket_id").distinct(), "ticket_id", "left_anti")
    return kept.select(*FACT_COLUMNS).unionByName(batch.select(*FACT_COLUMNS))


#: Fields of a ticket that a later publication may change.
CORRECTED_FIELDS = ["infraction_description", "set_fine_amount", "location1", "officer_tag_number", "province"]


def fact_drift(full: DataFrame, kept: DataFrame) -> DataFrame:
    """Per year of the full fact, how the `kept` one differs: missing tickets and tickets with other fields.

    `full` holds the staged rows that the full fact is built from, or that fact.
    One grouping by key finds each ticket's survivor among them and puts the kept
    version beside it, so the full fact is never written or shuffled by itself.
    NULLs in keys and fields are equal.
    """

    def side(rows: DataFrame, name: str, other: str) -> DataFrame:
        version = _survivor_rank()
        return rows.select(*TICKET_KEY, version.alias(name), F.when(F.lit(False), version).alias(other))

    both = side(full, "now", "before").unionByName(side(kept, "before", "now")).repartitionByRange(*KEY_RANGES)
    tickets = both.groupBy(*TICKET_KEY).agg(F.min("now").alias("now"), F.min("before").alias("before"))
    in_full, in_kept = F.col("now").isNotNull(), F.col("before").isNotNull()
    years = tickets.groupBy(F.year("infraction_date").alias("infraction_year")).agg(
        F.count_if(in_full).alias("full_rows"),
        F.count_if(in_kept).alias("kept_rows"),
        F.count_if(in_full & ~in_kept).alias("missing_rows"),
        F.count_if(in_full & in_kept & ~F.col("now").eqNullSafe(F.col("before"))).alias("changed_rows"),
    )
    return years.filter("full_rows > 0")


# ----- reference SQL (DuckDB) -------------------------------------------------------
# Deduplication and keys over a relation named `enriched` (see ENRICHED_TICKETS_SQL).
FACT_TICKETS_SQL = """
SELECT
  md5(concat_ws('-',
      coalesce(tag_number_masked, '_dbt_utils_surrogate_key_null_'),
      coalesce(CAST(infraction_date AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
      coalesce(time_of_infraction, '_dbt_utils_surrogate_key_null_'),
      CAST(coalesce(infraction_code, 0) AS VARCHAR),
      coalesce(location2, '_dbt_utils_surrogate_key_null_'))) AS ticket_id,
  * EXCLUDE (rn)
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY tag_number_masked, infraction_date, time_of_infraction, infraction_code, location2
    ORDER BY infraction_description ASC NULLS LAST, set_fine_amount ASC NULLS LAST,
             location1 ASC NULLS LAST, officer_tag_number ASC NULLS LAST, province ASC NULLS LAST) AS rn
  FROM enriched
) WHERE rn = 1
"""
