"""Incremental fact jobs over a folder of source tables and its delta arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkledger.operators.fact import fact_drift
from parkledger.plans import fact_table as FT
from parkledger.plans import raw_table as RT
from parkledger.plans.warehouse import private_warehouse, shared_warehouse
from parkledger.schemas import STAGED_COLUMNS
from parkledger.session import new_folder
from parkledger.sources.tables import ticket_arrivals


def _raw_with_first_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loaded raw rows plus delta batch 1 cleaned alike, read side by side (nothing copied)."""
    shared = shared_warehouse(spark, source_dir)
    shared.raw()
    first = ticket_arrivals(spark, source_dir).filter(F.col("batch_id") == 1)
    return RT.read_raw_table(spark, shared.path("raw_tickets")).unionByName(FT.cleaned_arrivals(first))


def incremental_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched rows an incremental run reprocesses: dated on or after the fact's latest date."""
    fact = shared_warehouse(spark, source_dir).fact()
    since = FT.high_water(fact)
    return FT.enriched_since(_raw_with_first_batch(spark, source_dir), since)


def fact_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after one delete-and-insert of the keyed incremental slice (batch 1)."""
    fact_path = private_warehouse(spark, source_dir, "fact").path("fct_parking_tickets")
    since = FT.high_water(FT.read_fact_table(spark, fact_path))
    batch = FT.keyed_batch(_raw_with_first_batch(spark, source_dir), since)
    FT.upsert_batch(spark, fact_path, batch, new_folder(spark, "upsert"))
    return FT.read_fact_table(spark, fact_path)


def apply_arrivals_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after applying every delta batch in order as an incremental run."""
    private = private_warehouse(spark, source_dir)
    raw_path, fact_path = private.path("raw_tickets"), private.path("fct_parking_tickets")
    FT.apply_batches(spark, raw_path, fact_path, ticket_arrivals(spark, source_dir), new_folder(spark, "batches"))
    return FT.read_fact_table(spark, fact_path)


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged arrivals dated before the fact's latest date; they wait for a full refresh."""
    since = FT.high_water(shared_warehouse(spark, source_dir).fact())
    staged = FT.staged_arrivals(ticket_arrivals(spark, source_dir))
    late = staged if since is None else staged.filter(F.col("infraction_date") < F.lit(since))
    if since is None:
        late = late.limit(0)
    return late.select("arrival_id", "batch_id", "arrived_at", *STAGED_COLUMNS)


def full_refresh_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, what a full refresh would change in the fact that incremental runs keep."""
    kept = private_warehouse(spark, source_dir)
    raw_path, fact_path = kept.path("raw_tickets"), kept.path("fct_parking_tickets")
    FT.apply_new_arrivals(spark, raw_path, fact_path, ticket_arrivals(spark, source_dir), new_folder(spark, "incremental-run"))
    return fact_drift(kept.staged(), kept.fact())
