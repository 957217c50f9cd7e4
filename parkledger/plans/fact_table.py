"""Incremental maintenance of the year-partitioned fact table.

An incremental run takes the enriched rows dated on or after the fact's
latest date, deduplicates and keys them like a full build, and replaces the
fact rows that share their ticket_id. Only rows dated on or after the batch's first
date are rewritten: their new content is written first and then takes their place
in one step, so earlier rows and other years are never written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkledger.operators.fact import build_fact, incremental_slice, upsert_by_ticket_id
from parkledger.operators.raw import clean_rows, raw_rows
from parkledger.operators.staging import enrich_tickets, stage_tickets
from parkledger.plans import year_table as YT
from parkledger.plans.raw_table import RAW_TABLE_SCHEMA, append_rows, read_raw_table
from parkledger.plans.storage import path_exists, write_fact_partitions
from parkledger.schemas import FACT_COLUMNS, FACT_PARTITION, RAW_PARTITION


#: Where an incremental run keeps the raw rows it adds, below its own folder.
ADDED_ROWS = "/arrivals"


def fact_schema(spark: SparkSession) -> T.StructType:
    """The fact table's fixed schema, so that a table without rows can be read too."""
    return build_fact(stage_tickets(spark.createDataFrame([], RAW_TABLE_SCHEMA))).schema


def read_fact_table(spark: SparkSession, path: str) -> DataFrame:
    return YT.read_years(spark, path, fact_schema(spark), "infraction_date").select(*FACT_COLUMNS)


def high_water(fact: DataFrame) -> dt.date | None:
    """The fact's latest infraction_date, None when the fact is empty."""
    return fact.agg(F.max("infraction_date").alias("d")).first()["d"]


def enriched_since(raw: DataFrame, since: dt.date | None) -> DataFrame:
    """Enriched rows of a raw table dated on or after `since` (all when None).

    The year bound is applied to the raw table's partition column first, so
    older year partitions are pruned at the scan.
    """
    if since is not None:
        raw = raw.filter(F.col(RAW_PARTITION) >= F.lit(since.year))
    return incremental_slice(enrich_tickets(stage_tickets(raw)), since)


def keyed_batch(raw: DataFrame, since: dt.date | None) -> DataFrame:
    """An incremental run's batch: the slice deduplicated and keyed as in a full build."""
    if since is not None:
        raw = raw.filter(F.col(RAW_PARTITION) >= F.lit(since.year))
    staged = stage_tickets(raw)
    if since is not None:
        staged = staged.filter(F.col("infraction_date") >= F.lit(since))
    return build_fact(staged)


def upsert_batch(spark: SparkSession, fact_path: str, batch: DataFrame, stage_dir: str) -> list[int]:
    """Delete-and-insert `batch` into the fact by ticket_id, rewriting touched years from the batch's first date on.

    The batch is written first, then the new content (kept rows plus batch
    rows), which takes the place of the old. Returns the touched years.
    """
    return _upsert(spark, fact_path, batch, stage_dir)[0]


def _upsert(spark: SparkSession, fact_path: str, batch: DataFrame, stage_dir: str) -> tuple[list[int], dt.date | None]:
    """upsert_batch, also returning the batch's latest date (one aggregate gives both)."""
    batch_path = f"{stage_dir}/batch"
    write_fact_partitions(batch, batch_path, ranged=False)
    staged_batch = read_fact_table(spark, batch_path)
    summary = staged_batch.agg(
        F.collect_set(FACT_PARTITION).alias("years"),
        F.min("infraction_date").alias("oldest"),
        F.max("infraction_date").alias("newest"),
    ).first()
    touched = sorted(summary["years"])
    if not touched:
        return [], None
    _, current = split_years(read_fact_table(spark, fact_path), touched, summary["oldest"])
    replace_fact_rows(spark, fact_path, upsert_by_ticket_id(current, staged_batch), touched, f"{stage_dir}/partitions")
    return touched, summary["newest"]


def split_years(fact: DataFrame, years: list[int], oldest: dt.date) -> tuple[DataFrame, DataFrame]:
    """Fact rows of some years: those dated before `oldest`, and the others.

    A ticket's date is part of its key, so a batch whose first date is `oldest`
    cannot replace earlier rows. They need not meet the batch and stay as written.
    """
    rows = fact.filter(F.col(FACT_PARTITION).isin(years))
    return rows.filter(F.col("infraction_date") < F.lit(oldest)), rows.filter(F.col("infraction_date") >= F.lit(oldest))


def replace_fact_rows(spark: SparkSession, fact_path: str, content: DataFrame, years: list[int], stage: str) -> None:
    """Write the new content of some years, from a date on, to `stage` and put it in place; once only for each `stage`."""
    if stage in YT.changes(spark, fact_path):
        return
    write_fact_partitions(content, stage)
    put_in_place(spark, fact_path, stage, years)


def put_in_place(spark: SparkSession, fact_path: str, stage: str, years: list[int]) -> None:
    """Let the rows in `stage` take the place of all rows of these years dated on or after the first of them."""
    written = read_fact_table(spark, stage).agg(F.count("*").alias("rows"), F.min("infraction_date").alias("oldest")).first()
    YT.change_years(spark, fact_path, stage, written["rows"], replaced=years, since=written["oldest"])


def cleaned_arrivals(arrivals: DataFrame) -> DataFrame:
    """Arrival lines cleaned like source lines, shaped as raw table rows."""
    return raw_rows(clean_rows(arrivals))


def apply_batches(
    spark: SparkSession,
    raw_path: str,
    fact_path: str,
    arrivals: DataFrame,
    work_dir: str,
    batch_ids: list[int] | None = None,
) -> list[tuple[int, dt.date | None, list[int]]]:
    """Run one incremental fact build per delivered batch, strictly in batch order.

    Each batch is appended to the raw table; the fact's latest date D is taken
    at that moment; every enriched raw row dated on or after D is deduplicated,
    keyed and upserted. The latest date only grows (fact rows are never
    removed), so it is carried forward from the batch instead of re-scanning
    the fact. Returns (batch_id, D, touched years) per batch.
    """
    if batch_ids is None:
        batch_ids = sorted(r[0] for r in arrivals.select("batch_id").distinct().collect())
    since = high_water(read_fact_table(spark, fact_path))
    log = []
    for k in batch_ids:
        delivered = cleaned_arrivals(arrivals.filter(F.col("batch_id") == F.lit(k)))
        append_rows(spark, raw_path, delivered, f"{work_dir}/batch-{k}/delivered")
        raw = read_raw_table(spark, raw_path)
        batch = keyed_batch(raw, since)
        touched, newest = _upsert(spark, fact_path, batch, f"{work_dir}/batch-{k}")
        log.append((k, since, touched))
        if newest is not None and (since is None or newest > since):
            since = newest
    return log


def apply_new_arrivals(spark: SparkSession, raw_path: str, fact_path: str, arrivals: DataFrame, run_dir: str) -> int:
    """One incremental run over all arrivals that no earlier run has added. Returns how many those are.

    The new lines are kept in `run_dir` and their cleaned rows appended to the
    raw table. The table's list of changes thus also says which arrivals it has.
    Raw rows dated on or after the fact's latest date are then deduplicated,
    keyed and upserted. A run that stopped is finished by the next one; with
    nothing new and nothing to finish, both tables stay as they are.
    """
    added = [name.removesuffix(ADDED_ROWS) for name in YT.changes(spark, raw_path) if name.endswith(ADDED_ROWS)]
    if not path_exists(spark, f"{run_dir}/lines/_SUCCESS"):
        fresh = arrivals
        if added:
            known = spark.read.schema("arrival_id long").parquet(*[f"{run}/lines" for run in added])
            fresh = arrivals.join(known, "arrival_id", "left_anti").select(*arrivals.columns)
        fresh.write.mode("overwrite").parquet(f"{run_dir}/lines")
    lines = spark.read.schema(arrivals.schema).parquet(f"{run_dir}/lines")
    count = lines.count()
    finished = YT.changes(spark, fact_path)
    if not count and all(f"{run}/upsert/partitions" in finished for run in added):
        return 0
    since = high_water(read_fact_table(spark, fact_path))
    if count:
        append_rows(spark, raw_path, cleaned_arrivals(lines), f"{run_dir}{ADDED_ROWS}")
    upsert_batch(spark, fact_path, keyed_batch(read_raw_table(spark, raw_path), since), f"{run_dir}/upsert")
    return count


def staged_arrivals(arrivals: DataFrame) -> DataFrame:
    """Arrival lines cleaned and staged, with arrival id, batch and arrival time in front."""
    carried = ["arrival_id", "batch_id", "arrived_at"]
    return stage_tickets(clean_rows(arrivals, keep=carried), keep=carried)
