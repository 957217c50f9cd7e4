"""Streaming jobs over the delta arrivals of a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkledger.plans.fact_table import read_fact_table
from parkledger.plans.warehouse import private_warehouse
from parkledger.session import new_folder
from parkledger.streaming.arrivals import ArrivalDedupStream, ArrivalFactStream, ArrivalMonthlyStream


def arrivals_path(source_dir: str) -> str:
    """The arrival table's files as a stream source (a glob over the table's file)."""
    return f"{source_dir.rstrip('/')}/ticket_arrivals*.parquet"


def private_fact(spark: SparkSession, source_dir: str) -> str:
    """The full-refresh fact as a table of its own, for a stream to keep current."""
    return private_warehouse(spark, source_dir).path("fct_parking_tickets")


def stream_arrivals_into_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after the arrival stream has upserted every arrival dated on or after D0."""
    fact_path = private_fact(spark, source_dir)
    ArrivalFactStream(spark, fact_path, new_folder(spark, "arrival-stream")).run(arrivals_path(source_dir))
    return read_fact_table(spark, fact_path)


def stream_arrival_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly arrival rows, distinct tickets and fines kept by a streaming job."""
    job = ArrivalMonthlyStream(spark, new_folder(spark, "arrival-monthly"))
    job.run(arrivals_path(source_dir))
    return job.result()


def stream_dedup_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each delivered line once, as its earliest arrival."""
    job = ArrivalDedupStream(spark, new_folder(spark, "arrival-dedup"))
    job.run(arrivals_path(source_dir))
    return job.result()
