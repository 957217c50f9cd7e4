"""Structured Streaming jobs over delivered delta lines.

All three jobs read the arrival files as a file stream and do their work in
foreachBatch. Each micro-batch writes its output under a folder named by its
epoch with overwrite, and every merge it performs is idempotent (a survivor
is a minimum, so merging the same rows twice changes nothing). A micro-batch
that is replayed after a crash therefore rewrites exactly what it wrote
before, and the stream checkpoint, kept in the shared state folder, decides
which files are still to come: no arrival is lost or counted twice.

Final results are batch reads over the written epochs, so micro-batch sizes
and boundaries never change them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkledger.operators.fact import build_fact
from parkledger.plans.fact_table import high_water, put_in_place, read_fact_table, split_years, staged_arrivals
from parkledger.plans.storage import path_exists, read_marker, write_fact_partitions, write_marker
from parkledger.plans.year_table import year_folders
from parkledger.schemas import FACT_PARTITION, MONEY_SUM_TYPE, SOURCE_FIELDS, STAGED_COLUMNS, TICKET_KEY

ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("arrival_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in SOURCE_FIELDS]
)

BatchHook = Callable[[int, str], None]


def arrival_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Arrival files under `path` (a folder or a glob) as a stream, oldest files first."""
    reader = spark.readStream.schema(ARRIVAL_SCHEMA).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


#: Marks a stream that began on a fact without rows.
NO_DATE = "none"


def _epoch_path(root: str, epoch: int) -> str:
    return f"{root}/epoch={epoch}"


# ----- arrivals into the fact ---------------------------------------------------------
class ArrivalFactStream:
    """Keep a fact table current from the arrival stream.

    D0, the fact's latest date when the stream first starts, is pinned in the
    state folder and reused on every restart. Staged arrivals dated on or
    after D0 are merged into the fact per micro-batch: for every key they
    carry, the survivor among the fact row and the new rows wins. Earlier
    arrivals go to the late table instead.
    """

    def __init__(self, spark: SparkSession, fact_path: str, state_dir: str, on_batch: BatchHook | None = None):
        self.spark = spark
        self.fact_path = fact_path
        self.state_dir = state_dir.rstrip("/")
        self.on_batch = on_batch or (lambda epoch, step: None)
        self.high_water = self._pin_high_water()

    @property
    def late_path(self) -> str:
        return f"{self.state_dir}/late_arrivals"

    def _pin_high_water(self) -> dt.date | None:
        marker = f"{self.state_dir}/high_water"
        pinned = read_marker(self.spark, marker)
        if pinned is not None:
            return None if pinned == NO_DATE else dt.date.fromisoformat(pinned)
        d0 = high_water(read_fact_table(self.spark, self.fact_path))
        write_marker(self.spark, marker, d0.isoformat() if d0 else NO_DATE)
        return d0

    def process(self, batch: DataFrame, epoch: int) -> None:
        staged = staged_arrivals(batch)
        d0 = self.high_water
        late = staged.filter(F.col("infraction_date") < F.lit(d0)) if d0 else staged.limit(0)
        late.write.mode("overwrite").parquet(_epoch_path(self.late_path, epoch))
        self.on_batch(epoch, "late_written")
        fresh = staged.filter(F.col("infraction_date") >= F.lit(d0)) if d0 else staged
        merge_into_fact(self.spark, self.fact_path, fresh, f"{self.state_dir}/merge/epoch-{epoch}", self.on_batch, epoch)
        self.on_batch(epoch, "merged")

    def run(self, source_path: str, files_per_trigger: int | None = None) -> None:
        stream = arrival_stream(self.spark, source_path, files_per_trigger)
        _run(stream, self.process, f"{self.state_dir}/checkpoint")

    def late_arrivals(self) -> DataFrame:
        cols = ["arrival_id", "batch_id", "arrived_at", *STAGED_COLUMNS]
        none = staged_arrivals(self.spark.createDataFrame([], ARRIVAL_SCHEMA)).select(*cols)
        if not path_exists(self.spark, self.late_path):
            return none
        return self.spark.read.schema(none.schema).parquet(self.late_path)


def merge_into_fact(
    spark: SparkSession,
    fact_path: str,
    staged: DataFrame,
    stage_dir: str,
    on_batch: BatchHook | None = None,
    epoch: int = 0,
) -> list[int]:
    """Merge staged rows into the fact by ticket key; rewrite only the touched years, from the first staged date on.

    The staged rows are written first, then the new content (rows of keys the
    batch does not carry pass through; for the keys it does, the survivor among
    old and new rows), which then takes the place of the old. A merge that the
    fact has already is not repeated.
    """
    notify = on_batch or (lambda e, step: None)
    content_path = f"{stage_dir}/partitions"
    if path_exists(spark, f"{content_path}/_SUCCESS"):
        touched = sorted(year_folders(spark, content_path))
        put_in_place(spark, fact_path, content_path, touched)
        return touched
    rows_path = f"{stage_dir}/rows"
    dated = staged.select(*STAGED_COLUMNS).withColumn(FACT_PARTITION, F.year("infraction_date"))
    dated.write.mode("overwrite").partitionBy(FACT_PARTITION).parquet(rows_path)
    rows = spark.read.schema(dated.schema).parquet(rows_path)
    found = rows.agg(F.collect_set(FACT_PARTITION).alias("years"), F.min("infraction_date").alias("oldest")).first()
    touched = sorted(found["years"])
    if not touched:
        return []
    _, current = split_years(read_fact_table(spark, fact_path), touched, found["oldest"])
    keys = rows.select(*TICKET_KEY).distinct()
    same_key = reduce(lambda a, b: a & b, [current[k].eqNullSafe(keys[k]) for k in TICKET_KEY])
    # Only keys the batch carries are decided again; every other row passes through.
    untouched = current.join(keys, same_key, "left_anti")
    contested = current.join(keys, same_key, "left_semi").select(*STAGED_COLUMNS)
    decided = build_fact(contested.unionByName(rows.select(*STAGED_COLUMNS)))
    merged = untouched.select(*decided.columns).unionByName(decided)
    write_fact_partitions(merged, content_path)
    notify(epoch, "staged")
    put_in_place(spark, fact_path, content_path, touched)
    return touched


# ----- monthly arrival counts -----------------------------------------------------------
class ArrivalMonthlyStream:
    """Running monthly counts of staged arrivals: rows, distinct ticket keys, fines."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")

    def process(self, batch: DataFrame, epoch: int) -> None:
        staged = staged_arrivals(batch)
        partial = staged.groupBy(
            F.year("infraction_date").alias("year"), F.month("infraction_date").alias("month"), *TICKET_KEY
        ).agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("set_fine_amount").alias("fines"),
            F.count("set_fine_amount").alias("fined"),
        )
        partial.write.mode("overwrite").parquet(_epoch_path(f"{self.state_dir}/partials", epoch))

    def run(self, source_path: str, files_per_trigger: int | None = None) -> None:
        _run(arrival_stream(self.spark, source_path, files_per_trigger), self.process, f"{self.state_dir}/checkpoint")

    def result(self) -> DataFrame:
        partials = self.spark.read.parquet(f"{self.state_dir}/partials")
        per_key = partials.groupBy("year", "month", *TICKET_KEY).agg(
            F.sum("rows").alias("rows"), F.sum("fines").alias("fines"), F.sum("fined").alias("fined")
        )
        return per_key.groupBy("year", "month").agg(
            F.sum("rows").cast("bigint").alias("arrival_rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_tickets"),
            F.when(F.sum("fined") > 0, F.sum("fines")).cast(MONEY_SUM_TYPE).alias("fines_cad"),
        ).select(F.col("year").cast("int"), F.col("month").cast("int"), "arrival_rows", "distinct_tickets", "fines_cad")


# ----- first delivery of each line ------------------------------------------------------------
class ArrivalDedupStream:
    """Each distinct delivered line (ten fields as sent) with its earliest arrival."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")

    @staticmethod
    def _earliest(df: DataFrame) -> DataFrame:
        first = F.min(F.struct("arrived_at", "arrival_id", "batch_id")).alias("first")
        return df.groupBy(*SOURCE_FIELDS).agg(first)

    def process(self, batch: DataFrame, epoch: int) -> None:
        partial = self._earliest(batch).select(
            *SOURCE_FIELDS, "first.arrived_at", "first.arrival_id", "first.batch_id"
        )
        partial.write.mode("overwrite").parquet(_epoch_path(f"{self.state_dir}/firsts", epoch))

    def run(self, source_path: str, files_per_trigger: int | None = None) -> None:
        _run(arrival_stream(self.spark, source_path, files_per_trigger), self.process, f"{self.state_dir}/checkpoint")

    def result(self) -> DataFrame:
        firsts = self.spark.read.parquet(f"{self.state_dir}/firsts")
        return self._earliest(firsts).select(
            F.col("first.arrival_id").alias("arrival_id"),
            F.col("first.batch_id").alias("batch_id"),
            F.col("first.arrived_at").alias("arrived_at"),
            *SOURCE_FIELDS,
        )
