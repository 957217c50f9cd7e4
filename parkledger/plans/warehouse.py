"""Persisted tables built from one folder of source tables.

A Warehouse owns a folder below the shared storage root and materialises,
on first use, the layers the reports read: the raw table, the fact table,
the two dimensions, the monthly rollup and top streets. Later reads hit the
written Parquet, so every report starts from a short lineage and a scan
with partition pruning instead of re-running the whole cleaning chain.

Within one Spark application the tables of a source folder are materialised
once and shared. When its ticket tables have changed, they are built anew.
"""

from __future__ import annotations

import logging
import os
import threading

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parkledger.operators import dims as D
from parkledger.operators.fact import build_fact
from parkledger.operators.history import infraction_code_history, street_years, ticket_history
from parkledger.operators.raw import dated_rows, raw_rows, typed_rows
from parkledger.operators.rollup import monthly_rollup, monthly_rollup_by_code
from parkledger.operators.staging import enrich_tickets, stage_tickets
from parkledger.plans.fact_table import read_fact_table, staged_arrivals
from parkledger.plans.raw_table import read_raw_table
from parkledger.plans.storage import file_state, spread, write_fact_partitions, write_raw_partitions, write_table
from parkledger.plans.year_table import start_from
from parkledger.schemas import MONTHLY_COLUMNS, RAW_COLUMNS
from parkledger.session import apply_runtime_conf, new_folder
from parkledger.sources.tables import ticket_arrivals, ticket_rows

LOG = logging.getLogger(__name__)
_LOCK = threading.RLock()
_SHARED: dict[tuple[str, str], tuple[list[str], "Warehouse"]] = {}
#: Source tables that the shared tables are built from.
_SOURCES = ["ticket_rows", "ticket_arrivals"]


class Warehouse:
    """Tables derived from the source tables in `source_dir`, stored under `root`."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str):
        self.spark = spark
        self.source_dir = source_dir
        self.root = root.rstrip("/")
        self._built: set[str] = set()
        self._schemas: dict[str, StructType] = {}
        self.load_report: dict = {}

    # ----- layout -------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # ----- raw ----------------------------------------------------------
    def raw(self) -> DataFrame:
        """The typed raw table, written once from all source lines."""
        if "raw" not in self._built:
            lines = ticket_rows(self.spark, self.source_dir)
            self.load_report = load_raw_table(lines, self.path("raw_tickets"))
            self._built.add("raw")
        return read_raw_table(self.spark, self.path("raw_tickets")).select(*RAW_COLUMNS, "year")

    def staged(self) -> DataFrame:
        return stage_tickets(self.raw())

    def enriched(self) -> DataFrame:
        return enrich_tickets(self.staged())

    # ----- fact ---------------------------------------------------------
    def fact(self) -> DataFrame:
        if "fact" not in self._built:
            write_fact_partitions(build_fact(self.staged()), self.path("fct_parking_tickets"), ranged=False)
            self._built.add("fact")
        return read_fact_table(self.spark, self.path("fct_parking_tickets"))

    # ----- generic materialisation ---------------------------------------
    def is_built(self, name: str) -> bool:
        return name in self._built

    def mark_built(self, name: str) -> None:
        self._built.add(name)

    def forget(self, *names: str) -> None:
        """Rebuild these tables on their next use."""
        for name in names:
            self._built.discard(name)

    def materialize(self, name: str, write) -> str:
        """Run `write(path)` once for table `name`; return the table's path."""
        path = self.path(name)
        if name not in self._built:
            write(path)
            self._built.add(name)
        return path

    # ----- marts --------------------------------------------------------
    def _mart(self, name: str, build, order_by: list[str] | None = None, partition_by=None) -> DataFrame:
        def write(path: str) -> None:
            df = build()
            self._schemas[name] = df.schema
            if order_by:
                df = df.orderBy(*order_by)
            write_table(df, path, partition_by=partition_by)

        path = self.materialize(name, write)
        # A partitioned table without rows has no file to read the schema from.
        reader = self.spark.read.schema(self._schemas[name]) if name in self._schemas else self.spark.read
        return reader.parquet(path)

    def code_variants(self) -> DataFrame:
        return self._mart("code_variants", lambda: D.code_variants_with_dates(self.staged()))

    def dim_infraction_codes(self) -> DataFrame:
        def build():
            return D.dim_infraction_codes_from_variants(self.code_variants())

        df = self._mart("dim_infraction_codes", build, order_by=["infraction_code_id"])
        return df.select(*D.DIM_CODE_COLUMNS)

    def infraction_code_history(self) -> DataFrame:
        return self._mart("infraction_code_history", lambda: infraction_code_history(self.staged()), order_by=["infraction_code", "valid_from"])

    def street_years(self) -> DataFrame:
        return self._mart("street_years", lambda: street_years(self.fact()))

    def ticket_history(self) -> DataFrame:
        def build():
            return ticket_history(self.fact(), staged_arrivals(ticket_arrivals(self.spark, self.source_dir)))

        return self._mart("ticket_history", build)

    def dim_locations(self) -> DataFrame:
        df = self._mart("dim_locations", lambda: D.dim_locations(self.staged()), order_by=["location_key"])
        return df.select(*D.DIM_LOCATION_COLUMNS)

    def top_streets(self) -> DataFrame:
        return self._mart("rpt_top_streets", lambda: D.top_streets(self.dim_locations()))

    def monthly(self) -> DataFrame:
        def build():
            return monthly_rollup(self.fact())

        df = self._mart("rpt_tickets_monthly", build, order_by=["year", "month"], partition_by=["year"])
        return df.select(*MONTHLY_COLUMNS)

    def monthly_by_code(self) -> DataFrame:
        def build():
            return monthly_rollup_by_code(self.fact(), self.dim_infraction_codes())

        df = self._mart("rpt_tickets_monthly_by_code", build, order_by=["year", "month", "infraction_code"], partition_by=["year"])
        return df.select("year", *[c for c in df.columns if c != "year"])


def load_raw_table(lines: DataFrame, path: str, mode: str = "overwrite") -> dict:
    """Clean source lines into the raw table at `path`; report lines and undated drops.

    The counts ride along the write as observed metrics, so reporting them
    costs no second pass over the source.
    """
    obs = Observation("raw_load")
    typed = typed_rows(spread(lines)).observe(
        obs,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("date_of_infraction").isNull()).alias("dropped_undated"),
    )
    write_raw_partitions(raw_rows(dated_rows(typed)), path, mode=mode)
    report = dict(obs.get)
    if report.get("dropped_undated"):
        LOG.warning("raw load dropped %d of %d lines with an unparseable date", report["dropped_undated"], report["lines"])
    return report


def shared_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The application's warehouse for a source folder, created on first use and again when its tickets have changed.

    DataFrames read from the earlier warehouse stay valid, since its files stay.
    """
    apply_runtime_conf(spark)
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir) if "://" not in source_dir else source_dir)
    state = [file_state(spark, f"{source_dir.rstrip('/')}/{name}.parquet") for name in _SOURCES]
    with _LOCK:
        if key not in _SHARED or _SHARED[key][0] != state:
            _SHARED[key] = state, Warehouse(spark, source_dir, new_folder(spark, "warehouse"))
        return _SHARED[key][1]


def fresh_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """A warehouse of its own without tables, for jobs that build them all."""
    apply_runtime_conf(spark)
    return Warehouse(spark, source_dir, new_folder(spark, "warehouse"))


def private_warehouse(spark: SparkSession, source_dir: str, *tables: str) -> Warehouse:
    """A warehouse that starts with the raw table and the fact as loaded, for jobs that change them.

    It refers to the written rows, so nothing is copied. `tables` limits it to
    "raw" or "fact".
    """
    shared, private = shared_warehouse(spark, source_dir), fresh_warehouse(spark, source_dir)
    for table, name in {"raw": "raw_tickets", "fact": "fct_parking_tickets"}.items():
        if table in (tables or ("raw", "fact")):
            getattr(shared, table)()
            start_from(spark, shared.path(name), private.path(name))
            private.mark_built(table)
    return private
