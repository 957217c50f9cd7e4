"""Marts rebuild, extract export and the whole monthly refresh run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkledger.operators import quality as Q
from parkledger.operators import reports as R
from parkledger.plans.fact_table import apply_new_arrivals
from parkledger.plans.warehouse import Warehouse, fresh_warehouse, private_warehouse, shared_warehouse
from parkledger.schemas import BUCKETS
from parkledger.session import new_folder
from parkledger.sources import extracts as X
from parkledger.sources.tables import ticket_arrivals

MART_TABLES = ["dim_infraction_codes", "dim_locations", "monthly_rollup", "top_streets"]


def extract_frames(wh: Warehouse) -> dict[str, DataFrame]:
    """The ten report extracts, with any further columns that their order needs."""
    monthly = wh.monthly()
    codes = wh.dim_infraction_codes()
    fact = wh.fact()
    return {
        "kpi_summary": R.kpi_summary(monthly, codes),
        "annual_trend": R.annual_trend(monthly),
        "monthly_trend": R.monthly_trend(monthly),
        "monthly_seasonality": R.monthly_seasonality(monthly),
        "time_of_day_split": R.time_of_day_split(monthly),
        "violations": R.violations_ranked(codes),
        "fine_distribution": R.fine_distribution(fact),
        "hour_day_heatmap": R.hour_day_heatmap(fact),
        "day_of_week": R.day_of_week(fact),
        "top_streets": wh.top_streets(),
    }


def extract_order() -> dict[str, list]:
    """Order of the lines in each extract."""
    return {
        "kpi_summary": ["total_tickets"],
        "annual_trend": ["year"],
        "monthly_trend": ["year", "month"],
        "monthly_seasonality": ["month"],
        "time_of_day_split": [F.array_position(F.array(*[F.lit(b) for b in BUCKETS]), F.col("bucket"))],
        "violations": [F.desc("total_tickets"), "infraction_code"],
        "fine_distribution": ["set_fine_amount"],
        "hour_day_heatmap": ["day_of_week_num", "infraction_hour"],
        "day_of_week": ["day_of_week_num"],
        "top_streets": [F.desc("ticket_count"), "street_address"],
    }


def export_to(wh: Warehouse, folder: str) -> list[tuple[str, int]]:
    """Write the ten extracts into `folder`; return (extract, data lines) per file."""
    scratch, order = wh.path("extract_scratch"), extract_order()
    return [(name, X.write_single_csv(df, order[name], folder, name, scratch)) for name, df in extract_frames(wh).items()]


def export_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten extracts written as CSV files, with their data-line counts."""
    wh = shared_warehouse(spark, source_dir)
    counts = export_to(wh, wh.path("extracts"))
    return spark.createDataFrame(counts, "extract string, rows bigint")


def read_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the extracts and read the values of the nine dashboard ones back, one row per line and field."""
    wh = shared_warehouse(spark, source_dir)
    folder = wh.path("extracts")
    export_to(wh, folder)
    return X.extract_values(spark, folder)


def extract_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals that must agree across the extracts, with both sides and whether they hold."""
    wh = shared_warehouse(spark, source_dir)
    ex = extract_frames(wh)
    fact = wh.fact()
    money = "decimal(20,2)"

    def total(df: DataFrame, expr) -> DataFrame:
        return df.agg(F.coalesce(F.sum(expr), F.lit(0)).cast(money).alias("v"))

    kpi_total = ex["kpi_summary"].select(F.col("total_tickets").cast(money).alias("v"))
    with_hour = fact.filter(F.col("infraction_hour").isNotNull()).agg(F.count(F.lit(1)).cast(money).alias("v"))
    heat = ex["hour_day_heatmap"]
    split = ex["time_of_day_split"]
    hour = F.col("infraction_hour")
    bucket_of_hour = {
        "Morning": hour.between(6, 11),
        "Afternoon": hour.between(12, 17),
        "Evening": hour.between(18, 22),
        "Night": ~(hour.between(6, 22)),
    }
    pairs = [
        ("annual_tickets", total(ex["annual_trend"], F.col("tickets")), kpi_total),
        ("monthly_tickets", total(ex["monthly_trend"], F.col("ticket_count")), kpi_total),
        ("seasonal_tickets", total(ex["monthly_seasonality"], F.col("total_tickets")), kpi_total),
        ("weekday_tickets", total(ex["day_of_week"], F.col("tickets")), kpi_total),
        ("bucket_tickets", total(split, F.col("tickets")), with_hour),
        ("heatmap_tickets", total(heat, F.col("tickets")), with_hour),
    ]
    for b in BUCKETS:
        pairs.append(
            (
                f"heatmap_{b.lower()}",
                total(heat.filter(bucket_of_hour[b]), F.col("tickets")),
                total(split.filter(F.col("bucket") == b), F.col("tickets")),
            )
        )
    pairs.append(
        (
            "weekend_tickets",
            total(wh.monthly(), F.col("weekend_ticket_count")),
            total(ex["day_of_week"].filter(F.col("day_of_week_num").isin(0, 6)), F.col("tickets")),
        )
    )
    pairs.append(
        (
            "fine_revenue",
            total(ex["fine_distribution"], F.col("set_fine_amount") * F.col("ticket_count")),
            total(wh.monthly(), F.col("total_fines_cad")),
        )
    )
    sides = [
        side.select(F.lit(name).alias("identity"), F.lit(tag).alias("side"), F.col("v"))
        for name, left, right in pairs
        for tag, side in (("left", left), ("right", right))
    ]
    both = reduce(lambda a, b: a.unionByName(b), sides)
    out = both.groupBy("identity").agg(
        F.max(F.when(F.col("side") == "left", F.col("v"))).alias("left_value"),
        F.max(F.when(F.col("side") == "right", F.col("v"))).alias("right_value"),
    )
    return out.select("identity", "left_value", "right_value", (F.col("left_value") == F.col("right_value")).alias("holds"))


def rebuild_marts_in(wh: Warehouse) -> list[tuple[str, int]]:
    """Overwrite the four mart tables from current staging rows and fact; count their rows."""
    wh.forget("code_variants", "dim_infraction_codes", "dim_locations", "rpt_top_streets", "rpt_tickets_monthly")
    tables = {
        "dim_infraction_codes": wh.dim_infraction_codes(),
        "dim_locations": wh.dim_locations(),
        "monthly_rollup": wh.monthly(),
        "top_streets": wh.top_streets(),
    }
    return [(name, tables[name].count()) for name in MART_TABLES]


def rebuild_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four rebuilt tables with their row counts."""
    wh = shared_warehouse(spark, source_dir)
    wh.fact()
    return spark.createDataFrame(rebuild_marts_in(wh), "table_name string, row_count bigint")


def publish(wh: Warehouse) -> DataFrame:
    """Rebuild the marts, check all models and export the extracts; the exported monthly trend.

    A failed check is recorded and does not stop the export.
    """
    staged_view = wh.staged()
    staged_view.createOrReplaceTempView("stg_parking_tickets")
    wh.enriched().createOrReplaceTempView("int_tickets_enriched")
    rebuild_marts_in(wh)
    models = {
        "stage_tickets": staged_view,
        "enrich_tickets": wh.enriched(),
        "build_fact_full": wh.fact(),
        "dim_infraction_codes": wh.dim_infraction_codes(),
        "dim_locations": wh.dim_locations(),
        "monthly_rollup": wh.monthly(),
        "top_streets": wh.top_streets(),
    }
    Q.run_quality_checks(models).write.mode("overwrite").parquet(wh.path("check_outcomes"))
    export_to(wh, wh.path("extracts"))
    return X.read_extract(wh.spark, wh.path("extracts"), "monthly_trend")


def monthly_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load, rebuild, check and export in one run; the run's monthly trend."""
    wh = fresh_warehouse(spark, source_dir)
    wh.raw()
    wh.fact()
    return publish(wh)


def incremental_run(wh: Warehouse, arrivals: DataFrame, run_dir: str) -> DataFrame:
    """Add arrivals that are new to the warehouse, update its fact and publish; the run's monthly trend.

    Arrivals dated before the fact's latest date reach the dimensions and top
    streets, which count all staged rows, but not the fact.
    """
    apply_new_arrivals(wh.spark, wh.path("raw_tickets"), wh.path("fct_parking_tickets"), arrivals, run_dir)
    return publish(wh)


def incremental_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The normal monthly run on top of a full refresh, with all delivered arrivals."""
    wh = private_warehouse(spark, source_dir)
    return incremental_run(wh, ticket_arrivals(spark, source_dir), new_folder(spark, "incremental-run"))
