"""Plan shapes that matter at scale: pruning, single scans, no Python after ingest."""

from __future__ import annotations

import datetime as dt

from parkledger.functions import cleaning as C
from parkledger.operators.fact import build_fact
from parkledger.operators.raw import cleaning_losses
from parkledger.operators.rollup import monthly_rollup
from parkledger.plans import fact_table as FT
from parkledger.plans import reports as P
from parkledger.plans.raw_table import read_raw_table, year_batch
from parkledger.plans.warehouse import shared_warehouse
from parkledger.sources.tables import ticket_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_incremental_slice_prunes_year_partitions(spark, data_dir):
    wh = shared_warehouse(spark, f"{data_dir}/sf0.01")
    wh.raw()
    raw = read_raw_table(spark, wh.path("raw_tickets"))
    plan = _plan(FT.enriched_since(raw, dt.date(2024, 1, 31)))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan and ">= 2024" in plan


def test_rollup_scans_the_fact_once(spark, data_dir):
    fact = P.fact_tickets(spark, f"{data_dir}/sf0.01")
    plan = monthly_rollup(fact)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_no_python_after_ingest(spark, data_dir):
    wh = shared_warehouse(spark, f"{data_dir}/sf0.01")
    for df in (build_fact(wh.staged()), monthly_rollup(wh.fact()), P.kpi_summary(spark, f"{data_dir}/sf0.01")):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_report_reads_only_needed_columns(spark, data_dir):
    plan = _plan(P.fine_distribution(spark, f"{data_dir}/sf0.01"))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "set_fine_amount" in read_schema and "location2" not in read_schema


def test_cleaning_runs_as_compiled_code(spark, data_dir):
    shared_warehouse(spark, f"{data_dir}/sf0.01")
    # The JVM leaves longer methods interpreted, which makes the raw load several times slower.
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_the_fact_is_built_and_laid_out_in_one_shuffle(spark, data_dir):
    plan = build_fact(shared_warehouse(spark, f"{data_dir}/sf0.01").staged())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Exchange rangepartitioning(infraction_date" in plan


def test_the_fact_is_sorted_once_for_grouping_and_layout(spark, data_dir):
    fact = build_fact(shared_warehouse(spark, f"{data_dir}/sf0.01").staged())
    written = _plan(fact.sortWithinPartitions("infraction_year", "infraction_date", "ticket_id"))
    assert written.count("Sort [") == 1 and "Sort [infraction_year" in written.replace("_groupingexpression", "infraction_year")


def test_plain_digits_are_cleaned_without_parsing_text(spark):
    plan = _plan(spark.createDataFrame([("5",)], "v string").select(C.parse_code("v").alias("code"), C.normalize_time("v").alias("time")))
    assert "THEN try_cast(v#" in plan and "THEN lpad(v#" in plan


def test_lines_are_counted_together_before_losses_are_split_by_field(spark, data_dir):
    plan = _plan(cleaning_losses(ticket_rows(spark, f"{data_dir}/sf0.01")))
    # Plans read from the last step to the first.
    assert "Aggregate" in plan.split("Generate inline")[1]


def test_a_year_is_found_by_resource_names_that_the_scan_can_skip_by(spark, data_dir):
    plan = _plan(year_batch(ticket_rows(spark, f"{data_dir}/sf0.01"), 2019))
    assert "EqualTo(resource_name,parking-tickets-2019)" in plan and "regexp_extract(resource_name" not in plan


def test_cells_without_white_space_at_their_ends_are_not_trimmed(spark):
    plan = _plan(spark.createDataFrame([("5",)], "v string").select(C.strip_unicode("v").alias("v")))
    assert "THEN v#" in plan and "ELSE trim(" in plan
