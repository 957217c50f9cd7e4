"""Small reports and audits recomputed in plain Python from the tables they read."""

from __future__ import annotations

import collections
import re

import pytest

from parkledger.functions.calendar import MONTH_LABELS, WEEKDAY_NAMES
from parkledger.plans import loading as L
from parkledger.plans import reports as P
from parkledger.plans import steps as ST


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


def test_year_series_and_buckets(spark, folder):
    monthly = P.monthly_rollup(spark, folder).collect()
    series = {(r["year"], r["month"]): r for r in P.year_monthly_series(spark, folder).collect()}
    for m in monthly:
        row = series[(m["year"], m["month"])]
        assert row["tickets"] == float(m["ticket_count"]) and row["month_label"] == MONTH_LABELS[m["month"] - 1]
    seasonal = {r["month"]: r["avg_monthly_tickets"] for r in P.monthly_seasonality(spark, folder).collect()}
    assert {k[1]: v["tickets"] for k, v in series.items() if k[0] is None} == seasonal
    tod = {(r["year"], r["bucket"]): r["tickets"] for r in P.year_time_of_day(spark, folder).collect()}
    for y in {m["year"] for m in monthly}:
        assert tod[(y, "Morning")] == sum(m["morning_ticket_count"] for m in monthly if m["year"] == y)
    assert tod[(None, "Night")] == sum(m["night_ticket_count"] for m in monthly)
    flags = {r["year"]: r["is_partial"] for r in P.partial_year_flag(spark, folder).collect()}
    assert flags == {m["year"]: m["year"] >= 2023 for m in monthly}


def test_grid_and_modal_fines(spark, folder):
    heat = {(r["day_of_week_num"], r["infraction_hour"]): r["tickets"] for r in P.hour_day_heatmap(spark, folder).collect()}
    grid = P.heatmap_grid(spark, folder).collect()
    assert len(grid) == 168
    for r in grid:
        assert r["tickets"] == heat.get((r["day_of_week_num"], r["infraction_hour"]), 0)
        assert r["day_of_week_name"] == WEEKDAY_NAMES[r["day_of_week_num"]]
    fines = P.modal_fine_flag(spark, folder).collect()
    top = max(r["ticket_count"] for r in fines)
    assert all(r["is_modal"] == (r["ticket_count"] == top) for r in fines)


def test_violation_views(spark, folder):
    ranked = P.violations(spark, folder).collect()
    top = P.top_violations(spark, folder).collect()
    assert [r["position"] for r in top] == list(range(1, min(15, len(ranked)) + 1))
    assert [r["total_tickets"] for r in top] == [r["total_tickets"] for r in ranked[: len(top)]]
    years = P.violation_active_years(spark, folder).collect()
    for r in years:
        assert r["active_years"] == f"{r['first_year']}–{r['last_year']}"
    view = P.violation_table_view(spark, folder, "stop", "description").collect()
    assert all("stop" in r["infraction_description"].lower() for r in view)
    assert [r["position"] for r in view] == list(range(1, len(view) + 1))


def test_audits(spark, folder):
    raw = P.raw_ticket_table(spark, folder)
    staged = P.staged_tickets(spark, folder)
    fact = P.fact_tickets(spark, folder)
    per_year = collections.Counter(r["infraction_date"].year for r in staged.select("infraction_date").collect())
    facts = collections.Counter(r["infraction_year"] for r in fact.select("infraction_year").collect())
    for r in P.dedup_audit(spark, folder).collect():
        y = r["infraction_year"]
        assert (r["staged_rows"], r["fact_rows"], r["removed_rows"]) == (per_year[y], facts[y], per_year[y] - facts[y])
    raw_years = collections.Counter(r["date_of_infraction"].year for r in raw.select("date_of_infraction").collect())
    assert {r["year"] for r in L.loaded_years(spark, folder).collect()} == set(raw_years)
    assert {r["year"]: r["rows"] for r in L.year_row_count(spark, folder).collect()} == dict(raw_years)
    names = [r["name"] for r in spark.read.parquet(f"{folder}/portal_resources.parquet").collect()]
    found = collections.Counter(int(m.group(1)) for n in names if (m := re.search(r"\b(20\d{2})\b", n, re.ASCII)))
    assert {r["source_year"]: r["resources"] for r in L.source_years(spark, folder).collect()} == dict(found)


def test_strays_and_top_code(spark, folder):
    strays = L.stray_rows(spark, folder).collect()
    assert all(r["row_year"] != r["resource_year"] for r in strays)
    raw_total = P.raw_ticket_table(spark, folder).count()
    kept = ST.drop_undated(spark, folder).first()
    assert kept["kept"] == raw_total and kept["lines"] == kept["kept"] + kept["dropped_undated"]
    fact = P.fact_tickets(spark, folder).select("infraction_year", "infraction_month", "infraction_code").collect()
    counts = collections.Counter((r[0], r[1], r[2]) for r in fact if r[2] is not None)
    for r in P.monthly_top_code(spark, folder).collect():
        month = {c: n for (y, m, c), n in counts.items() if (y, m) == (r["year"], r["month"])}
        if not month:
            assert r["top_infraction_code"] is None and r["top_code_tickets"] == 0
            continue
        best = max(month.values())
        assert r["top_code_tickets"] == best
        assert r["top_infraction_code"] == min(c for c, n in month.items() if n == best)


def test_step_keys_agree_with_fact(spark, folder):
    keys = {r["ticket_id"] for r in ST.surrogate_keys(spark, folder).select("ticket_id").collect()}
    fact_ids = {r["ticket_id"] for r in P.fact_tickets(spark, folder).select("ticket_id").collect()}
    assert keys == fact_ids
    assert ST.dedup_tickets(spark, folder).count() == P.fact_tickets(spark, folder).count()
