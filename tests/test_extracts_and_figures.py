"""Extract files round-trip exactly; dashboard figures agree with plain-Python recomputation."""

from __future__ import annotations

import csv
import io
from decimal import ROUND_HALF_UP, Decimal

import pytest

from parkledger.plans import refresh as RF
from parkledger.plans import reports as P
from parkledger.plans.warehouse import shared_warehouse
from parkledger.sources import extracts as X


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


def _half_up(x: Decimal, places: str) -> Decimal:
    return x.quantize(Decimal(places), rounding=ROUND_HALF_UP)


def test_export_round_trip(spark, folder):
    counts = {r["extract"]: r["rows"] for r in RF.export_extracts(spark, folder).collect()}
    assert len(counts) == 10
    wh = shared_warehouse(spark, folder)
    frames, order = RF.extract_frames(wh), RF.extract_order()
    for name, df in frames.items():
        back = X.read_extract(spark, wh.path("extracts"), name)
        assert back.collect() == df.orderBy(*order[name]).select(*back.columns).collect(), name
        assert counts[name] == df.count()


def test_extract_files_are_plain_csv(spark, folder):
    wh = shared_warehouse(spark, folder)
    RF.export_extracts(spark, folder)
    path = wh.path("extracts").replace("file:", "") + "/violations.csv"
    with open(path, encoding="utf-8", newline="") as f:
        rows = list(csv.reader(io.StringIO(f.read())))
    assert rows[0] == ["infraction_description", "standard_fine_amount", "total_tickets", "first_seen_date", "last_seen_date"]
    assert len(rows) == 1 + P.violations(spark, folder).count()


def test_time_of_day_share(spark, folder):
    rows = P.time_of_day_share(spark, folder).collect()
    totals = {}
    for r in rows:
        totals[r["year"]] = totals.get(r["year"], 0) + r["tickets"]
    for r in rows:
        total = totals[r["year"]]
        want = None if total == 0 else float(_half_up(Decimal(100 * r["tickets"]) / Decimal(total), "0.1"))
        assert r["pct"] == want


def test_violation_share_and_kpi(spark, folder):
    total = P.kpi_summary(spark, folder).first()["total_tickets"]
    for r in P.violation_share(spark, folder).collect():
        assert r["share_pct"] == float(_half_up(Decimal(100 * r["total_tickets"]) / Decimal(total), "0.01"))


def test_heatmap_intensity(spark, folder):
    heat = P.hour_day_heatmap(spark, folder).collect()
    busiest = max(r["tickets"] for r in heat)
    rows = P.heatmap_intensity(spark, folder).collect()
    assert len(rows) == 168
    for r in rows:
        want = _half_up(Decimal("0.06") + Decimal("0.88") * Decimal(r["tickets"]) / Decimal(busiest), "0.001")
        assert r["intensity"] == float(want)


def test_year_kpis(spark, folder):
    trend = P.monthly_trend(spark, folder).collect()
    kpis = {r["year"]: r for r in P.year_kpis(spark, folder).collect()}
    years = {r["year"] for r in trend}
    assert set(kpis) == years | {None}
    for y in years:
        tickets = sum(r["ticket_count"] for r in trend if r["year"] == y)
        revenue = sum((r["total_fines_cad"] or Decimal(0)) for r in trend if r["year"] == y)
        assert kpis[y]["tickets"] == tickets
        assert kpis[y]["avg_fine_cad"] == float(_half_up(revenue / tickets, "0.01"))
    kpi = P.kpi_summary(spark, folder).first()
    assert kpis[None]["tickets"] == kpi["total_tickets"]


def test_violations_sorted_orders(spark, folder):
    rows = P.violations_sorted(spark, folder).collect()
    blocks = {}
    for r in rows:
        blocks.setdefault(r["sort_by"], []).append(r)
    assert set(blocks) == {"description", "fine", "tickets", "share"}
    for key, block in blocks.items():
        assert [r["position"] for r in block] == sorted(r["position"] for r in block)
    tickets = sorted(blocks["tickets"], key=lambda r: r["position"])
    assert [r["total_tickets"] for r in tickets] == sorted((r["total_tickets"] for r in tickets), reverse=True)
    fines = sorted(blocks["fine"], key=lambda r: r["position"])
    values = [r["standard_fine_amount"] for r in fines if r["standard_fine_amount"] is not None]
    assert values == sorted(values, reverse=True)


def test_search_ignores_case(spark, folder):
    lower = {tuple(r) for r in P.violation_search(spark, folder, "park").collect()}
    upper = {tuple(r) for r in P.violation_search(spark, folder, "PARK").collect()}
    assert lower == upper and lower
    assert P.violation_search(spark, folder, "").count() == P.violations(spark, folder).count()


def test_extract_values_are_the_exported_ones(spark, folder):
    found = {(r["dataset"], r["line"], r["field"]): (r["text_value"], r["number_value"]) for r in RF.read_extracts(spark, folder).collect()}
    assert {dataset for dataset, _, _ in found} == set(X.DASHBOARD_NAMES.values())
    violations = RF.extract_frames(shared_warehouse(spark, folder))["violations"].orderBy(*RF.extract_order()["violations"]).collect()
    assert max(line for dataset, line, _ in found if dataset == "violations") == len(violations)
    for line, row in enumerate(violations, 1):
        assert found["violations", line, "desc"] == (row["infraction_description"], None)
        fine = row["standard_fine_amount"]
        assert found["violations", line, "fine"] == (None, None if fine is None else float(fine))
        assert found["violations", line, "first"] == (str(row["first_seen_date"].year), None)
    kpi = P.kpi_summary(spark, folder).first()
    assert found["kpi", 1, "total_revenue"] == (None, float(kpi["total_revenue_cad"]))
    assert {found["dow", line, "day"][0] for line in range(1, 8)} == {"Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"}


def test_text_comes_back_as_it_was_exported(spark, scratch_dir):
    # Made up: white space, quotes, line breaks, commas and empty text in one column.
    texts = ["  outer  ", 'a "b", c', "two\nlines", "two\r\nlines", "", "\\", '"', None]
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "street_address string, ticket_count long")
    assert X.write_single_csv(rows.repartition(4), ["ticket_count"], scratch_dir, "top_streets", f"{scratch_dir}/scratch") == len(texts)
    assert [r["street_address"] for r in X.read_extract(spark, scratch_dir, "top_streets").collect()] == texts
