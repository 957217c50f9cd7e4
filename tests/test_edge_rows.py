"""Hand-checked results for a handful of deliberately awkward ticket lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from parkledger.plans import reports as P
from parkledger.schemas import SOURCE_ROW_SCHEMA

# Ten invented source lines; the officer column is absent (NULL) and row 10's
# address is a single space.
EDGE_LINES = [
    ("***00001", "20240106", "5", "PARK A", "50", "930", "NR", "20 edward st", None, "ON"),
    ("***00001", "20240106", "5", "PARK A", "50", "930", "NR", "20 edward st", None, "ON"),
    ("***00001", "20240106", "5", "PARK A", "50", "1200", "AT", "20 EDWARD ST", None, "ON"),
    ("***00002", "20240107", "5", "PARK B", "60", "", "", "20 EDWARD ST", None, "on"),
    ("***00003", "20240108", "3", "PARK C", "30", "2259", "NR", "JAMES ST", None, "ON"),
    ("***00004", "20240108", "3", "PARK C", "", "2400", "NR", "JAMES ST", None, "ON"),
    ("***00005", "20240201", "x", "PARK D", "0", "-5", "OPP", "JAMES ST", None, "QC"),
    ("", "20240201", "3", "PARK C", "30", "600", "NR", "JAMES ST", None, "ON"),
    ("***00006", "20240230", "3", "PARK C", "30", "600", "NR", "JAMES ST", None, "ON"),
    ("***00007", "20240201", "3", "PARK C", "30", "12345", "NR", " ", None, "ON"),
]


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    rows = [("Parking_Tags_Data_2024.csv", "parking-tickets-2024", *r) for r in EDGE_LINES]
    spark.createDataFrame(rows, SOURCE_ROW_SCHEMA).coalesce(1).write.parquet(f"{folder}/ticket_rows.parquet")
    return folder


def test_layer_row_counts(spark, edge_dir):
    assert P.raw_ticket_table(spark, edge_dir).count() == 9
    assert P.staged_tickets(spark, edge_dir).count() == 8
    assert P.fact_tickets(spark, edge_dir).count() == 7
    assert P.dim_infraction_codes(spark, edge_dir).count() == 2
    assert P.dim_locations(spark, edge_dir).count() == 6


def test_times_buckets_and_weekdays(spark, edge_dir):
    raw = {r["time_of_infraction"] for r in P.raw_ticket_table(spark, edge_dir).collect()}
    assert {"0930", "1200", "0000", "2259", "2400", "-005", "12345"} <= raw
    fact = P.fact_tickets(spark, edge_dir).collect()
    by_time = {r["time_of_infraction"]: r for r in fact}
    assert by_time["0930"]["time_of_day_bucket"] == "Morning"
    assert by_time["0930"]["day_of_week_num"] == 6 and by_time["0930"]["is_weekend"]
    assert by_time["0000"]["time_of_day_bucket"] == "Night" and by_time["0000"]["location1"] == "NAN"
    assert by_time["0000"]["day_of_week_num"] == 0 and by_time["0000"]["province"] == "ON"
    assert by_time["2259"]["infraction_hour"] == 22 and by_time["2259"]["time_of_day_bucket"] == "Evening"
    assert by_time["2400"]["infraction_hour"] == 24 and by_time["2400"]["time_of_day_bucket"] == "Night"
    assert by_time["2400"]["set_fine_amount"] is None
    assert by_time["-005"]["infraction_code"] is None and by_time["-005"]["infraction_hour"] is None
    assert by_time["1234"]["time_of_day_bucket"] == "Afternoon" and by_time["1234"]["location2"] is None


def test_monthly_rollup(spark, edge_dir):
    got = {r["year_month"]: r.asDict() for r in P.monthly_rollup(spark, edge_dir).collect()}
    jan, feb = got["2024-01"], got["2024-02"]
    assert (jan["ticket_count"], jan["total_fines_cad"], jan["avg_fine_cad"]) == (5, Decimal("190.00"), 47.5)
    assert (jan["unique_infraction_codes"], jan["unique_streets"], jan["weekend_ticket_count"]) == (2, 3, 3)
    assert [jan[f"{b}_ticket_count"] for b in ("morning", "afternoon", "evening", "night")] == [1, 1, 1, 2]
    assert jan["top_infraction_code"] == 5
    assert (feb["ticket_count"], feb["total_fines_cad"], feb["avg_fine_cad"]) == (2, Decimal("30.00"), 15.0)
    assert (feb["unique_infraction_codes"], feb["unique_streets"], feb["weekend_ticket_count"]) == (1, 2, 0)
    assert [feb[f"{b}_ticket_count"] for b in ("morning", "afternoon", "evening", "night")] == [0, 1, 0, 0]
    assert feb["top_infraction_code"] == 3


def test_kpi_codes_and_streets(spark, edge_dir):
    kpi = P.kpi_summary(spark, edge_dir).first()
    assert (kpi["total_tickets"], kpi["total_revenue_cad"], kpi["avg_fine_cad"]) == (7, Decimal("220.00"), Decimal("31.43"))
    assert kpi["unique_violation_types"] == 2
    codes = {r["infraction_code"]: r for r in P.dim_infraction_codes(spark, edge_dir).collect()}
    c5, c3 = codes[5], codes[3]
    assert (c5["infraction_description"], c5["standard_fine_amount"], c5["total_tickets"]) == ("PARK A", Decimal("50.00"), 4)
    assert (c5["first_seen_date"], c5["last_seen_date"]) == (dt.date(2024, 1, 6), dt.date(2024, 1, 7))
    assert (c3["infraction_description"], c3["standard_fine_amount"], c3["total_tickets"]) == ("PARK C", Decimal("30.00"), 3)
    assert (c3["first_seen_date"], c3["last_seen_date"]) == (dt.date(2024, 1, 8), dt.date(2024, 2, 1))
    streets = [(r["street_address"], r["ticket_count"]) for r in P.top_streets(spark, edge_dir).collect()]
    assert streets == [("20 EDWARD ST", 4), ("JAMES ST", 3)]


def test_checks_pass_and_fine_distribution(spark, edge_dir):
    outcomes = P.run_quality_checks(spark, edge_dir).collect()
    assert len(outcomes) == 22 and all(r["passed"] for r in outcomes)
    fines = {r["set_fine_amount"]: r["ticket_count"] for r in P.fine_distribution(spark, edge_dir).collect()}
    assert Decimal("0.00") not in fines and fines[Decimal("50.00")] == 2
