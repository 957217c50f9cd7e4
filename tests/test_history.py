"""Ticket versions against a plain walk through each ticket's deliveries, and tables that follow their source."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F
import pytest

from parkledger.operators.fact import CORRECTED_FIELDS
from parkledger.operators.history import street_name, ticket_history
from parkledger.plans import reports as P
from parkledger.plans.fact_table import staged_arrivals
from parkledger.plans.refresh import rebuild_marts
from parkledger.plans.warehouse import shared_warehouse
from parkledger.schemas import TICKET_KEY
from parkledger.sources.tables import ticket_arrivals, ticket_rows


def walked(fact, arrivals):
    """Rows of the history: key, version, fields, valid_from, valid_to."""
    deliveries = defaultdict(list)
    for row in fact:
        deliveries[tuple(row[c] for c in TICKET_KEY)].append((None, [row[c] for c in CORRECTED_FIELDS]))
    for row in sorted(arrivals, key=lambda r: (r.arrived_at, r.arrival_id)):
        deliveries[tuple(row[c] for c in TICKET_KEY)].append((row.arrived_at, [row[c] for c in CORRECTED_FIELDS]))
    out = []
    for key, given in deliveries.items():
        kept = [d for i, d in enumerate(given) if i == 0 or d[1] != given[i - 1][1]]
        ends = [at for at, _ in kept[1:]] + [None]
        out += [(*key, number, *fields, at, end) for number, ((at, fields), end) in enumerate(zip(kept, ends, strict=True), 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ticket_versions_match_a_plain_walk(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    arrivals = staged_arrivals(ticket_arrivals(spark, source)).collect()
    found = sorted(map(tuple, P.ticket_history(spark, source).collect()), key=str)
    assert found == walked(P.fact_tickets(spark, source).collect(), arrivals)


def test_a_value_that_returns_is_a_new_version(spark):
    key = ("***1", date(2024, 1, 2), "0900", None, "1 ELM ST")
    fields = "infraction_description string, set_fine_amount decimal(10,2), location1 string, officer_tag_number string, province string"
    keys = "tag_number_masked string, infraction_date date, time_of_infraction string, infraction_code int, location2 string"
    low, high = ("x", Decimal("30.00"), None, None, "ON"), ("x", Decimal("50.00"), None, None, "ON")
    at = [datetime(2024, 2, day) for day in range(1, 5)]
    fact = spark.createDataFrame([(*key, *low)], f"{keys}, {fields}")
    sent = [(*key, *low, at[0], 1), (*key, *high, at[1], 2), (*key, *high, at[2], 3), (*key, *low, at[3], 4)]
    arrivals = spark.createDataFrame(sent, f"{keys}, {fields}, arrived_at timestamp, arrival_id long")
    rows = ticket_history(fact, arrivals).orderBy("version").collect()
    assert [(r.version, r.set_fine_amount, r.valid_from, r.valid_to) for r in rows] == [(1, low[1], None, at[1]), (2, high[1], at[1], at[3]), (3, low[1], at[3], None)]
    assert [r.version for r in ticket_history(fact.limit(0), arrivals).collect()].count(1) == 1


def test_tickets_of_days_without_arrivals_are_not_shuffled(spark):
    # Tickets made up for the test.
    schema = "tag_number_masked string, infraction_date date, time_of_infraction string, infraction_code int, location2 string, " + ", ".join(
        f"{c} {'decimal(10,2)' if c == 'set_fine_amount' else 'string'}" for c in CORRECTED_FIELDS
    )
    tickets = [("***1", date(2024, 1, day), "0900", 5, None, "x", Decimal("30.00"), None, None, "ON") for day in (2, 3)]
    fact = spark.createDataFrame(tickets, schema)
    arrivals = fact.filter("infraction_date = '2024-01-03'").select("*", F.lit(datetime(2024, 2, 1)).alias("arrived_at"), F.lit(1).alias("arrival_id"))
    found = ticket_history(fact, arrivals.withColumn("province", F.lit("QC")))
    assert sorted((r.infraction_date.day, r.version, r.province) for r in found.collect()) == [(2, 1, "ON"), (3, 1, "ON"), (3, 2, "QC")]
    assert "LeftAnti" in found._jdf.queryExecution().sparkPlan().toString()


def test_street_names(spark):
    names = {
        "12 KELVARO STREET W": "KELVARO ST W", "12  \tELM AV": "ELM AVE", "12": "12", "12 34 AV": "34 AVE", "12A ELM ST": "12A ELM ST",
        "AV STREET AV AV": "AVE ST AVE AVE", "STREETS AVE": "STREETS AVE", "NAN": "NAN", None: None,
    }
    rows = spark.createDataFrame([(n,) for n in names], "address string")
    assert [r[0] for r in rows.select(street_name(F.col("address"))).collect()] == list(names.values())


def test_reports_and_marts_follow_a_changed_source(spark, data_dir, scratch_dir):
    rows = ticket_rows(spark, f"{data_dir}/sf0.001").limit(500)
    rows.write.parquet(f"{scratch_dir}/ticket_rows.parquet")
    before = P.monthly_rollup(spark, scratch_dir).agg(F.sum("ticket_count")).first()[0]
    assert P.fact_tickets(spark, scratch_dir).count() == before
    assert shared_warehouse(spark, scratch_dir) is shared_warehouse(spark, scratch_dir)
    # A ticket and a code made up for the test.
    new = rows.limit(1).withColumns({"tag_number_masked": F.lit("***new"), "date_of_infraction": F.lit("20240229"), "infraction_code": F.lit("98765")})
    new.write.mode("append").parquet(f"{scratch_dir}/ticket_rows.parquet")
    marts = {r.table_name: r.row_count for r in rebuild_marts(spark, scratch_dir).collect()}
    assert marts["dim_infraction_codes"] == P.staged_tickets(spark, scratch_dir).agg(F.count_distinct("infraction_code")).first()[0]
    assert P.dim_infraction_codes(spark, scratch_dir).filter("infraction_code = 98765").count() == 1
    assert P.monthly_rollup(spark, scratch_dir).agg(F.sum("ticket_count")).first()[0] == before + 1
