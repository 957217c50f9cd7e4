"""Sketch results stay within their stated bounds of the exact results."""

from __future__ import annotations

import pytest

from parkledger.plans import reports as P


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_distinct_estimates_within_five_percent(spark, folder):
    exact = {(r["year"], r["month"]): r for r in P.monthly_distincts(spark, folder).collect()}
    approx = {(r["year"], r["month"]): r for r in P.approx_monthly_distincts(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        for c in ("unique_infraction_codes", "unique_streets"):
            assert abs(approx[k][c] - e[c]) <= max(1, 0.05 * e[c]), (k, c)


def test_top_code_within_bounded_miss(spark, folder):
    fact = P.fact_tickets(spark, folder)
    counts = {}
    for r in fact.groupBy("infraction_year", "infraction_month", "infraction_code").count().collect():
        counts[(r[0], r[1], r[2])] = r["count"]
    tickets = {(r["year"], r["month"]): r["ticket_count"] for r in P.monthly_rollup(spark, folder).collect()}
    for r in P.approx_monthly_top_code(spark, folder).collect():
        month = (r["year"], r["month"])
        coded = {c: n for (y, m, c), n in counts.items() if (y, m) == month and c is not None}
        if not coded:
            assert r["top_infraction_code"] is None
            continue
        n_max = max(coded.values())
        assert coded[r["top_infraction_code"]] >= n_max - 0.01 * tickets[month]


def test_top_streets_within_error(spark, folder):
    exact = {r["street_address"]: r["ticket_count"] for r in
             P.top_streets(spark, folder).limit(100000).collect()}
    from parkledger.operators.dims import street_totals
    totals = {r["street_address"]: r["ticket_count"] for r in street_totals(P.dim_locations(spark, folder)).collect()}
    total = sum(totals.values())
    e = 0.001 * total
    got = P.approx_top_streets(spark, folder).collect()
    assert len(got) <= 100
    for r in got:
        assert abs(r["ticket_count"] - totals[r["street_address"]]) <= e
    hundredth = sorted(totals.values(), reverse=True)[min(99, len(totals) - 1)]
    listed = {r["street_address"] for r in got}
    for street, n in totals.items():
        if n > hundredth + 2 * e:
            assert street in listed
    assert exact
