"""State cases: year reloads, refresh year choice, incremental fact runs, key clashes."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parkledger.operators import quality as Q
from parkledger.operators.fact import build_fact
from parkledger.operators.staging import stage_tickets
from parkledger.plans import fact_table as FT
from parkledger.plans import raw_table as RT
from parkledger.plans.storage import write_fact_partitions
from parkledger.schemas import SOURCE_ROW_SCHEMA


# Ticket lines in these tests are invented for them.
def _line(resource_year, tag, date, code="5", fine="30", time="930", loc2="1 KING ST"):
    return (f"f{resource_year}.csv", f"parking-tickets-{resource_year}", tag, date, code, "PARK", fine, time, "NR", loc2, None, "ON")


def _lines(spark, rows):
    return spark.createDataFrame(rows, SOURCE_ROW_SCHEMA)


def _bag(df):
    return collections.Counter(
        tuple(r) for r in df.drop("loaded_at").select("tag_number_masked", "date_of_infraction", "year").collect()
    )


@pytest.fixture()
def raw_2022_2023(spark, scratch_dir):
    table = f"{scratch_dir}/raw"
    start = [_line(2022, "***1", "20220105"), _line(2022, "***2", "20220610"), _line(2023, "***3", "20230301")]
    RT.reload_years(spark, table, _lines(spark, start), [2022, 2023], f"{scratch_dir}/run0")
    return table


def test_reload_twice_replaces_only_that_year(spark, scratch_dir, raw_2022_2023):
    batch = _lines(spark, [_line(2023, "***4", "20230401"), _line(2023, "***5", "20230402")])
    for run in ("run1", "run2"):
        assert RT.reload_years(spark, raw_2022_2023, batch, [2023], f"{scratch_dir}/{run}") == {2023: 2}
    rows = _bag(RT.read_raw_table(spark, raw_2022_2023))
    assert rows == collections.Counter(
        {("***1", dt.date(2022, 1, 5), 2022): 1, ("***2", dt.date(2022, 6, 10), 2022): 1,
         ("***4", dt.date(2023, 4, 1), 2023): 1, ("***5", dt.date(2023, 4, 2), 2023): 1}
    )


def test_stray_row_is_appended_to_its_year(spark, scratch_dir, raw_2022_2023):
    batch = _lines(spark, [_line(2023, "***4", "20230401"), _line(2023, "***9", "20221231")])
    RT.reload_years(spark, raw_2022_2023, batch, [2023], f"{scratch_dir}/run1")
    years = collections.Counter(r["year"] for r in RT.read_raw_table(spark, raw_2022_2023).collect())
    assert years == {2022: 3, 2023: 1}
    RT.reload_years(spark, raw_2022_2023, batch, [2023], f"{scratch_dir}/run2")
    years = collections.Counter(r["year"] for r in RT.read_raw_table(spark, raw_2022_2023).collect())
    assert years == {2022: 4, 2023: 1}


def test_empty_batch_changes_nothing(spark, scratch_dir, raw_2022_2023):
    before = _bag(RT.read_raw_table(spark, raw_2022_2023))
    assert RT.reload_years(spark, raw_2022_2023, _lines(spark, []), [2023], f"{scratch_dir}/run1") == {2023: 0}
    assert _bag(RT.read_raw_table(spark, raw_2022_2023)) == before


def test_year_choice():
    assert RT.choose_years([2022, 2023, 2024], None) == [2022, 2023, 2024]
    assert RT.choose_years([2022, 2023, 2024], 0) == [2022, 2023, 2024]
    assert RT.choose_years([2022, 2023, 2024], 1, today=dt.date(2026, 3, 1)) == [2024]
    assert RT.choose_years([2022, 2023, 2024], 1, today=dt.date(2023, 3, 1)) == [2023]
    assert RT.choose_years([2022, 2023, 2024], 1, full_refresh=True) == [2022, 2023, 2024]
    assert RT.choose_years([2022, 2023, 2024], 1, years=[2019]) == [2019]


def _raw_rows(spark, rows):
    from parkledger.operators.raw import clean_rows, raw_rows

    return raw_rows(clean_rows(_lines(spark, rows)))


def test_a_failing_year_does_not_stop_the_others(spark, scratch_dir, monkeypatch):
    lines = _lines(spark, [_line(y, f"***{y}", f"{y}0105") for y in (2021, 2022, 2023)])
    resources = spark.createDataFrame([(f"parking-tickets-{y}",) for y in (2021, 2022, 2023)], "name string")
    load = RT.reload_years

    def failing(spark, table, lines, years, run_dir):
        if years == [2022]:
            raise OSError("made up for the test")
        return load(spark, table, lines, years, run_dir)

    monkeypatch.setattr(RT, "reload_years", failing)
    with pytest.raises(RT.RefreshFailed) as failed:
        RT.default_refresh_load(spark, f"{scratch_dir}/raw", lines, resources, f"{scratch_dir}/run")
    assert failed.value.report == [(2021, "ok", 1), (2022, "error", 0), (2023, "ok", 1)]
    assert {r.year for r in RT.read_raw_table(spark, f"{scratch_dir}/raw").collect()} == {2021, 2023}


def test_incremental_run(spark, scratch_dir):
    raw_path, fact_path = f"{scratch_dir}/raw", f"{scratch_dir}/fact"
    base = [_line(2024, "***1", "20240109"), _line(2024, "***2", "20240110", fine="30")]
    RT.reload_years(spark, raw_path, _lines(spark, base), [2024], f"{scratch_dir}/run0")
    write_fact_partitions(build_fact(stage_tickets(RT.read_raw_table(spark, raw_path))), fact_path)
    # New rows a day before, on and after the fact's last day D = 2024-01-10; the fine of
    # ***2 changes on D.
    new = [_line(2024, "***7", "20240109"), _line(2024, "***2", "20240110", fine="10"), _line(2024, "***8", "20240111")]
    RT.append_rows(spark, raw_path, _raw_rows(spark, new), f"{scratch_dir}/new")
    since = FT.high_water(FT.read_fact_table(spark, fact_path))
    assert since == dt.date(2024, 1, 10)
    batch = FT.keyed_batch(RT.read_raw_table(spark, raw_path), since)
    FT.upsert_batch(spark, fact_path, batch, f"{scratch_dir}/upsert")
    fact = {r["tag_number_masked"]: r for r in FT.read_fact_table(spark, fact_path).collect()}
    assert set(fact) == {"***1", "***2", "***8"}
    assert fact["***2"]["set_fine_amount"] == Decimal("10.00")


def test_row_leaving_raw_stays_in_fact(spark, scratch_dir):
    fact_path = f"{scratch_dir}/fact"
    rows = _raw_rows(spark, [_line(2024, "***1", "20240110"), _line(2024, "***2", "20240110")])
    write_fact_partitions(build_fact(stage_tickets(rows)), fact_path)
    remaining = _raw_rows(spark, [_line(2024, "***1", "20240110", fine="45")])
    FT.upsert_batch(spark, fact_path, FT.keyed_batch(remaining, dt.date(2024, 1, 10)), f"{scratch_dir}/u")
    fact = {r["tag_number_masked"]: r["set_fine_amount"] for r in FT.read_fact_table(spark, fact_path).collect()}
    assert fact == {"***1": Decimal("45.00"), "***2": Decimal("30.00")}


def test_empty_fact_takes_everything(spark, scratch_dir):
    raw = _raw_rows(spark, [_line(2023, "***1", "20230101"), _line(2024, "***2", "20240110")])
    assert FT.keyed_batch(raw, None).count() == 2


def test_null_and_zero_codes_are_two_tickets_with_one_id(spark):
    rows = _raw_rows(spark, [_line(2024, "***1", "20240110", code="x"), _line(2024, "***1", "20240110", code="0")])
    fact = build_fact(stage_tickets(rows))
    assert fact.count() == 2
    assert fact.select("ticket_id").distinct().count() == 1
    result = Q.check_unique({"build_fact_full": fact}, [("build_fact_full", "ticket_id")]).first()
    assert result["failures"] == 1


def test_survivor_order(spark):
    # Same ticket twice: the survivor has the smaller description, NULLs last.
    a = ("f.csv", "parking-tickets-2024", "***1", "20240110", "5", None, "30", "930", "NR", "1 KING ST", None, "ON")
    b = ("f.csv", "parking-tickets-2024", "***1", "20240110", "5", "B DESC", "30", "930", "AT", "1 KING ST", None, "QC")
    c = ("f.csv", "parking-tickets-2024", "***1", "20240110", "5", "A DESC", None, "930", "OPP", "1 KING ST", None, "QC")
    fact = build_fact(stage_tickets(_raw_rows(spark, [a, b, c]))).collect()
    assert len(fact) == 1
    assert fact[0]["infraction_description"] == "A DESC" and fact[0]["set_fine_amount"] is None
    staged = stage_tickets(_raw_rows(spark, [b, a])).filter(F.col("infraction_description") == "nan")
    assert staged.count() == 1


def test_repeated_reloads_append_the_same_strays(spark, data_dir):
    from parkledger.plans import loading as L

    source = f"{data_dir}/sf0.001"
    groups = L.stray_rows(spark, source).toPandas()
    found = sorted(map(tuple, L.stray_reload_growth(spark, source).collect()))
    assert [run for run, _, _ in found] == [1, 2, 3]
    assert len({strays for _, strays, _ in found}) == 1
    assert found[2][2] - found[1][2] == found[1][2] - found[0][2] <= found[0][1]
    assert (found[0][1] > 0) == bool(len(groups[groups["resource_year"].isin([2019, 2023])]))
