"""Tables that change by year: what a change touches, stops, undoing, and incremental runs. All tickets are made up."""

from __future__ import annotations

from collections import Counter

import pytest

from parkledger.operators.fact import build_fact, fact_drift
from parkledger.operators.staging import stage_tickets
from parkledger.plans import fact_table as FT
from parkledger.plans import raw_table as RT
from parkledger.plans import year_table as YT
from parkledger.plans.storage import write_fact_partitions
from tests.test_recovery import frame, line


@pytest.fixture()
def table(spark, scratch_dir):
    path = f"{scratch_dir}/raw"
    RT.reload_years(spark, path, frame(spark, [line(y, f"old{y}", y) for y in (2021, 2022, 2023)]), [2021, 2022, 2023], f"{scratch_dir}/start")
    return path


def tags(spark, path):
    return Counter(r.tag_number_masked for r in RT.read_raw_table(spark, path).collect())


def test_a_change_leaves_other_years_in_their_folders(spark, scratch_dir, table):
    before = YT.current_folders(spark, table)
    RT.reload_years(spark, table, frame(spark, [line(2022, "new", 2022), line(2023, "stray", 2022)]), [2022], f"{scratch_dir}/run")
    after = YT.current_folders(spark, table)
    assert after[2021] == before[2021]
    assert after[2023][0] == before[2023][0] and len(after[2023]) == 2
    assert not set(after[2022]) & set(before[2022])
    assert tags(spark, table) == Counter(["old2021", "new", "old2023", "stray"])


def test_year_filters_skip_the_folders_of_other_years(spark, table):
    one = RT.read_raw_table(spark, table).filter("year = 2022")
    assert [name.split("year=")[1][:4] for name in one.inputFiles() if "year=2022" in name] == ["2022"]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_tables_from_one_start_change_apart(spark, scratch_dir, table):
    YT.start_from(spark, table, f"{scratch_dir}/other")
    RT.append_rows(spark, f"{scratch_dir}/other", RT.year_batch(frame(spark, [line(2021, "more", 2021)]), 2021), f"{scratch_dir}/more")
    assert tags(spark, f"{scratch_dir}/other") == tags(spark, table) + Counter(["more"])
    with pytest.raises(FileExistsError):
        YT.start_from(spark, table, f"{scratch_dir}/other")


@pytest.mark.parametrize("undone", [2022, 2023])
def test_undoing_a_year_equals_never_reloading_it(spark, scratch_dir, table, undone):
    # Each year's batch also holds a row dated in the other one.
    lines = frame(spark, [line(2022, "a", 2022), line(2023, "b", 2022), line(2023, "c", 2023), line(2022, "d", 2023)])
    YT.start_from(spark, table, f"{scratch_dir}/without")
    RT.reload_years(spark, table, lines, [2022, 2023], f"{scratch_dir}/both")
    YT.undo_change(spark, table, RT.batch_path(f"{scratch_dir}/both", undone))
    RT.reload_years(spark, f"{scratch_dir}/without", lines, [2022 + 2023 - undone], f"{scratch_dir}/one")
    assert tags(spark, table) == tags(spark, f"{scratch_dir}/without")


def arrivals(spark, *tickets):
    """Delivered lines given as (id, year, tag)."""
    rows = [line(year, tag, year, batch=1, arrival=i) for i, year, tag in tickets]
    return frame(spark, rows)


@pytest.fixture()
def fact(spark, scratch_dir, table):
    path = f"{scratch_dir}/fact"
    write_fact_partitions(build_fact(stage_tickets(RT.read_raw_table(spark, table))), path)
    return path


def fact_tags(spark, path):
    return sorted(r.tag_number_masked for r in FT.read_fact_table(spark, path).collect())


def test_a_second_run_adds_only_new_arrivals(spark, scratch_dir, table, fact):
    first = arrivals(spark, (1, 2023, "x"), (2, 2022, "late"), (3, 2024, "y"))
    assert FT.apply_new_arrivals(spark, table, fact, first, f"{scratch_dir}/one") == 3
    assert fact_tags(spark, fact) == ["old2021", "old2022", "old2023", "x", "y"]
    assert tags(spark, table)["late"] == 1
    state = YT.current_folders(spark, table), YT.current_folders(spark, fact)
    assert FT.apply_new_arrivals(spark, table, fact, first, f"{scratch_dir}/two") == 0
    assert (YT.current_folders(spark, table), YT.current_folders(spark, fact)) == state
    more = first.unionByName(arrivals(spark, (4, 2024, "z")))
    assert FT.apply_new_arrivals(spark, table, fact, more, f"{scratch_dir}/three") == 1
    assert fact_tags(spark, fact) == ["old2021", "old2022", "old2023", "x", "y", "z"]


def test_the_next_run_finishes_one_that_stopped(spark, scratch_dir, table, fact, monkeypatch):
    new = arrivals(spark, (1, 2023, "x"))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(FT, "upsert_batch", stop)
        with pytest.raises(InterruptedError):
            FT.apply_new_arrivals(spark, table, fact, new, f"{scratch_dir}/one")
    assert FT.apply_new_arrivals(spark, table, fact, new, f"{scratch_dir}/two") == 0
    assert fact_tags(spark, fact) == ["old2021", "old2022", "old2023", "x"]
    assert tags(spark, table)["x"] == 1


def test_drift_counts_missing_and_changed_tickets(spark):
    def built(*rows):
        return build_fact(FT.staged_arrivals(frame(spark, [line(y, tag, y, batch=1) | fields for y, tag, fields in rows])))

    same, priced = {"infraction_code": None}, {"set_fine_amount": "30"}
    full = built((2022, "a", same), (2022, "b", priced), (2022, "c", {}), (2023, "d", {"province": None}), (2024, "e", {}))
    kept = built((2022, "a", same), (2022, "b", {"set_fine_amount": "40"}), (2023, "d", {}))
    found = sorted(map(tuple, fact_drift(full, kept).collect()))
    assert found == [(2022, 3, 2, 1, 1), (2023, 1, 1, 0, 0), (2024, 1, 0, 1, 0)]


def test_drift_finds_the_survivors_of_raw_rows_in_one_shuffle(spark):
    # Rows made up for the test: one ticket published twice, kept in its later form.
    twice = FT.staged_arrivals(frame(spark, [line(2024, "a", 2024, batch=1) | {"province": p} for p in ("QC", "ON", "ON")]))
    kept = build_fact(twice.filter("province = 'QC'"))
    drift = fact_drift(twice, kept)
    assert [tuple(r) for r in drift.collect()] == [(2024, 1, 1, 0, 1)]
    plan = drift._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("RepartitionByExpression") + plan.count("Exchange rangepartitioning") == 2


def test_an_upsert_leaves_earlier_rows_of_the_year_as_written(spark, scratch_dir):
    def built(*rows):
        return build_fact(FT.staged_arrivals(frame(spark, [line(2024, tag, 2024, batch=1) | {"date_of_infraction": date} for date, tag in rows])))

    path = f"{scratch_dir}/fact"
    write_fact_partitions(built(("20240102", "a"), ("20240305", "b"), ("20240306", "c")), path)
    for step, batch in enumerate([[("20240305", "b"), ("20240307", "d")], [("20240304", "e")], [("20240307", "f"), ("20250101", "g")]]):
        assert FT.upsert_batch(spark, path, built(*batch), f"{scratch_dir}/{step}") == sorted({int(date[:4]) for date, _ in batch})
    assert fact_tags(spark, path) == ["a", "b", "c", "d", "e", "f", "g"]
    assert [FT.read_fact_table(spark, f"{scratch_dir}/{step}/partitions").count() for step in range(3)] == [3, 4, 3]
    YT.start_from(spark, path, f"{scratch_dir}/other")
    assert fact_tags(spark, f"{scratch_dir}/other") == fact_tags(spark, path)
