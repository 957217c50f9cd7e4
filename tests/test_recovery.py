"""Damaged files, tables without rows, and jobs that stop and start again. All input is made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from parkledger.functions.cleaning import normalize_time, parse_code
from parkledger.operators.fact import build_fact
from parkledger.plans import fact_table as FT
from parkledger.plans import raw_table as RT
from parkledger.plans.storage import write_fact_partitions
from parkledger.schemas import SOURCE_FIELDS
from parkledger.streaming.arrivals import ArrivalFactStream, merge_into_fact

HEADER = "tag_number_masked,date_of_infraction,infraction_description"


def line(year, tag, resource_year, batch=None, arrival=1):
    fields = dict.fromkeys(SOURCE_FIELDS)
    fields |= {"tag_number_masked": tag, "date_of_infraction": f"{year}0105", "infraction_code": "5", "time_of_infraction": "930"}
    row = {"source_file": "f.csv", "resource_name": f"parking-tickets-{resource_year}", **fields}
    if batch is not None:
        row = {"arrival_id": arrival, "batch_id": batch, "arrived_at": dt.datetime(2024, 2, 1, 8), "source_file": "f.csv", **fields}
    return row


def frame(spark, rows, like=None):
    names = list(like or rows[0])
    kinds = {"arrival_id": "long", "batch_id": "long", "arrived_at": "timestamp"}
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], ", ".join(f"{n} {kinds.get(n, 'string')}" for n in names))


def staged(spark, rows):
    return FT.staged_arrivals(frame(spark, rows, like=line(2024, "x", 2024, batch=1)))


def test_only_plain_decimals_are_numbers(spark):
    cells = ["5.0", "1e3", "-5", " 7 ", ".5", "5D", "930f", "0x1p3", "1_0", "inf", "", None]
    found = spark.createDataFrame([(c,) for c in cells], "c string").select("c", parse_code("c").alias("code"), normalize_time("c").alias("time")).collect()
    numbers = {"5.0": (5, "0005"), "1e3": (1000, "1000"), "-5": (-5, "-005"), " 7 ": (7, "0007"), ".5": (0, "0000")}
    assert {r.c: (r.code, r.time) for r in found} == {c: numbers.get(c, (None, "0000")) for c in cells}


def test_a_reload_with_only_strays_removes_the_years_old_rows(spark, scratch_dir):
    table = f"{scratch_dir}/raw"
    RT.reload_years(spark, table, frame(spark, [line(2019, "old", 2019), line(2020, "kept", 2020)]), [2019, 2020], f"{scratch_dir}/first")
    strays = frame(spark, [line(2020, "stray", 2019)])

    def stop(year, step):
        if step == "committed":
            raise InterruptedError

    try:
        RT.reload_years(spark, table, strays, [2019], f"{scratch_dir}/second", stop)
    except InterruptedError:
        pass
    RT.reload_years(spark, table, strays, [2019], f"{scratch_dir}/second")
    assert sorted(r.tag_number_masked for r in RT.read_raw_table(spark, table).collect()) == ["kept", "stray"]


def test_a_fact_without_rows_can_be_read_merged_and_restarted(spark, scratch_dir):
    path, state = f"{scratch_dir}/fact", f"{scratch_dir}/state"
    write_fact_partitions(build_fact(staged(spark, [])), path)
    assert FT.read_fact_table(spark, path).count() == 0
    assert FT.high_water(FT.read_fact_table(spark, path)) is None
    assert FT.upsert_batch(spark, path, FT.read_fact_table(spark, path), f"{scratch_dir}/upsert") == []
    assert ArrivalFactStream(spark, path, state).high_water is None
    restarted = ArrivalFactStream(spark, path, state)
    assert restarted.high_water is None
    assert restarted.late_arrivals().count() == 0
    restarted.process(frame(spark, [line(2024, "a", 2024, batch=1)]), 0)
    assert FT.read_fact_table(spark, path).count() == 1


def test_a_batch_of_late_arrivals_leaves_the_fact(spark, scratch_dir):
    path = f"{scratch_dir}/fact"
    write_fact_partitions(build_fact(staged(spark, [line(2024, "a", 2024, batch=1)])), path)
    stream = ArrivalFactStream(spark, path, f"{scratch_dir}/state")
    stream.process(frame(spark, [line(2023, "late", 2023, batch=1)]), 0)
    assert [r.tag_number_masked for r in FT.read_fact_table(spark, path).collect()] == ["a"]
    assert stream.late_arrivals().count() == 1


def test_a_repeated_merge_restores_a_year_that_a_stopped_swap_lost(spark, scratch_dir):
    path, lost = f"{scratch_dir}/fact", f"{scratch_dir}/lost"
    old, new = [line(2023, "b", 2023, batch=1), line(2024, "a", 2024, batch=1)], [line(2024, "c", 2024, batch=1)]
    write_fact_partitions(build_fact(staged(spark, old)), path)
    merge_into_fact(spark, path, staged(spark, new), f"{scratch_dir}/merge")
    # The state a swap leaves if it stops after removing the year's old files.
    write_fact_partitions(FT.read_fact_table(spark, path).filter("infraction_year <> 2024"), lost)
    merge_into_fact(spark, lost, staged(spark, new), f"{scratch_dir}/merge")
    assert sorted(r.tag_number_masked for r in FT.read_fact_table(spark, lost).collect()) == ["a", "b", "c"]


def test_a_batch_meets_only_tickets_of_its_own_days_and_later(spark, scratch_dir):
    path = f"{scratch_dir}/fact"
    days = [{**line(2024, tag, 2024, batch=1), "date_of_infraction": date} for tag, date in (("a", "20240105"), ("b", "20240203"), ("c", "20240301"))]
    write_fact_partitions(build_fact(staged(spark, days)), path)
    earlier, others = FT.split_years(FT.read_fact_table(spark, path), [2024], dt.date(2024, 2, 3))
    assert [r.tag_number_masked for r in earlier.collect()] == ["a"]
    assert sorted(r.tag_number_masked for r in others.collect()) == ["b", "c"]
    again = FT.keyed_batch(FT.cleaned_arrivals(frame(spark, [{**days[1], "province": "QC"}])), None)
    assert FT.upsert_batch(spark, path, again, f"{scratch_dir}/upsert") == [2024]
    merge_into_fact(spark, path, staged(spark, [{**days[2], "infraction_description": "a"}]), f"{scratch_dir}/merge")
    kept = {r.tag_number_masked: (r.province, r.infraction_description) for r in FT.read_fact_table(spark, path).collect()}
    assert kept == {"a": (None, "nan"), "b": ("QC", "nan"), "c": (None, "a")}
