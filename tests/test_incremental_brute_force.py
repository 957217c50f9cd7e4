"""Incremental and streaming fact maintenance against a step-by-step DuckDB model."""

from __future__ import annotations

import collections

import duckdb
import pytest

from parkledger.operators.fact import FACT_TICKETS_SQL
from parkledger.operators.raw import RAW_TICKETS_SQL
from parkledger.operators.staging import ENRICHED_TICKETS_SQL, STAGED_TICKETS_SQL
from parkledger.plans import incremental as I
from parkledger.streaming import jobs as S

FACT_COLS = "ticket_id, tag_number_masked, infraction_date, infraction_code, infraction_description, " \
    "set_fine_amount, time_of_infraction, location1, location2, officer_tag_number, province"
KEY = ["tag_number_masked", "infraction_date", "time_of_infraction", "infraction_code", "location2"]


def _chain(where: str = "") -> str:
    staged = STAGED_TICKETS_SQL + (f" AND {where}" if where else "")
    return f"WITH raw AS ({RAW_TICKETS_SQL}), staged AS ({staged}), enriched AS ({ENRICHED_TICKETS_SQL}), " \
        f"fact AS ({FACT_TICKETS_SQL}) SELECT {FACT_COLS} FROM fact"


@pytest.fixture(scope="module")
def con(data_dir):
    folder = f"{data_dir}/sf0.001"
    c = duckdb.connect()
    c.execute(f"CREATE TABLE rows0 AS SELECT * FROM read_parquet('{folder}/ticket_rows.parquet')")
    c.execute(f"CREATE TABLE arrivals AS SELECT * FROM read_parquet('{folder}/ticket_arrivals.parquet')")
    return c


def _bag(rows):
    return collections.Counter(tuple(None if v is None else str(v) for v in r) for r in rows)


def _spark_bag(df):
    return _bag(df.selectExpr(*FACT_COLS.split(", ")).collect())


def test_thirty_batches_match_model(spark, con, data_dir):
    con.execute("CREATE OR REPLACE VIEW ticket_rows AS SELECT * FROM rows0")
    con.execute(f"CREATE OR REPLACE TABLE f AS {_chain()}")
    for k in range(1, 31):
        con.execute(
            "CREATE OR REPLACE VIEW ticket_rows AS SELECT source_file, resource_name, tag_number_masked, "
            "date_of_infraction, infraction_code, infraction_description, set_fine_amount, time_of_infraction, "
            "location1, location2, officer_tag_number, province FROM rows0 UNION ALL SELECT source_file, NULL, "
            "tag_number_masked, date_of_infraction, infraction_code, infraction_description, set_fine_amount, "
            f"time_of_infraction, location1, location2, officer_tag_number, province FROM arrivals WHERE batch_id <= {k}"
        )
        d = con.execute("SELECT max(infraction_date) FROM f").fetchone()[0]
        where = f"date_of_infraction >= DATE '{d}'" if d else ""
        con.execute(f"CREATE OR REPLACE TABLE s AS {_chain(where)}")
        con.execute("CREATE OR REPLACE TABLE f AS SELECT * FROM f WHERE ticket_id NOT IN (SELECT ticket_id FROM s) "
                    "UNION ALL SELECT * FROM s")
    expected = _bag(con.execute(f"SELECT {FACT_COLS} FROM f").fetchall())
    got = _spark_bag(I.apply_arrivals_incremental(spark, f"{data_dir}/sf0.001"))
    assert got == expected


def test_stream_matches_model(spark, con, data_dir):
    con.execute("CREATE OR REPLACE VIEW ticket_rows AS SELECT * FROM rows0")
    con.execute(f"CREATE OR REPLACE TABLE f0 AS {_chain()}")
    d0 = con.execute("SELECT max(infraction_date) FROM f0").fetchone()[0]
    con.execute(
        "CREATE OR REPLACE VIEW ticket_rows AS SELECT source_file, 'a' AS resource_name, tag_number_masked, "
        "date_of_infraction, infraction_code, infraction_description, set_fine_amount, time_of_infraction, "
        "location1, location2, officer_tag_number, province FROM arrivals"
    )
    con.execute(f"CREATE OR REPLACE TABLE a AS {_chain(f'date_of_infraction >= DATE {chr(39)}{d0}{chr(39)}')}")
    con.execute(
        "CREATE OR REPLACE VIEW ticket_rows AS SELECT source_file, resource_name, tag_number_masked, "
        "date_of_infraction, infraction_code, infraction_description, set_fine_amount, time_of_infraction, "
        "location1, location2, officer_tag_number, province FROM rows0 UNION ALL SELECT source_file, NULL, "
        "tag_number_masked, date_of_infraction, infraction_code, infraction_description, set_fine_amount, "
        "time_of_infraction, location1, location2, officer_tag_number, province FROM arrivals"
    )
    con.execute(f"CREATE OR REPLACE TABLE merged AS {_chain(f'date_of_infraction >= DATE {chr(39)}{d0}{chr(39)}')}")
    same = " AND ".join(f"x.{k} IS NOT DISTINCT FROM y.{k}" for k in KEY)
    expected = _bag(
        con.execute(
            f"SELECT {FACT_COLS} FROM f0 x WHERE NOT EXISTS (SELECT 1 FROM a y WHERE {same}) "
            f"UNION ALL SELECT {FACT_COLS} FROM merged x WHERE EXISTS (SELECT 1 FROM a y WHERE {same})"
        ).fetchall()
    )
    got = _spark_bag(S.stream_arrivals_into_fact(spark, f"{data_dir}/sf0.001"))
    assert got == expected
