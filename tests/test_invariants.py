"""Invariants: results do not depend on how the source is split; rules match a plain model."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parkledger.functions import cleaning as C
from parkledger.plans import reports as P


def test_resplit_source_gives_same_results(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    resplit = str(tmp_path / "resplit")
    spark.read.parquet(f"{folder}/ticket_rows.parquet").repartition(7).write.parquet(
        f"{resplit}/ticket_rows.parquet"
    )
    for job in (P.monthly_rollup, P.dim_infraction_codes, P.top_streets):
        a = sorted(tuple(r) for r in job(spark, folder).collect())
        b = sorted(tuple(r) for r in job(spark, resplit).collect())
        assert a == b, job.__name__
    fa = sorted(r["ticket_id"] for r in P.fact_tickets(spark, folder).collect())
    fb = sorted(r["ticket_id"] for r in P.fact_tickets(spark, resplit).collect())
    assert fa == fb


def _model_time(s: str | None) -> str:
    """Plain-Python statement of the clock-time rule."""
    if s is None or s == "" or s in C.MISSING_TOKENS:
        v = 0
    else:
        try:
            x = float(s.strip())
            v = int(x) if math.isfinite(x) and abs(x) < 9e18 else 0
        except ValueError:
            v = 0
    return f"{v:04d}"


def _model_code(s: str | None):
    if s is None or s == "" or s in C.MISSING_TOKENS:
        return None
    try:
        x = float(s.strip())
    except ValueError:
        return None
    if not math.isfinite(x):
        return None
    v = int(x)
    return v if -(2**31) <= v < 2**31 else None


numbers = st.one_of(
    st.integers(min_value=-99999, max_value=99999).map(str),
    st.floats(min_value=-99999, max_value=99999, allow_nan=False).map(lambda f: f"{f:.3f}"),
    st.sampled_from(["", " 930", "930 ", "9:30", "N/A", "x", "12a", "-", "+15", "1e3", " 7.9 "]),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=40))
def test_time_and_code_rules_match_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(C.normalize_time(F.col("v")).alias("t"), C.parse_code(F.col("v")).alias("c")).collect()
    for v, r in zip(values, got):
        assert r["t"] == _model_time(v), v
        assert r["c"] == _model_code(v), v
