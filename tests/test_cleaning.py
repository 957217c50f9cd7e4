"""Cleaning rules on single values, including odd inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parkledger.functions import calendar as K
from parkledger.functions import cleaning as C


def _one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "value, expected",
    [
        ("20190304", dt.date(2019, 3, 4)),
        (" 20190304\t", dt.date(2019, 3, 4)),
        (" 20190304", dt.date(2019, 3, 4)),
        ("20190304.0", None),
        ("2019-03-04", None),
        ("20150431", None),
        ("2O190304", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_ticket_date(spark, value, expected):
    assert _one(spark, C.parse_ticket_date, value) == expected


@pytest.mark.parametrize(
    "value, expected",
    [
        ("930", "0930"),
        ("-5", "-005"),
        ("12345", "12345"),
        ("930.0", "0930"),
        (" 845", "0845"),
        ("0930 ", "0930"),
        ("9:30", "0000"),
        ("", "0000"),
        ("N/A", "0000"),
        (None, "0000"),
        ("2400", "2400"),
        ("-15.7", "-015"),
        ("Infinity", "0000"),
    ],
)
def test_normalize_time(spark, value, expected):
    assert _one(spark, C.normalize_time, value) == expected


@pytest.mark.parametrize("value, expected", [("5", 5), ("5.0", 5), (" 5 ", 5), ("x", None), ("0", 0), ("NaN", None)])
def test_parse_code(spark, value, expected):
    assert _one(spark, C.parse_code, value) == expected


@pytest.mark.parametrize(
    "value, expected",
    [("30", Decimal("30.00")), ("30.00", Decimal("30.00")), ("$30", None), ("30,00", None), ("N/A", None), ("-", None)],
)
def test_parse_fine(spark, value, expected):
    assert _one(spark, C.parse_fine, value) == expected


@pytest.mark.parametrize(
    "value, expected",
    [(None, "NAN"), ("", "NAN"), ("nan", "NAN"), ("  20 edward st ", "20 EDWARD ST"), ("\tab  c ", "AB  C")],
)
def test_clean_location(spark, value, expected):
    assert _one(spark, C.clean_location, value) == expected


def test_missing_tokens_are_exact(spark):
    assert _one(spark, C.missing_to_null, " NA") == " NA"
    for token in C.MISSING_TOKENS:
        assert _one(spark, C.missing_to_null, token) is None


@pytest.mark.parametrize(
    "time, bucket",
    [("0559", "Night"), ("0600", "Morning"), ("1159", "Morning"), ("1200", "Afternoon"), ("1759", "Afternoon"),
     ("1800", "Evening"), ("2259", "Evening"), ("2300", "Night"), ("-005", None), ("1234\n", None)],
)
def test_bucket_edges(spark, time, bucket):
    assert _one(spark, lambda c: K.time_of_day_bucket(K.infraction_hour(c)), time) == bucket


def test_white_space_of_any_kind_is_removed_at_either_end_only(spark):
    # Texts made up for the test.
    texts = ["", "a", "é", "\x7f", "a b", *[t for w in C.WHITESPACE for t in (w, f"{w}a", f"a{w}", f"{w}a{w}b{w}{w}", f"é{w}")]]
    df = spark.createDataFrame([(t,) for t in texts], "v string").select("v", C.strip_unicode("v").alias("r"))
    assert [r["r"] for r in df.collect()] == [t.strip() for t in texts]
