"""Comparison of Spark results with pandas results as bags of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import pandas as pd


def _value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.hour == v.minute == v.second == v.microsecond == 0:
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_value(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, label: str = "") -> None:
    columns = list(got.columns)
    assert list(expected.columns) == columns or set(expected.columns) >= set(columns), (
        label,
        list(expected.columns),
        columns,
    )
    a = rows(got, columns)
    b = rows(expected, columns)
    if a != b:
        ca, cb = Counter(a), Counter(b)
        only_got = list((ca - cb).elements())[:5]
        only_exp = list((cb - ca).elements())[:5]
        raise AssertionError(f"{label}: {len(a)} vs {len(b)} rows; only in result {only_got}; only expected {only_exp}")
