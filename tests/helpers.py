"""Result comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    cols = ", ".join(columns)
    return [tuple(_norm(v) for v in r) for r in con.execute(f"SELECT {cols} FROM ({sql})").fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert not missing and not extra, f"missing {missing} extra {extra} ({len(actual)} vs {len(expected)})"


def assert_matches_sql(df, con, sql: str):
    assert_same_rows(rows_of(df), sql_rows(con, sql, df.columns))
