"""Comparison helpers: run reference SQL in DuckDB and compare result multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["post_messages", "fetched_pages", "invoice_lines", "invoice_csv", "loan_accounts"]


def duck(folder: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        return float(f"{float(v):.9g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_matches_sql(df, folder: str, sql: str):
    """The DataFrame equals the SQL result as a multiset (floats to 1e-6), same columns."""
    rel = duck(folder).sql(sql)
    expected = sorted([tuple(norm(x) for x in r) for r in rel.fetchall()], key=_key)
    got = sorted(rows(df), key=_key)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert len(got) == len(expected)
    bad = [(g, e) for g, e in zip(got, expected) if not _close(g, e)]
    assert not bad, bad[:3]
