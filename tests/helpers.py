"""Comparison helpers: Spark results against DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb

from ledgermatch.sources.schemas import FEEDS


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every feed of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("SET memory_limit = '6GB'")
    con.execute("SET threads = 4")
    con.execute(f"SET temp_directory = '{tempfile.mkdtemp(prefix='ledgermatch-duck-')}'")
    for name in FEEDS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return round(float(v), 6) + 0.0
    except ImportError:
        pass
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return normalize([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    return normalize(con.execute(sql).fetchall())


def assert_same(df, con, sql, tol=1e-6):
    """Same column names, and the same rows in any order."""
    names = [d[0] for d in con.execute(sql).description]
    assert list(df.columns) == names, (df.columns, names)
    got, want = spark_rows(df), duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tol * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)
    return got
