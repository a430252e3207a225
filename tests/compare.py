"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", str(x)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def _canon(rows):
    out = []
    for r in rows:
        out.append(tuple(round(x, 6) if isinstance(x, float) else x for x in r))
    return sorted(rows, key=lambda r: _key(tuple(round(x, 6) if isinstance(x, float) else x for x in r)))


def assert_same(df, con, sql, check_columns=True):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    if check_columns:
        assert s_cols == d_cols, f"columns differ:\n spark {s_cols}\n duck  {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} duck {len(d_rows)}"
    s_sorted, d_sorted = _canon(s_rows), _canon(d_rows)
    for a, b in zip(s_sorted, d_sorted):
        assert all(_close(x, y) for x, y in zip(a, b)), f"row differs:\n spark {a}\n duck  {b}"
