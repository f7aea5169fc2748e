"""Multiset comparison of a Spark result with rows from another engine.

Floating-point values are compared with a relative tolerance: two engines sum and
interpolate in different orders, so the last bits of a mean or quantile differ.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

REL_TOL = 1e-7
ABS_TOL = 1e-6


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    # Exact fields first, floats coarsened, so rows that differ only in float noise
    # sort next to each other.
    exact = tuple((0, "") if v is None else (1, str(v)) for v in row if not isinstance(v, float))
    approx = tuple(round(v, 3) if isinstance(v, float) else 0 for v in row)
    return exact, approx


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, other_rows, digits=None):
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in other_rows), key=_sort_key)
    assert len(got) == len(want), f"row counts differ: {len(got)} against {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"rows differ: {g} against {w}"


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}')")
    return con
