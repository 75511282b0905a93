"""Comparing Spark results with DuckDB results as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb


def normalize(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((normalize(k), normalize(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normalize(x) for x in v)
    return v


def _sort_key(row):
    def key(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6g}")
        return (1, repr(v))

    return tuple(key(x) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_same_bag(spark_df, tables_dir: str, sql: str) -> None:
    names, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = sorted((tuple(normalize(x) for x in r) for r in spark_df.collect()), key=_sort_key)
    want = sorted((tuple(normalize(x) for x in r) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} duckdb {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"first difference: spark {g} duckdb {w}"
