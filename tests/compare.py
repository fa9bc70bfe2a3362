"""Comparing a Spark result with DuckDB reference SQL over the same tables.

Both sides are reduced to sorted lists of canonical rows: timestamps as UTC
instants, floats compared with a relative tolerance, NaN equal to NULL.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "customer_rows", "customer_deletes", "lake_objects", "input_records", "sample_people",
    "customer", "part", "orders",
)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.UTC).replace(tzinfo=None)
        return v
    return v


def _sort_key(row):
    return tuple((v is None, "" if v is None else (f"{v:.6g}" if isinstance(v, float) else str(v))) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(spark_df, sql: str, tables_dir: str, ordered: bool = False) -> str | None:
    """None when equal, else a short description of the first difference."""
    names, expected = duck_rows(sql, tables_dir)
    if list(spark_df.columns) != names:
        return f"columns differ: {spark_df.columns} vs {names}"
    got = [tuple(_canon(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_canon(v) for v in r) for r in expected]
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for g, w in zip(got, want, strict=True):
        if not all(_close(a, b) for a, b in zip(g, w, strict=True)):
            return f"first differing row: {g} vs {w}"
    return None
