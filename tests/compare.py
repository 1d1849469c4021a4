"""Comparing a Spark result with a plain-SQL statement run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "quote_records",
    "quote_lines",
    "quote_files",
    "stage_pair_lines",
    "stage_count_lines",
)


def duck(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 9)) if not math.isnan(v) else ("nan",)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(df, base_dir: str, sql: str):
    cols, expected = duck(base_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = sorted(rows_of(df), key=repr)
    want = sorted([tuple(_norm(x) for x in r) for r in expected], key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
