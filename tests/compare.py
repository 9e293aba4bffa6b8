"""Comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["categories", "collect_requests", "captures", "staged_offers", "price_history"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, Decimal):
        return ("num", f"{v:.6f}")
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("num", f"{round(v, 9):.6f}")
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", f"{Decimal(v):.6f}")
    if isinstance(v, (list, tuple)):
        return ("list", tuple(norm(x) for x in v))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("v", v)


def spark_rows(df, columns):
    return [tuple(norm(r[c]) for c in columns) for r in df.collect()]


def duck_rows(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(norm(x) for x in row) for row in res.fetchall()]


def key(row):
    return repr(row)


def assert_same(df, con, sql, ordered: bool = False):
    cols, expected = duck_rows(con, sql)
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    got = spark_rows(df, cols)
    if not ordered:
        got, expected = sorted(got, key=key), sorted(expected, key=key)
    assert len(got) == len(expected), (len(got), len(expected))
    diffs = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not diffs, f"{len(diffs)} rows differ; first: {diffs[:3]}"
