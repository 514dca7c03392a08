"""Bag comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("api_feeds", "run_log", "watchlist_entries", "series_docs", "overview_docs",
          "bar_lines", "company_files")


class Result:
    """Rows of a DuckDB result as Python values, with column names."""

    def __init__(self, cursor):
        self.columns = [d[0] for d in cursor.description]
        self.rows = cursor.fetchall()


def duck(folder: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return Result(con.execute(sql))


def duck_frames(sql: str, **frames) -> Result:
    con = duckdb.connect()
    for name, pdf in frames.items():
        con.register(name, pdf)
    return Result(con.execute(sql))


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(records, positions) -> list[tuple]:
    out = [tuple(_norm(rec[i]) for i in positions) for rec in records]
    return sorted(out, key=repr)


def assert_same_bag(spark_df, expected: Result, rel: float = 1e-6) -> None:
    cols = list(spark_df.columns)
    got = _rows([tuple(r) for r in spark_df.collect()], range(len(cols)))
    want = _rows(expected.rows, [expected.columns.index(c) for c in cols])
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
