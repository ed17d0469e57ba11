"""Compare a DataFrame with SQL run on DuckDB over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("entities", "dump_lines", "dump_files", "documents", "embeddings")


def duck(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same(df, sql: str, tables_dir: str, ordered: bool = False) -> int:
    got = rows_of(df)
    cols, want_raw = duck(sql, tables_dir)
    want = [tuple(norm(x) for x in r) for r in want_raw]
    assert list(df.columns) == cols, (df.columns, cols)
    if ordered:
        assert got == want
    else:
        diff_a = Counter(got) - Counter(want)
        diff_b = Counter(want) - Counter(got)
        assert not diff_a and not diff_b, (
            f"extra {list(diff_a.items())[:5]} missing {list(diff_b.items())[:5]}")
    return len(got)
