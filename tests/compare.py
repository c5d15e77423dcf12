"""Order-free comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.6g}") if v != 0 else 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def rows_of(df) -> Counter:
    cols = df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def assert_same(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    got = rows_of(df)
    want = Counter(tuple(norm(v) for v in r) for r in con.sql(sql).fetchall())
    only_spark = list((got - want).items())[:5]
    only_sql = list((want - got).items())[:5]
    assert got == want, f"only in Spark: {only_spark}; only in SQL: {only_sql}"
