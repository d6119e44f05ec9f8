"""Comparing a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb


def canonical(value):
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return canonical(value.tolist())
    if isinstance(value, dt.datetime):
        return round(value.timestamp(), 6)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, bool):
        return bool(value)
    return value


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(canonical(v) for v in row) for row in rel.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(canonical(v) for v in row) for row in df.collect())


def diff(expected: Counter, actual: Counter, limit: int = 3) -> str:
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    return (f"expected {sum(expected.values())} rows, got {sum(actual.values())}; "
            f"missing e.g. {missing}; unexpected e.g. {extra}")
