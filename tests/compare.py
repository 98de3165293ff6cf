"""Comparing a Spark result with rows from another engine, for tests.

Rows are matched as multisets after normalising values: floats compare within a relative and absolute
tolerance, NaN equals NaN, dates and timestamps compare by value, nested rows and lists recursively.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame

from launchlens.sources.readers import table_path
from launchlens.sources.schemas import SCHEMAS


def duckdb_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base_dir, name)}')")
    return con


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "is_integer") and not isinstance(v, float):
        return float(v)
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "nan" if math.isnan(v) else f"{v:.12e}")
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, str(v))
    return tuple(k(v) for v in row)


def rows_match(spark_rows, other_rows, rel: float = 1e-9, abs_tol: float = 1e-6):
    """(ok, message): whether two row lists are equal as multisets within tolerance."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in other_rows), key=_key)
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        if not _close(a, b, rel, abs_tol):
            return False, f"first difference: {a} vs {b}"
    return True, "ok"


def compare_with_sql(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, **tol):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    other = res.fetchall()
    if names != df.columns:
        return False, f"columns differ: {df.columns} vs {names}"
    return rows_match(df.collect(), other, **tol)
