"""Run a report statement on DuckDB over the same Parquet tables and compare
it with the Spark result, row for row, after a canonical rounding."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

DOUBLE_DIGITS = 6


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    """A connection with every Parquet file under ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in sorted(os.listdir(root)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{root}/{name}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, DOUBLE_DIGITS) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), DOUBLE_DIGITS) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _canon(x)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return tuple(_canon(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in row)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, sorted((tuple(_canon(r[c]) for c in cols) for r in df.collect()), key=_sort_key)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((tuple(_canon(x) for x in r) for r in rel.fetchall()), key=_sort_key)


def diff(df: DataFrame, con, sql: str, tolerance: float = 1e-5) -> list[str]:
    """Differences between the job result and the statement; empty when equal."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = sql_rows(con, sql)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: spark={s_cols} sql={d_cols}")
        return problems
    if len(s_rows) != len(d_rows):
        problems.append(f"row count differs: spark={len(s_rows)} sql={len(d_rows)}")
    for a, b in zip(s_rows, d_rows):
        if a != b:
            bad = [c for c, x, y in zip(s_cols, a, b) if not _close(x, y, tolerance)]
            if bad:
                problems.append(f"first differing row, columns {bad}: spark={a} sql={b}")
                break
    return problems


def _close(x, y, tol):
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    return x == y
