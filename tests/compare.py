"""Comparing a Spark result with a DuckDB statement over the same folder of tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` with every ``<name>.parquet`` of ``folder`` registered as view ``name``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _cell(v):
    """A comparable form of one value: numbers as floats, dates as datetimes, nulls as None."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return None if isinstance(v, float) and math.isnan(v) else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _cell(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_cell(x) for x in rec))
    return sorted(out, key=_sort_key)


def _sort_key(row: tuple) -> str:
    return repr(tuple(round(x, 2) if isinstance(x, float) else x for x in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, folder: str, sql: str, columns: list[str] | None = None) -> int:
    """Assert the Spark result equals the statement's result as a multiset of rows; return the row count."""
    ours = spark_df.toPandas()
    theirs = duckdb_result(folder, sql)
    columns = columns or list(theirs.columns)
    missing = [c for c in columns if c not in ours.columns]
    assert not missing, f"columns {missing} absent from the Spark result"
    a, b = rows_of(ours, columns), rows_of(theirs, columns)
    if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
        extra = [r for r in a if r not in b][:5]
        lacking = [r for r in b if r not in a][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only ours: {extra}; only expected: {lacking}"
        )
    return len(a)
