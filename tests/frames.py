"""Compare a Spark result with expected rows as a multiset, floats with tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame

from eurotally.schemas import TABLES
from eurotally.sql import reference_sql


def duck_connection(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def duck_rows(folder: str, name: str) -> tuple[list[str], list[tuple]]:
    """Columns and rows of job ``name``'s reference SQL over ``folder``."""
    con = duck_connection(folder)
    cur = con.execute(reference_sql(name))
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value + 0.0
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def _sort_key(row, float_cols):
    out = []
    for i, v in enumerate(row):
        if i in float_cols:
            continue
        out.append((0, "") if v is None else (1, str(type(v)), v))
    return tuple(out)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    """Rows must match as multisets; float columns within a relative 1e-9."""
    actual = [tuple(_norm(v) for v in r) for r in actual]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} expected"
    if not expected:
        return
    width = len(expected[0])
    float_cols = {i for i in range(width)
                  if any(isinstance(r[i], float) for r in actual + expected)}
    a_sorted = sorted(actual, key=lambda r: _sort_key(r, float_cols))
    e_sorted = sorted(expected, key=lambda r: _sort_key(r, float_cols))
    for a, e in zip(a_sorted, e_sorted):
        assert _close(a, e), f"row {a} != expected {e}"


def executed_plan(df: DataFrame) -> str:
    """The plan that ran when ``df`` was collected; shared exchanges show their input once."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
