"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from supplymart.sources.tables import REQUIRED_COLUMNS


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in REQUIRED_COLUMNS:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_equal(spark_rows, duck_rows, columns):
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        for col, x, y in zip(columns, a, b):
            assert _close(x, y), f"column {col}: {x!r} != {y!r}\nspark={a}\nduck={b}"


def assert_matches_sql(df, sql: str, base_dir: str):
    columns = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    con = duck_connection(base_dir)
    rel = con.sql(sql)
    assert list(rel.columns) == columns, f"columns {rel.columns} != {columns}"
    rows_equal(spark_rows, rel.fetchall(), columns)
