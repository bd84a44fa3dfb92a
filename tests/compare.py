"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb


def normalise(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float | decimal.Decimal):
        value = float(value)
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, datetime.datetime | datetime.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, list | tuple):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in df.collect())


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for table in Path(tables_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{table}')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    rows = Counter(tuple(normalise(v) for v in row) for row in cursor.fetchall())
    return names, rows


def assert_same(df, tables_dir: str, sql: str) -> None:
    names, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == names, (df.columns, names)
    got = spark_rows(df)
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(f"rows differ: missing {missing}, extra {extra}")
