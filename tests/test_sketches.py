"""Estimates stay within their promised error of the exact answers."""

from __future__ import annotations

import bisect

import duckdb
import pytest

from conftest import data_dir
from loglens.operators import sketches
from loglens.plans import queries

FOLDERS = ["sf0.01", "sf0.1", "odd"]


def _exact(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in ("staged_requests", "log_fields"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_clients(spark, folder):
    tables_dir = f"{data_dir()}/{folder}"
    exact = _exact(tables_dir, "SELECT count(*) FROM (SELECT DISTINCT client_ip FROM staged_requests)")[0][0]
    got = queries.approx_distinct_clients(spark, tables_dir).collect()[0].distinct_clients
    assert abs(got - exact) <= 0.02 * exact


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("key", ["client_ip", "route"])
def test_heavy_hitters(spark, folder, key):
    tables_dir = f"{data_dir()}/{folder}"
    n = _exact(tables_dir, "SELECT count(*) FROM staged_requests")[0][0]
    exact = dict(_exact(tables_dir, f"SELECT {key}, count(*) FROM staged_requests WHERE {key} IS NOT NULL GROUP BY 1"))
    query = queries.approx_heavy_clients if key == "client_ip" else queries.approx_heavy_routes
    got = {row[0]: row[1] for row in query(spark, tables_dir).collect()}
    for value, count in exact.items():
        if count >= 0.01 * n:
            assert value in got
        if count < 0.005 * n:
            assert value not in got
    for value, estimate in got.items():
        assert abs(estimate - exact[value]) <= 0.05 * exact[value]


@pytest.mark.parametrize("folder", FOLDERS)
def test_size_quantiles(spark, folder):
    tables_dir = f"{data_dir()}/{folder}"
    values = sorted(
        r[0] for r in _exact(tables_dir, "SELECT response_bytes FROM staged_requests WHERE response_bytes IS NOT NULL")
    )
    n = len(values)
    rows = {r.p: r.response_bytes for r in queries.approx_size_quantiles(spark, tables_dir).collect()}
    assert sorted(rows) == [0.5, 0.9, 0.99]
    for p, answer in rows.items():
        first = bisect.bisect_left(values, answer) + 1
        last = bisect.bisect_right(values, answer)
        assert first <= last, "answer must be one of the values"
        target = p * n
        assert first - 0.01 * n <= target <= last + 0.01 * n


def test_size_quantiles_empty(spark):
    df = spark.createDataFrame([(None,), (None,)], "response_bytes bigint")
    rows = sketches.approx_quantiles(df, "response_bytes").collect()
    assert [(r.p, r.response_bytes) for r in rows] == [(0.5, None), (0.9, None), (0.99, None)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_profile_distinct(spark, folder):
    tables_dir = f"{data_dir()}/{folder}"
    columns = queries.LOG_FIELDS_COLUMNS
    sql = " UNION ALL ".join(f"SELECT '{c}', count(DISTINCT {c}) FROM log_fields" for c in columns)
    exact = dict(_exact(tables_dir, sql))
    got = {r.column_name: r.approx_distinct for r in queries.approx_profile_distinct(spark, tables_dir).collect()}
    assert set(got) == set(columns)
    for c in columns:
        assert abs(got[c] - exact[c]) <= 0.05 * exact[c]


def test_distinct_counts_null_once(spark):
    df = spark.createDataFrame([("a",), ("A",), (None,), (None,), ("a",)], "client_ip string")
    assert sketches.approx_distinct(df, "client_ip").collect()[0][0] == 3.0
    empty = spark.createDataFrame([], "client_ip string")
    assert sketches.approx_distinct(empty, "client_ip").collect()[0][0] == 0.0


@pytest.mark.parametrize("buckets", [1, 7, 64])
def test_bucket_count_does_not_change_answers(spark, buckets):
    tables_dir = f"{data_dir()}/sf0.01"
    staged = spark.read.parquet(f"{tables_dir}/staged_requests.parquet")
    exact = staged.select("client_ip").distinct().count()
    got = sketches.approx_distinct(staged, "client_ip", buckets=buckets).first()[0]
    assert abs(got - exact) <= 0.02 * exact
    heavy = {r.client_ip for r in sketches.heavy_hitters(staged, "client_ip", buckets=buckets).collect()}
    assert heavy == {r.client_ip for r in queries.approx_heavy_clients(spark, tables_dir).collect()}
    q1 = [r.response_bytes for r in sketches.approx_quantiles(staged, "response_bytes", buckets=buckets).collect()]
    assert len(q1) == 3 and all(v is not None for v in q1)


def test_quantiles_of_a_double_column(spark):
    values = [float(i % 997) / 7.0 for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    ordered = sorted(values)
    n = len(ordered)
    for row in sketches.approx_quantiles(df, "x").collect():
        first = bisect.bisect_left(ordered, row.x) + 1
        last = bisect.bisect_right(ordered, row.x)
        assert first <= last and first - 0.01 * n <= row.p * n <= last + 0.01 * n


def test_empty_text_is_a_value(spark):
    df = spark.createDataFrame([("",), ("",), (None,)], "c string")
    assert sketches.approx_profile_distinct(df).first().approx_distinct == 1
    assert sketches.approx_distinct(df, "c").first()[0] == 2
