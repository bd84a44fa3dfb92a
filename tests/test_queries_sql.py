"""Every named query that has an SQL statement returns what DuckDB returns,
on the regular tables and on the copy with nulls and repeated keys."""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import data_dir
from loglens.plans import insights, queries

WITH_SQL = {
    name: (getattr(module, name), sql)
    for module in (queries, insights)
    for constant, sql in vars(module).items()
    if constant.endswith("_SQL") and callable(getattr(module, name := constant.removesuffix("_SQL").lower(), None)) and constant != "LATEST_REQUESTS_SQL"
}


def test_sql_list_is_not_empty():
    assert len(WITH_SQL) >= 20


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_query_matches_sql(spark, name, folder):
    tables_dir = f"{data_dir()}/{folder}"
    query, sql = WITH_SQL[name]
    assert_same(query(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_query_matches_sql_with_ansi_off(spark, name):
    tables_dir = f"{data_dir()}/sf0.01"
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        query, sql = WITH_SQL[name]
        assert_same(query(spark, tables_dir), tables_dir, sql)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
