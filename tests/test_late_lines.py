"""Late lines per host: the join with the registry and the lateness rule,
recomputed by DuckDB over the same staged lines."""

from __future__ import annotations

import contextlib
import io
import os
from collections import Counter

import duckdb
import pytest

from compare import normalise, spark_rows
from conftest import data_dir
from loglens.operators import delivery
from loglens.plans import incremental, queries

LATE_SQL = """
WITH s AS (
  SELECT l.*, f.host, f.rotated_at,
         CASE WHEN l.request_date IS NOT NULL
                   AND regexp_full_match(l.request_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN CAST(l.request_date AS TIMESTAMP) + CAST(l.request_time AS INTERVAL) END AS written
  FROM staged l JOIN files f USING (file_name))
SELECT host, count(*) AS lines,
       count(*) FILTER (WHERE written < rotated_at) AS late_lines,
       max(CASE WHEN written < rotated_at THEN epoch(rotated_at) - epoch(written) END)::BIGINT AS max_delay_seconds
FROM s GROUP BY host
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_lines_match_sql(spark, scratch, folder):
    tables_dir = f"{data_dir()}/{folder}"
    staged_path = os.path.join(scratch, "staged")
    incremental.stage_lines(spark.read.parquet(f"{tables_dir}/log_lines.parquet")).write.parquet(staged_path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW staged AS SELECT * FROM read_parquet('{staged_path}/*.parquet')")
    con.execute(f"CREATE VIEW files AS SELECT * FROM read_parquet('{tables_dir}/log_files.parquet')")
    expected = Counter(tuple(normalise(v) for v in row) for row in con.execute(LATE_SQL).fetchall())
    assert spark_rows(queries.late_lines_by_host(spark, tables_dir)) == expected


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_registry_broadcast_only_when_small(spark):
    tables_dir = f"{data_dir()}/sf0.01"
    lines = incremental.stage_lines(spark.read.parquet(f"{tables_dir}/log_lines.parquet"))
    files = spark.read.parquet(f"{tables_dir}/log_files.parquet")
    assert "BroadcastHashJoin" in _plan(delivery.late_lines_by_host(lines, files))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(delivery.late_lines_by_host(lines, files))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
