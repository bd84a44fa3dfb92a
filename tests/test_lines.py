"""The line split and line checks against the brute-force scanners, on the
stored lines and on hand-made edge lines."""

from __future__ import annotations

from collections import Counter

import duckdb
import pandas as pd
import pytest

from brute_force import is_blank, line_defect, split_line
from compare import normalise, spark_rows
from conftest import data_dir
from loglens.operators.delivery import classify_lines
from loglens.plans import queries
from loglens.schema import RAW_FIELDS
from loglens.sources.text import parse_lines

EDGE_LINES = [
    '10.0.0.1 - - [15/Jul/2009:23:58:59 -0700] "GET /a?x=1?y HTTP/1.1" 200 16777217',
    '10.0.0.2 - "" [15/Jul/2009:14:58:59 -0700] "GET / HTTP/1.1" 304 -',
    '10.0.0.3 - - [15/Jul/2009:14:58:59 -0700] "-" 400 -',
    '10.0.0.4 - ann lee [15/Jul/2009:14:58:59 -0700] "GET /c HTTP/1.1" 401 7',
    '10.0.0.5 - - [31/Feb/2024:01:02:03 -0800] "POST /B/#top HTTP/1.1" 400 0',
    '10.0.0.6 - - [1/jan/2024:01:02 -0800] "GET /d HTTP/1.1" 404 5 "http://r" "UA 1"',
    "junk",
    "",
    "   ",
    "a  b",
    "trailing space ",
    'q "unclosed quote',
    'q "escaped \\" quote" z',
    'q "back\\slash" z',
    'q "inner"quote" z',
    'q "ends with escape\\"',
    '"" x',
    "x\r",
    "x\r\r",
    '"\\x16\\x03\\x01"',
    "\x00\x00\x00",
    "a\tb c",
    "10.0.0.7 - - [02/Mar/2026:02:36:52 -0300] \"GET /" + "x" * 5000 + " HTTP/1.1\" 200 1",
]


def _local_rows(lines):
    rows = Counter()
    for file_name, line_no, line in lines:
        if is_blank(line):
            continue
        rows[(file_name, line_no, *split_line(line))] += 1
    return rows


def test_edge_lines_split_like_the_scanner(spark):
    data = [("f", i, line) for i, line in enumerate(EDGE_LINES)]
    df = spark.createDataFrame(data, "file_name string, line_no bigint, line string")
    got = spark_rows(parse_lines(df, keep=("file_name", "line_no")))
    assert got == _local_rows(data)


def test_edge_line_values():
    assert split_line(EDGE_LINES[3])[:8] == [
        "10.0.0.4", "-", "ann", "lee", "[15/Jul/2009:14:58:59", "-0700]", "GET /c HTTP/1.1", "401",
    ]
    assert split_line('q "escaped \\" quote" z')[:3] == ["q", 'escaped " quote', "z"]
    assert split_line('q "inner"quote" z')[:3] == ["q", 'inner"quote', "z"]
    assert split_line("a  b")[:3] == ["a", None, "b"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_access_log_matches_scanner(spark, folder):
    tables_dir = f"{data_dir()}/{folder}"
    lines = duckdb.sql(
        f"SELECT file_name, line_no, line FROM read_parquet('{tables_dir}/log_lines.parquet')"
    ).fetchall()
    got = spark_rows(queries.scan_access_log(spark, tables_dir))
    assert got == _local_rows(lines)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_matches_scanner(spark, folder):
    tables_dir = f"{data_dir()}/{folder}"
    lines = set(
        duckdb.sql(
            f"SELECT DISTINCT file_name, line_no, line FROM read_parquet('{tables_dir}/log_lines.parquet')"
        ).fetchall()
    )
    expected = Counter(
        (f, n, line, line_defect(line)) for f, n, line in lines if line_defect(line) is not None
    )
    got = spark_rows(queries.quarantine_malformed_lines(spark, tables_dir))
    assert got == expected
    assert {r[3] for r in expected} <= {"blank", "malformed", "bad_date"}


def test_quarantine_edge_lines(spark):
    data = [("f", i, line) for i, line in enumerate(EDGE_LINES + ["x  \r", "ok\r  "])]
    df = spark.createDataFrame(data, "file_name string, line_no bigint, line string")
    got = {(r.line_no, r.reason) for r in classify_lines(df).collect()}
    assert got == {(i, line_defect(line)) for _, i, line in data}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_access_log_job_matches_sql_over_scanned_lines(spark, folder):
    """The job's report equals the SQL report over lines split in Python,
    each line key counted once."""
    tables_dir = f"{data_dir()}/{folder}"
    lines = duckdb.sql(
        f"SELECT DISTINCT file_name, line_no, line FROM read_parquet('{tables_dir}/log_lines.parquet')"
    ).fetchall()
    fields = [split_line(line) for _, _, line in lines if not is_blank(line)]
    con = duckdb.connect()
    frame = pd.DataFrame(fields, columns=list(RAW_FIELDS), dtype=object)
    frame["referrer"] = pd.Series([None] * len(frame), dtype=object)
    frame["user_agent"] = pd.Series([None] * len(frame), dtype=object)
    con.register("log_fields_frame", frame)
    con.execute("CREATE TABLE log_fields AS SELECT * REPLACE (CAST(referrer AS VARCHAR) AS referrer, "
                "CAST(user_agent AS VARCHAR) AS user_agent) FROM log_fields_frame")
    cursor = con.execute(queries.FIELDS_TO_REPORT_SQL)
    expected = Counter(tuple(normalise(v) for v in row) for row in cursor.fetchall())
    got = spark_rows(queries.access_log_job(spark, tables_dir))
    assert got == expected
