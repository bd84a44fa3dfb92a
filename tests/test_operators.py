"""Operators on small hand-built tables, including odd rows, with ANSI mode
both on and off."""

from __future__ import annotations

import contextlib
import datetime
import gzip
import io
import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from loglens.functions import fields as fx
from loglens.operators import clean, metrics, profile
from loglens.plans import jobs
from loglens.sources import report_json, staging
from loglens.sources import text as text_source
from loglens.sources.text import parse_lines


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def session(spark, request):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", previous)


# --- field functions -------------------------------------------------------------


def test_parse_log_date(session):
    df = session.createDataFrame([("17/Aug/2025",), ("",), (None,), ("30/Feb/2025",), ("7/aug/2025",), ("17/Aug/20251",)], "s string")
    got = [r[0] for r in df.select(fx.parse_log_date(F.col("s"))).collect()]
    assert got == [datetime.date(2025, 8, 17), None, None, None, datetime.date(2025, 8, 7), None]
    today = [r[0] for r in df.select(fx.parse_log_date(F.col("s"), F.current_date())).collect()]
    assert today[1] == today[2] == datetime.date.today()


def test_parse_log_date_strict(session):
    good = session.createDataFrame([("01/Jan/2024",), ("",)], "s string")
    assert [r[0] for r in good.select(fx.parse_log_date(F.col("s"), F.current_date(), strict=True)).collect()] == [
        datetime.date(2024, 1, 1), datetime.date.today()
    ]
    bad = session.createDataFrame([("31/Feb/2026",)], "s string")
    with pytest.raises(Exception, match="not a log date"):
        bad.select(fx.parse_log_date(F.col("s"), strict=True)).collect()


def test_request_parts(session):
    df = session.createDataFrame([("PUT /shop/cart?item=4&n=2",), ("head",), (None,), ("GET  /x",)], "r string")
    rows = df.select(
        fx.request_method(F.col("r")), fx.route_of(fx.request_target(F.col("r")))
    ).collect()
    assert [tuple(r) for r in rows] == [("PUT", "/shop/cart"), ("head", None), (None, None), ("GET", "")]


def test_extract_token_and_bracketed(session):
    df = session.createDataFrame([("red-green-blue", "size [42 cm] wide"), (None, "no bracket")], "a string, b string")
    rows = df.select(fx.extract_token(F.col("a"), "-", 1), fx.extract_token(F.col("a"), "-", 5), fx.extract_bracketed(F.col("b"))).collect()
    assert [tuple(r) for r in rows] == [("green", None, "42 cm"), (None, None, None)]


def test_converted_column_comes_last_and_replaces_the_raw_one(session):
    lines = session.createDataFrame([(" 200 ", "x", 5), ("4O4", None, 5), (None, "y", 5)], "status string, request string, trat_status int")
    converted = clean.convert_column(lines, "status", lambda c: fx.strict_integer(c, "int"))
    assert converted.columns == ["request", "trat_status"]
    assert sorted(converted.collect(), key=str) == [("x", 200), ("y", None), (None, None)]
    assert clean.convert_column(lines.withColumnRenamed("request", "raw_size"), "raw_size", F.length).columns[-1] == "trat_size"
    with pytest.raises(ValueError, match="no column"):
        clean.convert_column(lines, "size", F.length)


def test_date_time_weekday_from_stamp(session):
    df = session.createDataFrame(
        [("09/Nov/2025:08:15:00",), ("[02/Mar/2026:02:36:52",), ("[02/Mar/2026:02:36",), (None,)], "s string"
    )
    date = fx.request_date(F.col("s"))
    rows = df.select(date, fx.request_time(F.col("s")), fx.weekday_label(date)).collect()
    assert [tuple(r) for r in rows] == [
        (None, "08:15:00", None),
        (datetime.date(2026, 3, 2), "02:36:52", "Seg"),
        (datetime.date(2026, 3, 2), None, "Seg"),
        (None, None, None),
    ]
    tuesday = session.createDataFrame([(datetime.date(2025, 12, 30),)], "d date")
    assert tuesday.select(fx.weekday_label(F.col("d"))).first()[0] == "Ter"


def test_strict_integer(session):
    df = session.createDataFrame([(" 12 ",), ("1.5",), ("+7",), ("-",), ("\t5",), ("99999999999999999999",), ("16777217",)], "s string")
    assert [r[0] for r in df.select(fx.strict_integer(F.col("s"))).collect()] == [12, None, 7, None, None, None, 16777217]
    assert [r[0] for r in df.select(fx.strict_integer(F.col("s"), "int")).collect()][-1] == 16777217


def test_naming_keeps_unknown_columns_and_drops_user_and_offset(session):
    lines = session.createDataFrame([("10.0.0.1", "ann", "-0300]", "200", "f.log")], "_c0 string, _c2 string, _c4 string, _c6 string, file_name string")
    named = clean.name_log_fields(lines)
    assert named.columns == ["client_ip", "status", "file_name"]
    assert tuple(named.first()) == ("10.0.0.1", "200", "f.log")
    assert clean.name_log_fields(named).columns == named.columns


# --- edge lines through the split and the cleaning ------------------------------

EDGE_LINES = [
    '10.0.0.1 - - [15/Jul/2009:23:58:59 -0700] "GET /a?x=1?y HTTP/1.1" 200 16777217',
    '10.0.0.2 - "" [15/Jul/2009:14:58:59 -0700] "GET / HTTP/1.1" 304 -',
    '10.0.0.3 - - [15/Jul/2009:14:58:59 -0700] "-" 400 -',
    '10.0.0.4 - ann lee [15/Jul/2009:14:58:59 -0700] "GET /c HTTP/1.1" 401 7',
    '10.0.0.5 - - [31/Feb/2024:01:02:03 -0800] "POST /B/#top HTTP/1.1" 400 0',
    '10.0.0.6 - - [1/jan/2024:01:02 -0800] "GET /d HTTP/1.1" 404 5 "http://r" "UA 1"',
    "junk",
]
D = datetime.date
EXPECTED = [
    ("10.0.0.1", 200, 16777217, "GET", "/a", D(2009, 7, 15), "23:58:59", "Qua"),
    ("10.0.0.2", 304, None, "GET", "/", D(2009, 7, 15), "14:58:59", "Qua"),
    ("10.0.0.3", 400, None, "-", None, D(2009, 7, 15), "14:58:59", "Qua"),
    ("10.0.0.4", None, 401, "-0700]", None, None, None, None),
    ("10.0.0.5", 400, 0, "POST", "/B/#top", None, "01:02:03", None),
    ("10.0.0.6", 404, 5, "GET", "/d", D(2024, 1, 1), None, "Seg"),
    ("junk", None, None, None, None, None, None, None),
]


def test_edge_lines_clean_to_expected_rows(session):
    lines = session.createDataFrame([(line,) for line in EDGE_LINES], "line string")
    staged = clean.clean_access_log(parse_lines(lines))
    assert staged.schema == clean.STAGED_SCHEMA
    assert sorted(tuple(r) for r in staged.collect()) == sorted(EXPECTED)


# --- profiling and dropping ------------------------------------------------------


def _pairs(session, rows, schema="numeric_col int, text_col string"):
    return session.createDataFrame(rows, schema)


def test_profile_values(session):
    rows = [(10, "ada"), (None, "bob"), (20, "ada"), (20, None), (60, "cy")]
    df = session.createDataFrame(rows, "bytes int, client string")
    found = {r.column_name: r for r in profile.profile_columns(df).collect()}
    size, client = found["bytes"], found["client"]
    assert (size.null_count, size.distinct_count, size.null_pct, size.distinct_pct) == (1, 3, 20.0, 60.0)
    assert (size.mean_value, size.max_value, size.min_value) == (27.5, 60.0, 10.0)
    assert (client.null_count, client.distinct_count, client.mean_value) == (1, 3, None)
    assert {r.column_name for r in profile.profile_numeric(df).collect()} == {"bytes"}


def test_profile_counts_nested_nulls_and_repeated_hours(session):
    # 00:30 and 01:30 UTC are both 02:30 in Paris on the last Sunday of October.
    rows = [(None, 1761438600), (None, 1761442200), ((1,), 1761442200)]
    df = session.createDataFrame(rows, "s struct<a:int>, t bigint").withColumn("t", F.timestamp_seconds("t"))
    previous = session.conf.get("spark.sql.session.timeZone")
    session.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        found = {r.column_name: (r.null_count, r.distinct_count) for r in profile.profile_columns(df).collect()}
    finally:
        session.conf.set("spark.sql.session.timeZone", previous)
    assert found == {"s": (2, 1), "t": (0, 2)}


def test_no_status_codes_match_nothing(session):
    assert metrics.filter_status(session.createDataFrame([(400,), (None,)], "status int"), []).count() == 0


def test_drop_sparse_columns(session):
    df = _pairs(session, [(5, None), (6, None), (None, None), (7, "only one"), (8, None)])
    result = profile.drop_sparse_columns(df, 50.0)
    assert result.dropped == ["text_col"] and result.table.columns == ["numeric_col"]
    at_limit = _pairs(session, [(1, None), (2, "a")])
    assert profile.drop_sparse_columns(at_limit, 50.0).dropped == []
    one_in_hundred = _pairs(session, [(i, None if i == 0 else "x") for i in range(100)])
    assert profile.drop_sparse_columns(one_in_hundred, 0.95).dropped == ["text_col"]
    assert profile.drop_sparse_columns(one_in_hundred, 0.95, keep=["text_col"]).dropped == []


def test_drop_low_cardinality_columns(session):
    df = _pairs(session, [(n, "odd" if n % 2 else "even") for n in range(9)])
    result = profile.drop_low_cardinality_columns(df, 2)
    assert result.dropped == ["text_col"]
    with_null = _pairs(session, [(4, "yes"), (5, None), (6, "no")])
    decisions = {r.column_name: r for r in profile.drop_low_cardinality_columns(with_null, 2).decisions.collect()}
    assert decisions["text_col"].value_count == 3 and not decisions["text_col"].dropped
    assert profile.drop_low_cardinality_columns(with_null, 2).dropped == []


def test_empty_table(session):
    df = _pairs(session, [])
    rows = {r.column_name: r for r in profile.profile_columns(df).collect()}
    assert rows["numeric_col"].null_count == 0 and rows["numeric_col"].null_pct is None
    assert rows["text_col"].distinct_count == 0 and rows["text_col"].distinct_pct is None
    assert profile.drop_sparse_columns(df, 0.95).dropped == []
    assert profile.drop_low_cardinality_columns(df, 5).dropped == []
    screening = profile.screen_columns(df)
    assert screening.dropped == [] and screening.profile.count() == 2


def test_all_null_numeric_column(session):
    df = _pairs(session, [(None, "a"), (None, "b")])
    row = [r for r in profile.profile_numeric(df).collect() if r.column_name == "numeric_col"][0]
    assert (row.mean_value, row.max_value, row.min_value) == (None, None, None)


def test_screen_keeps_needed_fields_with_two_statuses(session):
    lines = session.createDataFrame(
        [(f'10.0.0.{i} - - [02/Mar/2026:02:36:5{i % 10} -0300] "GET /{i} HTTP/1.1" {200 if i % 2 else 400} {i}',)
         for i in range(20)],
        "line string",
    )
    raw = parse_lines(lines)
    screening = profile.screen_columns(raw, keep=("client_ip", "stamp", "request", "status", "response_bytes"))
    assert "status" in screening.table.columns
    assert screening.dropped == ["ident", "auth_user", "utc_offset"]


def test_column_names_with_dots(session):
    df = session.createDataFrame([(1, "a"), (2, None)], "`a.b` int, `c d` string")
    rows = {r.column_name: r for r in profile.profile_columns(df).collect()}
    assert rows["a.b"].distinct_count == 2 and rows["c d"].null_count == 1


# --- metrics -------------------------------------------------------------------------


def _staged(session, rows):
    return session.createDataFrame(rows, clean.STAGED_SCHEMA)


def test_top_k_ties_and_null_key(session):
    rows = [("b", 400, 1, "GET", "/x", None, None, "Seg")] * 2 + [("a", 200, 2, "GET", "/y", None, None, "Ter")] * 2
    rows += [(None, 200, None, "GET", None, None, None, None)] * 5 + [("c", 200, 3, "GET", "/x", None, None, None)]
    staged = _staged(session, rows)
    top = [tuple(r) for r in metrics.top_clients(staged, 3).collect()]
    assert top == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]
    everything = [tuple(r) for r in metrics.top_clients(staged, 10).collect()]
    assert everything[-1] == (4, None, 0)
    report = metrics.traffic_report(staged).first()
    assert report.distinct_clients == 4
    assert (report.total_bytes, report.max_bytes, report.min_bytes) == (9, 3, 1)
    assert report.avg_bytes == pytest.approx(9 / 5)
    assert [tuple(x) for x in report.peak_error_weekday] == [("Seg", 2)]


def test_no_status_400_and_no_sizes(session):
    staged = _staged(session, [("a", 200, None, "GET", "/", None, None, None)])
    assert metrics.peak_error_weekday(staged).count() == 0
    report = metrics.traffic_report(staged).first()
    assert report.peak_error_weekday == [] and report.total_bytes is None and report.avg_bytes is None
    empty = _staged(session, [])
    report = metrics.traffic_report(empty).first()
    assert report.top_clients == [] and report.distinct_clients == 0


def test_filter_status_codes(session):
    staged = _staged(session, [(str(s), s, 1, "GET", "/", None, None, None) for s in (400, 401, 499, 500)] + [("n", None, 1, "GET", "/", None, None, None)])
    assert [r.status for r in metrics.filter_status(staged).collect()] == [400]
    assert sorted(r.status for r in metrics.filter_status(staged, metrics.CLIENT_ERROR_CODES).collect()) == [400, 401, 499]
    assert sorted(r.status for r in metrics.filter_status(staged, (401, 500)).collect()) == [401, 500]


# --- staging, report file, database, text files -------------------------------------------


def test_stage_overwrite_replaces_schema_and_refuses_own_input(spark, scratch):
    path = os.path.join(scratch, "staged")
    first = spark.createDataFrame([(1, "a", 2.0)], "x int, y string, z double")
    staging.stage_overwrite(first, path)
    second = spark.createDataFrame([("b",), ("b",)], "y string")
    staging.stage_overwrite(second, path)
    back = staging.stage_scan(spark, path)
    assert back.columns == ["y"] and back.count() == 2
    with pytest.raises(ValueError):
        staging.stage_overwrite(staging.stage_scan(spark, path), path)


def test_stage_partitioned_by_date_prunes_and_keeps_rows(spark, scratch):
    staged = spark.read.parquet(f"{data_dir()}/sf0.01/staged_requests.parquet")
    path = os.path.join(scratch, "by_date")
    staging.stage_overwrite(staged, path, partition_by=["request_date"])
    back = staging.stage_scan(spark, path)
    assert back.columns[-1] == "request_date"
    assert sorted(map(tuple, back.select(*staged.columns).collect()), key=repr) == sorted(
        map(tuple, staged.collect()), key=repr
    )
    one_day = back.where(F.col("request_date") == datetime.date(2026, 3, 2))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        one_day.explain()
    assert "PartitionFilters: [isnotnull(request_date" in out.getvalue()


def test_report_json_is_one_sorted_object_with_nulls(spark, scratch):
    staged = spark.createDataFrame([("a", 200, None, "GET", "/", None, None, None)], clean.STAGED_SCHEMA)
    path = os.path.join(scratch, "report")
    report_json.write_report_json(metrics.traffic_report(staged), path)
    files = [f for f in os.listdir(path) if f.endswith(".json")]
    assert len(files) == 1
    with open(os.path.join(path, files[0])) as handle:
        lines = [line for line in handle.read().splitlines() if line]
    assert len(lines) == 1
    record = json.loads(lines[0])
    assert list(record) == sorted(record)
    assert record["total_bytes"] is None and record["peak_error_weekday"] == []
    assert record["top_clients"] == [{"client_ip": "a", "requests": 1}]
    back = report_json.read_report_json(spark, path).first()
    assert back.distinct_clients == 1


def test_job_from_gzip_text(spark, scratch):
    # Made-up log lines written for this test.
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "access.log.gz"), "wt") as handle:
        handle.write("\n".join(EDGE_LINES) + "\n\n")
    result = jobs.access_log_job_from_text(spark, folder, os.path.join(scratch, "run"))
    report = result.report.first()
    assert report.distinct_clients == 7
    assert report.total_bytes == 16777217 + 401 + 0 + 5
    with pytest.raises(Exception):
        jobs.access_log_job_from_text(spark, os.path.join(scratch, "missing"), os.path.join(scratch, "run2"))


def test_text_lines_cut_at_line_feed_only(spark, scratch):
    # Made-up log text with a bare CR inside a line and CRLF line ends.
    path = os.path.join(scratch, "access.log")
    with open(path, "wb") as handle:
        handle.write(b'a\rb "x y" c\r\nsecond line\n\n')
    rows = [tuple(r)[1:4] for r in text_source.read_log_text(spark, path).collect()]
    assert sorted(rows) == [("a\rb", "x y", "c"), ("second", "line", None)]


def test_job_fails_on_missing_input(spark, scratch):
    with pytest.raises(Exception):
        jobs.access_log_job(spark, os.path.join(scratch, "no_such_table"), os.path.join(scratch, "run"))
    with pytest.raises(Exception):
        jobs.fields_to_report(spark, os.path.join(scratch, "no_such_table"), os.path.join(scratch, "run"))


def test_distinct_keys_group_like_spark(spark):
    rows = [(0.0, datetime.date(2026, 3, 2), b"\x00a"), (-0.0, datetime.date(2026, 3, 2), b"\x00a"),
            (float("nan"), None, b"\xff"), (float("nan"), datetime.date(2026, 3, 3), None), (1.5, None, b"")]
    df = spark.createDataFrame(rows, "x double, d date, b binary")
    ours = {r.column_name: r.distinct_count for r in profile.profile_distinct(df).collect()}
    spark_counts = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first().asDict()
    assert ours == spark_counts
