"""Random lines over a small, quote-heavy alphabet split the same way in
Spark as in the plain scanner."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brute_force import is_blank, line_defect, split_line
from compare import spark_rows
from loglens.operators.delivery import classify_lines
from loglens.sources.text import parse_lines

ALPHABET = st.sampled_from([" ", " ", '"', '"', "\\", "a", "b", "\r", "\t", "é", "-", "["])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(ALPHABET, max_size=30), min_size=200, max_size=200))
def test_random_lines_split_like_the_scanner(spark, lines):
    rows = [("f", i, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    expected = Counter((f, n, *split_line(line)) for f, n, line in rows if not is_blank(line))
    assert spark_rows(parse_lines(df, keep=("file_name", "line_no"))) == expected


LOG_PART = st.sampled_from(
    [
        '10.0.0.1 - - [02/Mar/2026:02:36:52 -0300] "GET / HTTP/1.1" 200 5',
        '10.0.0.1 - - [31/Feb/2026:02:36:52 -0300] "GET / HTTP/1.1" 200 5',
        '10.0.0.1 - - [2/mar/2026:23:59:59 +0000] "GET /a b" 404 -',
        '10.0.0.1 - - [02/Mar/2026:24:00:00 -0300] "GET / HTTP/1.1" 200 5',
        '10.0.0.1 - - [02/Mar/2026:02:36:52 -0300] "GET / HTTP/1.1" 200 5 "r" "u a"',
        '10.0.0.1 - a b [02/Mar/2026:02:36:52 -0300] "GET / HTTP/1.1" 200 5',
        '10.0.0.1 - - [01/Jan/0000:00:00:00 +0000] "GET / HTTP/1.1" 200 5',
    ]
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(LOG_PART, st.sampled_from(["", " ", "  ", "\r", "\r ", " \r", "x"])), min_size=50, max_size=50))
def test_random_line_ends_classify_like_the_scanner(spark, parts):
    rows = [("f", i, body + end) for i, (body, end) in enumerate(parts)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.line_no: r.reason for r in classify_lines(df).collect()}
    assert got == {n: line_defect(line) for _, n, line in rows}
