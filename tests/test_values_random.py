"""Strict integers and log dates on random text agree with plain-Python
definitions of the same rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brute_force import log_date
from loglens.functions import fields as fx

INT_TEXT = st.text(st.sampled_from(list("0123456789+- .\tx")), max_size=22)
DATE_TEXT = st.one_of(
    st.builds(
        lambda d, m, y: f"{d}/{m}/{y}",
        st.integers(0, 40).map(str) | st.sampled_from(["01", "007", "", "x"]),
        st.sampled_from(["Jan", "jan", "FEB", "Feb", "Sep", "Sept", "Mär", "xyz", "Dec", "dec"]),
        st.integers(0, 10000).map(str) | st.sampled_from(["2024", "0000", "20245", ""]),
    ),
    st.text(st.sampled_from(list("0123/JanFeb ")), max_size=12),
)


def python_strict_integer(text, lower, upper):
    if text is None:
        return None
    trimmed = text.strip(" ")
    body = trimmed[1:] if trimmed[:1] in ("+", "-") else trimmed
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    value = int(trimmed)
    return value if lower <= value <= upper else None


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(INT_TEXT, min_size=100, max_size=100))
def test_strict_integer(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(fx.strict_integer(F.col("t"), "bigint"), fx.strict_integer(F.col("t"), "int")).collect()
    for text, row in zip(texts, rows):
        assert row[0] == python_strict_integer(text, -(2**63), 2**63 - 1), text
        assert row[1] == python_strict_integer(text, -(2**31), 2**31 - 1), text


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(DATE_TEXT, min_size=100, max_size=100))
def test_parse_log_date(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(fx.parse_log_date(F.col("t"))).collect()
    for text, row in zip(texts, rows):
        expected = None if text.strip() == "" else log_date(text)
        assert row[0] == expected, text
