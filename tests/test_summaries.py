"""Summaries of a few requests, made up for the tests, with their expected values."""

from __future__ import annotations

import datetime

import pytest

from loglens.operators import delivery, metrics

MONDAY, TUESDAY = datetime.date(2026, 3, 2), datetime.date(2026, 3, 3)
REQUESTS = [
    ("a", 200, 10, "/x", MONDAY, "09:00:00"),
    ("a", 400, None, "/x", MONDAY, "09:04:59"),
    ("b", 503, 5, "/y", MONDAY, "10:00:00"),
    (None, 599, 15, "/y", TUESDAY, "10:59:00"),
    ("b", 700, None, None, None, None),
    ("b", None, 99, None, None, None),
]


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame(
        REQUESTS, "client_ip string, status int, response_bytes bigint, route string, request_date date, request_time string"
    )


def test_daily_traffic(requests):
    found = set(map(tuple, metrics.daily_traffic_summary(requests).collect()))
    assert found == {(MONDAY, 3, 2, 15, 1), (TUESDAY, 1, 0, 15, 0), (None, 2, 1, 99, 0)}


def test_hourly_traffic(requests):
    found = set(map(tuple, metrics.hourly_traffic(requests).collect()))
    assert found == {("09", 2, 1, 10), ("10", 2, 1, 20), (None, 2, 1, 99)}


def test_status_classes(requests):
    found = set(map(tuple, metrics.status_class_summary(requests).collect()))
    assert found == {
        (MONDAY, "2xx", 1, 10), (MONDAY, "4xx", 1, None), (MONDAY, "5xx", 1, 5), (TUESDAY, "5xx", 1, 15),
        (None, "other", 1, None), (None, None, 1, 99),
    }


def test_routes_by_bytes(requests):
    assert list(map(tuple, metrics.top_routes_by_bytes(requests, 1).collect())) == [(1, "/y", 20)]
    assert list(map(tuple, metrics.top_routes_by_bytes(requests).collect())) == [(1, "/y", 20), (2, "/x", 10)]


def test_error_bursts(spark):
    rows = [("/x", 500 if second == 0 else 200, MONDAY, f"09:04:5{second}") for second in range(5)]  # a fifth fails
    rows += [("/x", 500, MONDAY, "09:05:00")] * 4  # too few in the next window
    rows += [("/y", 500 if second == 0 else 200, MONDAY, f"09:00:0{second}") for second in range(6)]  # less than a fifth
    staged = spark.createDataFrame(rows, "route string, status int, request_date date, request_time string")
    found = [(r.route, r.window_start.minute, r.window_end.minute, r.requests, r.server_errors, r.error_share) for r in metrics.error_bursts(staged).collect()]
    assert found == [("/x", 0, 5, 5, 1, 0.2)]


def test_file_completeness(spark):
    files = spark.createDataFrame([("whole", 2), ("short", 2), ("over", 1), ("unsaid", None), ("empty", 3)], "file_name string, declared_lines bigint")
    names = ["whole", "whole", "whole", "short", "over", "over", "unsaid", "stray"]
    numbers = [1, 2, 2, 1, 1, 2, 1, 1]
    lines = spark.createDataFrame(list(zip(names, numbers, strict=True)), "file_name string, line_no bigint")
    assert set(map(tuple, delivery.validate_file_completeness(files, lines).collect())) == {
        ("whole", 2, 2, "complete"), ("short", 2, 1, "short"), ("over", 1, 2, "over"),
        ("unsaid", None, 1, "undeclared"), ("empty", 3, 0, "short"), ("stray", None, 1, "unregistered"),
    }
