"""Views over visitors on rows made up for the tests."""

from __future__ import annotations

import datetime
import ipaddress
import random

from pyspark.sql import functions as F

from loglens.operators import audience


def test_last_delivery_of_a_line_counts_once(spark):
    rows = [(1, "f", 1, "old"), (2, "f", 1, None), (2, "f", 1, None), (1, "f", 2, "kept"), (1, "g", 1, "kept")]
    found = audience.latest_lines(spark.createDataFrame(rows, "delivery_id int, file_name string, line_no int, referrer string"), ["referrer"])
    assert sorted(map(tuple, found.collect())) == [("f", 1, None), ("f", 2, "kept"), ("g", 1, "kept")]


def test_referrer_hosts(spark):
    expected = {
        "HTTP://User:pw@Shop.Example:8080/a?b": "shop.example", "https://a@b@c.example:": "c.example", "x+1://[::1]:80#x": "[::1]",
        "https://www.example?u=@other": "www.example", "-": None, "": None, "example.org/a": None, "http:///a": None, "://a": None,
    }
    rows = spark.createDataFrame([(r,) for r in expected], "r string")
    assert dict(map(tuple, rows.select("r", audience.referrer_host(F.col("r"))).collect())) == expected


def test_networks_agree_with_the_standard_library(spark):
    draw = random.Random(5)
    pieces = ["0", "00ab", "1", "FFFF", "12345", "", ":", "g", "1.2.3.4", "01.2.3.4", "1.2.3.256"]
    texts = {":".join(draw.choices(pieces, [6, 3, 6, 3, 0.2, 2, 0.3, 0.1, 1, 0.1, 0.1], k=draw.randrange(1, 10))) for _ in range(6000)}
    texts |= {"::", "1::", "::1", "2001:DB8::7", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "fe80::1%eth0", "10.0.0.255", " 1.2.3.4", "1.2.3.4\n", "::ffff:1.2.3.4"}

    def network(text):
        try:
            address = ipaddress.ip_address(text)
        except ValueError:
            return None
        if address.version == 4:
            return text.rpartition(".")[0] + ".0"
        if "%" in text:
            return None
        return ":".join(f"{int(g, 16):x}" for g in address.exploded.split(":")[:3]) + "::"

    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = dict(map(tuple, rows.select("t", audience.client_network(F.col("t"))).collect()))
    assert {t: n for t, n in found.items() if n != network(t)} == {}
    assert sum(n is not None for n in found.values()) > 100


def test_transitions_cross_buckets_up_to_the_gap(spark):
    day = datetime.date(2026, 3, 2)
    rows = [
        ("a", "10:00:00", "/1"), ("a", "10:30:00", "/2"), ("a", "11:00:01", "/3"), ("a", "11:00:01", "/4"),
        ("a", "11:00:02", "/style.css"), ("a", "11:04:59", "/4"), ("b", "10:00:00", "/1"), ("b", "10:00:01", "/2"), ("b", "24:00:00", "/9"),
    ]
    requests = spark.createDataFrame(
        [("f", n, c, 200, "GET", r, day, t) for n, (c, t, r) in enumerate(rows)],
        "file_name string, line_no int, client_ip string, status int, method string, route string, request_date date, request_time string",
    )
    found = {(r[0], r[1]): (r[2], r[3]) for r in audience.page_transitions(requests).collect()}
    assert found == {("/1", "/2"): (2, 2), ("/3", "/4"): (1, 1), ("/4", "/4"): (1, 1)}


def test_retention_by_week(spark):
    days = [("a", 1), ("a", 7), ("a", 8), ("a", 8), ("b", 2), ("c", 8), (None, 1)]  # 1 March 2026 is a Sunday
    requests = spark.createDataFrame([(c, datetime.date(2026, 3, d)) for c, d in days], "client_ip string, request_date date")
    first, second = datetime.date(2026, 3, 1), datetime.date(2026, 3, 8)
    assert sorted(map(tuple, audience.weekly_retention(requests).collect())) == [(first, 0, 2, 1.0), (first, 1, 1, 0.5), (second, 0, 1, 1.0)]
