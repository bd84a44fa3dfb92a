"""The history per client and day does not depend on runs, stops or re-sent lines."""

from __future__ import annotations

import datetime

from compare import spark_rows
from loglens.plans import history

COLUMNS = (
    "delivery_id bigint, file_name string, line_no bigint, client_ip string, stamp string, request string, status string, response_bytes string"
)


def _delivered(spark, rows):
    return spark.createDataFrame([(d, "h/f", n, c, f"[{day:02}/Mar/2026:10:00:00", "GET / HTTP/1.1", "200", size) for d, n, c, day, size in rows], COLUMNS)


# Made up: line 1 changes its size, line 2 its client, line 3 its day, and line 4 comes twice.
ROWS = [
    (1, 1, "a", 2, "-"), (1, 2, "a", 2, "5"), (1, 3, "b", 2, "7"), (2, 1, "a", 2, "10"), (2, 4, None, 3, "1"), (2, 4, None, 3, "1"),
    (3, 2, "c", 2, "-"), (3, 3, "b", 3, "7"), (4, 1, "a", 2, "11"),
]
EXPECTED = {("a", 2, 1, 11), ("c", 2, 1, None), ("b", 3, 1, 7), (None, 3, 1, 1)}


def _found(spark, path):
    return {(r.client_ip, r.request_date.day, r.requests, r.total_bytes) for r in history.read_history(spark, path).collect()}


def test_re_sent_lines_correct_the_totals(spark, scratch):
    delivered = _delivered(spark, ROWS)
    assert history.read_history(spark, f"{scratch}/one").collect() == []
    assert history.add_deliveries(spark, delivered, f"{scratch}/one") == 4
    assert _found(spark, f"{scratch}/one") == EXPECTED
    assert history.add_deliveries(spark, delivered, f"{scratch}/one") is None
    for up_to in (1, 2, 3, 4):
        assert history.add_deliveries(spark, delivered, f"{scratch}/four", up_to) == up_to
    assert _found(spark, f"{scratch}/four") == EXPECTED
    assert spark_rows(history.read_history(spark, f"{scratch}/one")) == spark_rows(history.read_history(spark, f"{scratch}/four"))


def test_what_a_stopped_run_left_does_not_count(spark, scratch):
    delivered = _delivered(spark, ROWS)
    history.add_deliveries(spark, delivered, scratch, 2)
    before = _found(spark, scratch)
    # Left by a run that stopped before its commit.
    leftover = spark.createDataFrame([("a", datetime.date(2026, 3, 2), 9, 9, 9)], "client_ip string, request_date date, requests bigint, sized bigint, total_bytes bigint")
    leftover.write.parquet(f"{scratch}/changes/run_id=1")
    assert _found(spark, scratch) == before
    history.add_deliveries(spark, delivered, scratch)
    assert _found(spark, scratch) == EXPECTED
