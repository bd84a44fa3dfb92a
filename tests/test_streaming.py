"""Streams survive a restart and count every line key once, whatever the
batches; their final results equal the batch job's."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from compare import spark_rows
from conftest import data_dir
from loglens.operators import clean, delivery, metrics, sessions
from loglens.plans import queries
from loglens.sources.text import parse_lines
from loglens.streaming import jobs as streaming

PARTS = 6


def _write_parts(tables_dir: str, folder: str, parts: range) -> None:
    """Spread the stored lines over PARTS files by row position, so copies
    of a line usually land in different files."""
    table = pq.read_table(f"{tables_dir}/log_lines.parquet")
    for part in parts:
        rows = table.take(list(range(part, table.num_rows, PARTS)))
        pq.write_table(rows, os.path.join(folder, f"part-{part}.parquet"))


def _run_in_two_goes(spark, tables_dir, scratch, start):
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    _write_parts(tables_dir, source, range(0, 3))
    first = start(streaming.line_stream(spark, source, files_per_batch=1))
    first.awaitTermination()
    _write_parts(tables_dir, source, range(3, PARTS))
    second = start(streaming.line_stream(spark, source, files_per_batch=2))
    second.awaitTermination()
    return first, second


def _batch_staged(spark, tables_dir):
    lines = delivery.dedup_replayed_lines(spark.read.parquet(f"{tables_dir}/log_lines.parquet"))
    return clean.clean_access_log(parse_lines(lines, keep=delivery.LINE_KEY), keep=delivery.LINE_KEY)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_to_staging_restart(spark, scratch, folder):
    tables_dir = f"{data_dir()}/{folder}"
    sink, checkpoint = os.path.join(scratch, "staged"), os.path.join(scratch, "checkpoint")
    _run_in_two_goes(
        spark, tables_dir, scratch, lambda lines: streaming.clean_to_staging(lines, sink, checkpoint)
    )
    got = spark_rows(spark.read.parquet(sink))
    assert got == spark_rows(_batch_staged(spark, tables_dir))
    assert max(got.values()) == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_errors_by_weekday_restart(spark, scratch, folder):
    tables_dir = f"{data_dir()}/{folder}"
    out, checkpoint = os.path.join(scratch, "counts"), os.path.join(scratch, "checkpoint")
    _run_in_two_goes(
        spark, tables_dir, scratch, lambda lines: streaming.errors_by_weekday(lines, out, checkpoint)
    )
    expected = metrics.errors_by_weekday(_batch_staged(spark, tables_dir))
    assert spark_rows(streaming.latest(spark, out)) == spark_rows(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_traffic_report_restart(spark, scratch, folder):
    tables_dir = f"{data_dir()}/{folder}"
    out, checkpoint = os.path.join(scratch, "report"), os.path.join(scratch, "checkpoint")
    _run_in_two_goes(
        spark, tables_dir, scratch, lambda lines: streaming.traffic_report(lines, out, checkpoint)
    )
    expected = metrics.traffic_report(_batch_staged(spark, tables_dir))
    assert spark_rows(streaming.latest(spark, out)) == spark_rows(expected)


def test_latest_ignores_a_batch_cut_short(spark, scratch):
    out = os.path.join(scratch, "counts")
    schema = "weekday string, requests bigint"
    streaming._write_version(spark.createDataFrame([("Seg", 3)], schema), out, 0)
    streaming._write_version(spark.createDataFrame([("Seg", 5)], schema), out, 1)
    # A later batch whose result was written but never recorded as done.
    spark.createDataFrame([("Seg", 99)], schema).write.parquet(os.path.join(out, "batch_id=2"))
    assert [tuple(r) for r in streaming.latest(spark, out).collect()] == [("Seg", 5)]


def test_streams_read_a_table_stored_as_a_folder(spark, scratch):
    source = f"{data_dir()}/sf0.001"
    spark.read.parquet(f"{source}/log_lines.parquet").repartition(3).write.parquet(f"{scratch}/log_lines.parquet")
    for query in (queries.stream_clean_to_staging, queries.stream_errors_by_weekday, queries.stream_traffic_report):
        assert spark_rows(query(spark, scratch)) == spark_rows(query(spark, source))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_client_visits_restart(spark, scratch, folder):
    tables_dir = f"{data_dir()}/{folder}"
    out, checkpoint = os.path.join(scratch, "visits"), os.path.join(scratch, "checkpoint")
    _run_in_two_goes(spark, tables_dir, scratch, lambda lines: streaming.client_visits(lines, out, checkpoint))
    expected = sessions.client_sessions(_batch_staged(spark, tables_dir)).drop("visit")
    expected = expected.withColumnsRenamed({"started_at": "visit_start", "ended_at": "visit_end"})
    assert spark_rows(streaming.latest(spark, out)) == spark_rows(expected)


def test_a_gap_of_exactly_the_limit_belongs_to_the_visit(spark, scratch):
    times = ["10:00:00", "10:30:00", "11:00:01", "11:30:01"]  # made-up requests of one client
    lines = [("f", i, f'1.2.3.4 - - [02/Jan/2024:{t} +0000] "GET /a HTTP/1.1" 200 5 "-" "-"') for i, t in enumerate(times)]
    schema = streaming.LOG_LINES_SCHEMA
    rows = [tuple({"file_name": f, "line_no": n, "line": text}[c] for c in schema.names) for f, n, text in lines]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/lines")
    streaming.client_visits(streaming.line_stream(spark, f"{scratch}/lines"), f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    visits = streaming.latest(spark, f"{scratch}/out").orderBy("visit_start").collect()
    assert [(str(v.visit_start)[11:], str(v.visit_end)[11:], v.requests, v.total_bytes) for v in visits] == [
        ("10:00:00", "10:30:00", 2, 10), ("11:00:01", "11:30:01", 2, 10)
    ]


def test_late_lines_join_visits_written_before_without_keeping_visits_in_the_state(spark, scratch):
    # Made-up requests of one client; the third file fills the gap between the visits of the first two.
    for part, times in enumerate([["10:00:00", "10:10:00"], ["11:00:00", "12:00:00"], ["10:35:00", "10:05:00"]]):
        lines = [f'1.2.3.4 - - [02/Jan/2024:{t} +0000] "GET /a HTTP/1.1" 200 5 "-" "-"' for t in times]
        rows = [{"file_name": f"f{part}", "line_no": i, "line": line} for i, line in enumerate(lines)]
        schema = streaming.LOG_LINES_SCHEMA
        spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
        stream = streaming.client_visits(streaming.line_stream(spark, f"{scratch}/lines"), f"{scratch}/out", f"{scratch}/checkpoint")
        stream.awaitTermination()
        assert [o["operatorName"] for o in stream.lastProgress["stateOperators"]] == ["dedupe"]
    visits = streaming.latest(spark, f"{scratch}/out").orderBy("visit_start").collect()
    assert [(str(v.visit_start)[11:], str(v.visit_end)[11:], v.requests, v.total_bytes) for v in visits] == [
        ("10:00:00", "11:00:00", 5, 25), ("12:00:00", "12:00:00", 1, 5)
    ]
