"""Physical plans keep the properties the operators rely on at scale."""

from __future__ import annotations

import contextlib
import io

from conftest import data_dir
from loglens.operators import profile
from loglens.plans import queries


def _plan(df, run: bool = True) -> str:
    if run:
        df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_report_shuffles_clients_once_and_uses_top_k(spark):
    plan = _plan(queries.traffic_report(spark, f"{data_dir()}/sf0.01"))
    assert "ReusedExchange" in plan
    assert plan.count("TakeOrderedAndProject") >= 3
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan


def test_status_filter_reaches_the_scan(spark):
    plan = _plan(queries.peak_error_weekday(spark, f"{data_dir()}/sf0.01"), run=False)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,400)]" in plan
    assert "ReadSchema: struct<status:int,weekday:string>" in plan


def test_cleaning_runs_without_python(spark):
    plan = _plan(queries.clean_access_log(spark, f"{data_dir()}/sf0.01"), run=False)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas"):
        assert python_node not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_line_split_evaluates_the_pattern_once(spark):
    plan = _plan(queries.scan_access_log(spark, f"{data_dir()}/sf0.01"), run=False)
    assert plan.count("regexp_extract_all") == 1


def test_sketches_stay_in_the_jvm(spark):
    for query in (queries.approx_heavy_clients, queries.approx_distinct_clients, queries.approx_size_quantiles):
        plan = _plan(query(spark, f"{data_dir()}/sf0.01"), run=False)
        assert "Python" not in plan and "MapInArrow" not in plan


def test_screening_reads_the_table_once(spark):
    fields = spark.read.parquet(f"{data_dir()}/sf0.01/log_fields.parquet")
    stats = profile.column_statistics(fields, numeric=False)
    plan = _plan(stats, run=False)
    assert plan.count("FileScan parquet") == 1
    assert "Expand" not in plan


def test_top_k_queries_avoid_a_global_sort(spark):
    for query in (queries.top_clients, queries.top_routes, queries.peak_error_weekday, queries.top_routes_by_bytes):
        plan = _plan(query(spark, f"{data_dir()}/sf0.01"), run=False)
        assert "TakeOrderedAndProject" in plan
        assert "RangePartitioning" not in plan
