"""The traffic report as one JSON object with sorted keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loglens.schema import REPORT_SCHEMA


def sorted_report_schema(schema: T.StructType = REPORT_SCHEMA) -> T.StructType:
    return T.StructType(sorted(schema.fields, key=lambda f: f.name))


def write_report_json(report: DataFrame, path: str) -> None:
    """Write the one-row report as a single JSON file under ``path``.

    Keys are written in sorted order, list fields as arrays of records in
    rank order, and NULL fields as ``null`` rather than being omitted.
    The report is one row, so gathering it into one output file is cheap.
    """
    ordered = report.select(*sorted(report.columns))
    (
        ordered.coalesce(1)
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .json(path)
    )


def read_report_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a report written by :func:`write_report_json`."""
    return spark.read.schema(sorted_report_schema()).json(path)
