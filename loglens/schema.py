"""Schemas and fixed values shared by the whole package."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight positional fields of a Common Log Format line, in order.
RAW_FIELDS = (
    "client_ip",
    "ident",
    "auth_user",
    "stamp",
    "utc_offset",
    "request",
    "status",
    "response_bytes",
)

RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_FIELDS])

# Fields the cleaning step needs; screening never drops them.
REQUIRED_RAW_FIELDS = ("client_ip", "stamp", "request", "status", "response_bytes")

# Fields the cleaning step discards (user name and UTC offset).
UNUSED_RAW_FIELDS = ("auth_user", "utc_offset")

STAGED_SCHEMA = T.StructType(
    [
        T.StructField("client_ip", T.StringType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("response_bytes", T.LongType(), True),
        T.StructField("method", T.StringType(), True),
        T.StructField("route", T.StringType(), True),
        T.StructField("request_date", T.DateType(), True),
        T.StructField("request_time", T.StringType(), True),
        T.StructField("weekday", T.StringType(), True),
    ]
)
STAGED_FIELDS = tuple(f.name for f in STAGED_SCHEMA.fields)

# Weekday labels, Sunday first (Portuguese abbreviations used by the reports).
WEEKDAY_LABELS = ("Dom", "Seg", "Ter", "Qua", "Qui", "Sex", "Sab")

# English three-letter month abbreviations accepted in log stamps.
MONTH_ABBREVIATIONS = (
    "Jan", "Feb", "Mar", "Apr", "May", "Jun",
    "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
)


def _ranked(key: str) -> T.ArrayType:
    return T.ArrayType(
        T.StructType(
            [T.StructField(key, T.StringType(), True), T.StructField("requests", T.LongType(), True)]
        ),
        True,
    )


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("top_clients", _ranked("client_ip"), True),
        T.StructField("top_routes", _ranked("route"), True),
        T.StructField("distinct_clients", T.LongType(), True),
        T.StructField("total_bytes", T.LongType(), True),
        T.StructField("max_bytes", T.LongType(), True),
        T.StructField("min_bytes", T.LongType(), True),
        T.StructField("avg_bytes", T.DoubleType(), True),
        T.StructField("peak_error_weekday", _ranked("weekday"), True),
    ]
)
REPORT_FIELDS = tuple(f.name for f in REPORT_SCHEMA.fields)

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
