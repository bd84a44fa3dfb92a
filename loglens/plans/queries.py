"""Named queries over a folder of stored tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``{tables_dir}/{table}.parquet`` and returns a DataFrame.  Where plain SQL
can state the result, a ``*_SQL`` constant beside the function holds it, for
DuckDB over views named like the tables; the test suite compares the two.

Tables:

* ``log_lines(file_name, line_no, line)`` -- delivered raw log lines; a
  ``(file_name, line_no)`` may be delivered more than once, as identical rows;
* ``log_files`` -- registry of delivered files;
* ``log_archives(archive_name, received_at, content)`` -- ZIP archives;
* ``log_fields`` -- log lines already split into positional string fields;
* ``delivered_fields`` -- split log lines with the delivery that brought them;
* ``staged_requests`` -- the typed request table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from loglens.functions import fields as fx
from loglens.operators import audience, clean, delivery, metrics, profile, sessions, sketches
from loglens.plans import history, incremental, jobs, workspace
from loglens.schema import LOG_LINES_SCHEMA, REQUIRED_RAW_FIELDS, WEEKDAY_LABELS
from loglens.sources import archives, staging, text
from loglens.sources import report_json as report_json_sink
from loglens.streaming import jobs as streaming_jobs


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "log_fields")


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "staged_requests")


# DuckDB expressions shared by several of the SQL statements below.
_SQL_STRICT_INT = (
    "CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') "
    "THEN TRY_CAST(trim({c}, ' ') AS {t}) END"
)
_SQL_DATE_TEXT_OF_STAMP = (
    "CASE WHEN contains(string_split(stamp, ':')[1], '[') "
    r"THEN regexp_extract(string_split(stamp, ':')[1], '\[([^\[\]]*)', 1) END"
)
_SQL_PARSE_DATE = (
    "CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[A-Za-z]{{3}}/[0-9]{{4}}') AND NOT ends_with({t}, '/0000') "
    "THEN try_strptime({t}, '%d/%b/%Y')::DATE END"
)
_SQL_WEEKDAY = "[" + ", ".join(f"'{label}'" for label in WEEKDAY_LABELS) + "][dayofweek({d}) + 1]"
_SQL_TIME = (
    "CASE WHEN len(string_split(stamp, ':')) >= 4 THEN "
    "concat_ws(':', string_split(stamp, ':')[2], string_split(stamp, ':')[3], "
    "string_split(stamp, ':')[4]) END"
)


# --- reading and splitting -------------------------------------------------


def scan_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank delivered line split into the eight raw fields."""
    return text.parse_lines(table(spark, tables_dir, "log_lines"), keep=("file_name", "line_no"))


def name_log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split fields with the user and offset fields removed."""
    return clean.name_log_fields(_fields(spark, tables_dir))


NAME_LOG_FIELDS_SQL = "SELECT * EXCLUDE (auth_user, utc_offset) FROM log_fields"


# --- field transforms ------------------------------------------------------


def cast_response_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response size text next to its strict 64-bit integer value."""
    size = F.col("response_bytes")
    return _fields(spark, tables_dir).select(
        size.alias("response_bytes_text"), fx.strict_integer(size, "bigint").alias("response_bytes")
    )


CAST_RESPONSE_BYTES_SQL = (
    "SELECT response_bytes AS response_bytes_text, "
    + _SQL_STRICT_INT.format(c="response_bytes", t="BIGINT")
    + " AS response_bytes FROM log_fields"
)


def split_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method and target of each request line."""
    request = F.col("request")
    return _fields(spark, tables_dir).select(
        request, fx.request_method(request).alias("method"), fx.request_target(request).alias("target")
    )


SPLIT_REQUEST_SQL = """
SELECT request, string_split(request, ' ')[1] AS method, string_split(request, ' ')[2] AS target
FROM log_fields
"""


def strip_query_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route of each request: the target without its query string."""
    request = F.col("request")
    return _fields(spark, tables_dir).select(request, fx.route_of(fx.request_target(request)).alias("route"))


STRIP_QUERY_STRING_SQL = """
SELECT request, trim(split_part(string_split(request, ' ')[2], '?', 1), ' ') AS route
FROM log_fields
"""


def extract_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece 0 of the stamp cut at the pattern ``:``, next to the stamp."""
    stamp = F.col("stamp")
    return _fields(spark, tables_dir).select(stamp, fx.extract_token(stamp, ":", 0).alias("raw_stamp"))


EXTRACT_TOKEN_SQL = "SELECT stamp, string_split_regex(stamp, ':')[1] AS raw_stamp FROM log_fields"


def extract_bracketed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text inside the first opening bracket of the stamp."""
    stamp = F.col("stamp")
    return _fields(spark, tables_dir).select(stamp, fx.extract_bracketed(stamp).alias("bracketed"))


EXTRACT_BRACKETED_SQL = r"""
SELECT stamp, CASE WHEN contains(stamp, '[') THEN regexp_extract(stamp, '\[([^\[\]]*)', 1) END AS bracketed
FROM log_fields
"""


def convert_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``status`` converted to a strict 32-bit integer as ``trat_status``."""
    return clean.convert_column(_fields(spark, tables_dir), "status", lambda c: fx.strict_integer(c, "int"))


CONVERT_COLUMN_SQL = (
    "SELECT client_ip, ident, auth_user, stamp, utc_offset, request, response_bytes, referrer, user_agent, "
    + _SQL_STRICT_INT.format(c="status", t="INTEGER") + " AS trat_status FROM log_fields"
)


def parse_log_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date text of each stamp and its parsed date (NULL when impossible)."""
    date_text = fx.log_date_text(F.col("stamp"))
    return _fields(spark, tables_dir).select(
        "stamp", date_text.alias("date_text"), fx.parse_log_date(date_text).alias("log_date")
    )


PARSE_LOG_DATE_SQL = (
    "SELECT stamp, date_text, "
    + _SQL_PARSE_DATE.format(t="date_text")
    + " AS log_date FROM (SELECT stamp, split_part(regexp_replace(stamp, '^\\[', ''), ':', 1) AS date_text"
    " FROM log_fields)"
)


def derive_request_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request date as written in the stamp, offset ignored."""
    return _fields(spark, tables_dir).select("stamp", fx.request_date(F.col("stamp")).alias("request_date"))


DERIVE_REQUEST_DATE_SQL = (
    "SELECT stamp, "
    + _SQL_PARSE_DATE.format(t="date_text")
    + " AS request_date FROM (SELECT stamp, "
    + _SQL_DATE_TEXT_OF_STAMP
    + " AS date_text FROM log_fields)"
)


def derive_request_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request time of day as written, ``HH:mm:ss``."""
    return _fields(spark, tables_dir).select("stamp", fx.request_time(F.col("stamp")).alias("request_time"))


DERIVE_REQUEST_TIME_SQL = "SELECT stamp, " + _SQL_TIME + " AS request_time FROM log_fields"


def derive_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request date and its weekday label, Sunday first."""
    date = fx.request_date(F.col("stamp"))
    return _fields(spark, tables_dir).select(
        "stamp", date.alias("request_date"), fx.weekday_label(date, WEEKDAY_LABELS).alias("weekday")
    )


DERIVE_WEEKDAY_SQL = (
    "SELECT stamp, request_date, "
    + _SQL_WEEKDAY.format(d="request_date")
    + " AS weekday FROM (SELECT stamp, "
    + _SQL_PARSE_DATE.format(t="date_text")
    + " AS request_date FROM (SELECT stamp, "
    + _SQL_DATE_TEXT_OF_STAMP
    + " AS date_text FROM log_fields))"
)


def clean_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed request table from the split log fields, no row removed."""
    return clean.clean_access_log(_fields(spark, tables_dir))


CLEAN_ACCESS_LOG_SQL = (
    "SELECT client_ip, "
    + _SQL_STRICT_INT.format(c="status", t="INTEGER")
    + " AS status, "
    + _SQL_STRICT_INT.format(c="response_bytes", t="BIGINT")
    + " AS response_bytes, string_split(request, ' ')[1] AS method, "
    "trim(split_part(string_split(request, ' ')[2], '?', 1), ' ') AS route, request_date, "
    + _SQL_TIME
    + " AS request_time, "
    + _SQL_WEEKDAY.format(d="request_date")
    + " AS weekday FROM (SELECT *, "
    + _SQL_PARSE_DATE.format(t="date_text")
    + " AS request_date FROM (SELECT *, "
    + _SQL_DATE_TEXT_OF_STAMP
    + " AS date_text FROM log_fields))"
)


# --- metrics over the staged table -----------------------------------------


def filter_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with status exactly 400."""
    return metrics.filter_status(_staged(spark, tables_dir))


FILTER_STATUS_SQL = "SELECT * FROM staged_requests WHERE status = 400"


def distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct client addresses, NULL counting as one."""
    return metrics.distinct_clients(_staged(spark, tables_dir))


DISTINCT_CLIENTS_SQL = "SELECT CAST(count(*) AS BIGINT) AS distinct_clients FROM (SELECT DISTINCT client_ip FROM staged_requests)"


def total_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the response sizes."""
    return metrics.size_statistics(_staged(spark, tables_dir)).select("total_bytes")


TOTAL_BYTES_SQL = "SELECT CAST(sum(response_bytes) AS BIGINT) AS total_bytes FROM staged_requests"


def max_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest response size."""
    return metrics.size_statistics(_staged(spark, tables_dir)).select("max_bytes")


MAX_BYTES_SQL = "SELECT max(response_bytes) AS max_bytes FROM staged_requests"


def min_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest response size; a missing size is not zero."""
    return metrics.size_statistics(_staged(spark, tables_dir)).select("min_bytes")


MIN_BYTES_SQL = "SELECT min(response_bytes) AS min_bytes FROM staged_requests"


def avg_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean response size over requests that have one."""
    return metrics.size_statistics(_staged(spark, tables_dir)).select("avg_bytes")


AVG_BYTES_SQL = "SELECT avg(response_bytes)::DOUBLE AS avg_bytes FROM staged_requests"


def size_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, sum, max, min and mean of the response sizes in one row."""
    return metrics.size_statistics(_staged(spark, tables_dir))


SIZE_STATISTICS_SQL = """
SELECT count(response_bytes) AS sized_requests, CAST(sum(response_bytes) AS BIGINT) AS total_bytes,
       max(response_bytes) AS max_bytes, min(response_bytes) AS min_bytes,
       avg(response_bytes)::DOUBLE AS avg_bytes
FROM staged_requests
"""


def errors_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status-400 requests per weekday."""
    return metrics.errors_by_weekday(_staged(spark, tables_dir))


ERRORS_BY_WEEKDAY_SQL = (
    "SELECT weekday, count(weekday) AS requests FROM staged_requests WHERE status = 400 GROUP BY weekday"
)


def client_errors_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client-error (400-499) requests per weekday."""
    return metrics.errors_by_weekday(_staged(spark, tables_dir), metrics.CLIENT_ERROR_CODES)


CLIENT_ERRORS_BY_WEEKDAY_SQL = (
    "SELECT weekday, count(weekday) AS requests FROM staged_requests "
    "WHERE status BETWEEN 400 AND 499 GROUP BY weekday"
)


def peak_error_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekday with the most status-400 requests, or no row."""
    return metrics.peak_error_weekday(_staged(spark, tables_dir))


PEAK_ERROR_WEEKDAY_SQL = (
    "SELECT weekday, requests FROM (" + ERRORS_BY_WEEKDAY_SQL + ") "
    "ORDER BY requests DESC, weekday ASC NULLS LAST LIMIT 1"
)


def top_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest clients with their rank."""
    return metrics.top_clients(_staged(spark, tables_dir), 10)


TOP_CLIENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, client_ip ASC NULLS LAST) AS INTEGER) AS rank,
       client_ip, requests
FROM (SELECT client_ip, count(client_ip) AS requests FROM staged_requests GROUP BY client_ip)
QUALIFY rank <= 10
"""


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six most requested routes with their rank."""
    return metrics.top_routes(_staged(spark, tables_dir), 6)


TOP_ROUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, route ASC NULLS LAST) AS INTEGER) AS rank,
       route, requests
FROM (SELECT route, count(route) AS requests FROM staged_requests GROUP BY route)
QUALIFY rank <= 6
"""


def traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight traffic metrics of the staged table as one row."""
    return metrics.traffic_report(_staged(spark, tables_dir))


def _report_sql(source: str) -> str:
    return f"""
WITH src AS ({source}),
clients AS (SELECT client_ip, count(client_ip) AS requests FROM src GROUP BY client_ip),
routes AS (SELECT route, count(route) AS requests FROM src GROUP BY route),
errs AS (SELECT weekday, count(weekday) AS requests FROM src WHERE status = 400 GROUP BY weekday)
SELECT
  (SELECT coalesce(list({{'client_ip': client_ip, 'requests': requests}}
          ORDER BY requests DESC, client_ip ASC NULLS LAST), [])[1:10] FROM clients) AS top_clients,
  (SELECT coalesce(list({{'route': route, 'requests': requests}}
          ORDER BY requests DESC, route ASC NULLS LAST), [])[1:6] FROM routes) AS top_routes,
  (SELECT count(*) FROM clients) AS distinct_clients,
  (SELECT CAST(sum(response_bytes) AS BIGINT) FROM src) AS total_bytes,
  (SELECT max(response_bytes) FROM src) AS max_bytes,
  (SELECT min(response_bytes) FROM src) AS min_bytes,
  (SELECT avg(response_bytes)::DOUBLE FROM src) AS avg_bytes,
  (SELECT coalesce(list({{'weekday': weekday, 'requests': requests}}
          ORDER BY requests DESC, weekday ASC NULLS LAST), [])[1:1] FROM errs) AS peak_error_weekday
"""


TRAFFIC_REPORT_SQL = _report_sql("SELECT * FROM staged_requests")


def daily_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request date: requests, distinct clients, bytes and bad requests."""
    return metrics.daily_traffic_summary(_staged(spark, tables_dir))


DAILY_TRAFFIC_SUMMARY_SQL = """
SELECT request_date, count(*) AS requests, count(DISTINCT client_ip) AS distinct_clients,
       CAST(sum(response_bytes) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE status = 400) AS bad_requests
FROM staged_requests GROUP BY request_date
"""


# --- profiling and column screening ----------------------------------------

LOG_FIELDS_COLUMNS = (
    "client_ip", "ident", "auth_user", "stamp", "utc_offset",
    "request", "status", "response_bytes", "referrer", "user_agent",
)
STAGED_NUMERIC_COLUMNS = ("status", "response_bytes")


def _sql_pct(count: str) -> str:
    return f"CASE WHEN count(*) > 0 THEN ({count}) * 100.0::DOUBLE / count(*) END"


def _sql_per_column(source: str, columns, select) -> str:
    return " UNION ALL ".join(f"SELECT {select(c)} FROM {source}" for c in columns)


def profile_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count and percentage of every column of the split log fields."""
    return profile.profile_nulls(_fields(spark, tables_dir))


PROFILE_NULLS_SQL = _sql_per_column(
    "log_fields",
    LOG_FIELDS_COLUMNS,
    lambda c: f"'{c}' AS column_name, count(*) - count({c}) AS null_count, "
    + _sql_pct(f"count(*) - count({c})")
    + " AS null_pct",
)


def profile_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-NULL values of every column of the split log fields."""
    return profile.profile_distinct(_fields(spark, tables_dir))


PROFILE_DISTINCT_SQL = _sql_per_column(
    "log_fields",
    LOG_FIELDS_COLUMNS,
    lambda c: f"'{c}' AS column_name, count(DISTINCT {c}) AS distinct_count, "
    + _sql_pct(f"count(DISTINCT {c})")
    + " AS distinct_pct",
)


def profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, maximum and minimum of each numeric staged column."""
    return profile.profile_numeric(_staged(spark, tables_dir))


PROFILE_NUMERIC_SQL = _sql_per_column(
    "staged_requests",
    STAGED_NUMERIC_COLUMNS,
    lambda c: f"'{c}' AS column_name, avg({c})::DOUBLE AS mean_value, "
    f"max({c})::DOUBLE AS max_value, min({c})::DOUBLE AS min_value",
)


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full profile of the staged table."""
    return profile.profile_columns(_staged(spark, tables_dir))


PROFILE_COLUMNS_SQL = _sql_per_column(
    "staged_requests",
    ("client_ip", "status", "response_bytes", "method", "route", "request_date", "request_time", "weekday"),
    lambda c: f"'{c}' AS column_name, count(*) - count({c}) AS null_count, "
    + _sql_pct(f"count(*) - count({c})")
    + f" AS null_pct, count(DISTINCT {c}) AS distinct_count, "
    + _sql_pct(f"count(DISTINCT {c})")
    + " AS distinct_pct, "
    + (
        f"avg({c})::DOUBLE AS mean_value, max({c})::DOUBLE AS max_value, min({c})::DOUBLE AS min_value"
        if c in STAGED_NUMERIC_COLUMNS
        else "NULL::DOUBLE AS mean_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS min_value"
    ),
)

# The screening limits of the access-log job: a percentage (0.95 %, not
# 95 %) and a number of values, NULL counting as one.
SPARSE_LIMIT_PCT = 0.95
LOW_CARDINALITY_LIMIT = 5


def drop_sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which split log fields are over 0.95 % NULL, and so dropped."""
    return profile.drop_sparse_columns(_fields(spark, tables_dir), SPARSE_LIMIT_PCT).decisions


DROP_SPARSE_COLUMNS_SQL = _sql_per_column(
    "log_fields",
    LOG_FIELDS_COLUMNS,
    lambda c: f"'{c}' AS column_name, {LOG_FIELDS_COLUMNS.index(c) + 1} AS ordinal, "
    + _sql_pct(f"count(*) - count({c})")
    + " AS null_pct, coalesce("
    + _sql_pct(f"count(*) - count({c})")
    + f" > {SPARSE_LIMIT_PCT}, false) AS dropped",
)


def drop_low_cardinality_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which split log fields have at most five values, and so are dropped."""
    return profile.drop_low_cardinality_columns(_fields(spark, tables_dir), LOW_CARDINALITY_LIMIT).decisions


def _sql_value_count(c: str) -> str:
    return f"CAST(count(DISTINCT {c}) + CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END AS BIGINT)"


DROP_LOW_CARDINALITY_COLUMNS_SQL = _sql_per_column(
    "log_fields",
    LOG_FIELDS_COLUMNS,
    lambda c: f"'{c}' AS column_name, {LOG_FIELDS_COLUMNS.index(c) + 1} AS ordinal, "
    f"{_sql_value_count(c)} AS value_count, "
    f"(count(*) > 0 AND {_sql_value_count(c)} <= {LOW_CARDINALITY_LIMIT}) AS dropped",
)


def screen_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the split log fields left after dropping sparse, then
    near-constant columns (the fields cleaning needs are always kept)."""
    fields = _fields(spark, tables_dir)
    return profile.screen_columns(
        fields, SPARSE_LIMIT_PCT, LOW_CARDINALITY_LIMIT, keep=REQUIRED_RAW_FIELDS
    ).profile


# --- delivered lines --------------------------------------------------------


def dedup_replayed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered line once, however often it was delivered."""
    return delivery.dedup_replayed_lines(table(spark, tables_dir, "log_lines"))


DEDUP_REPLAYED_LINES_SQL = "SELECT DISTINCT file_name, line_no, line FROM log_lines"


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are not well-formed records, with the reason, as written to
    the quarantine folder of a fresh run that stages all other lines."""
    folder = workspace.run_dir(spark, "quarantine")
    return jobs.stage_well_formed(spark, table(spark, tables_dir, "log_lines"), folder)[1]


def validate_file_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines of every file against the registry."""
    return delivery.validate_file_completeness(
        table(spark, tables_dir, "log_files"), table(spark, tables_dir, "log_lines")
    )


VALIDATE_FILE_COMPLETENESS_SQL = """
WITH d AS (SELECT file_name, count(DISTINCT line_no) AS delivered_lines FROM log_lines GROUP BY file_name),
r AS (SELECT file_name, declared_lines FROM log_files)
SELECT coalesce(r.file_name, d.file_name) AS file_name, r.declared_lines,
       CAST(coalesce(d.delivered_lines, 0) AS BIGINT) AS delivered_lines,
       CASE WHEN r.file_name IS NULL THEN 'unregistered'
            WHEN r.declared_lines IS NULL THEN 'undeclared'
            WHEN coalesce(d.delivered_lines, 0) = r.declared_lines THEN 'complete'
            WHEN coalesce(d.delivered_lines, 0) < r.declared_lines THEN 'short'
            ELSE 'over' END AS status
FROM r FULL OUTER JOIN d ON r.file_name = d.file_name
"""


# --- whole jobs, staging and the JSON report -------------------------------


def access_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job over the delivered log lines; returns the written report."""
    run = workspace.run_dir(spark, "access-log-job")
    return jobs.access_log_job(spark, f"{tables_dir.rstrip('/')}/log_lines.parquet", run).report



def fields_to_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job over the split log fields; returns the written report."""
    run = workspace.run_dir(spark, "fields-to-report")
    return jobs.fields_to_report(spark, f"{tables_dir.rstrip('/')}/log_fields.parquet", run).report


FIELDS_TO_REPORT_SQL = _report_sql(CLEAN_ACCESS_LOG_SQL)


def stage_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged request table written to a fresh staging folder, read back."""
    path = workspace.run_dir(spark, "staging") + "/staged"
    staging.stage_overwrite(_staged(spark, tables_dir), path)
    return staging.stage_scan(spark, path)


STAGE_OVERWRITE_SQL = "SELECT * FROM staged_requests"


def stage_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored staged table as read by the metrics."""
    return staging.stage_scan(spark, f"{tables_dir.rstrip('/')}/staged_requests.parquet")


STAGE_SCAN_SQL = "SELECT * FROM staged_requests"


def report_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The traffic report written as one JSON object, parsed back."""
    path = workspace.run_dir(spark, "report-json")
    report_json_sink.write_report_json(metrics.traffic_report(_staged(spark, tables_dir)), path)
    return report_json_sink.read_report_json(spark, path)


REPORT_JSON_SQL = (
    "SELECT avg_bytes, distinct_clients, max_bytes, min_bytes, peak_error_weekday, top_clients, "
    "top_routes, total_bytes FROM (" + TRAFFIC_REPORT_SQL + ")"
)


# --- bounded-memory estimates -----------------------------------------------


def approx_distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct client addresses (NULL as one), error under 2 %."""
    return sketches.approx_distinct(_staged(spark, tables_dir), "client_ip").select(
        F.col("distinct_client_ip").alias("distinct_clients")
    )


def approx_heavy_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients sending at least 1 % of all requests, with estimated counts."""
    return sketches.heavy_hitters(_staged(spark, tables_dir), "client_ip", 0.01)


def approx_heavy_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes receiving at least 1 % of all requests, with estimated counts."""
    return sketches.heavy_hitters(_staged(spark, tables_dir), "route", 0.01)


def approx_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile response sizes."""
    return sketches.approx_quantiles(_staged(spark, tables_dir), "response_bytes", (0.5, 0.9, 0.99))


def approx_profile_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-NULL values of every split log field."""
    return sketches.approx_profile_distinct(_fields(spark, tables_dir))


# --- ZIP archives -------------------------------------------------------------


def scan_zipped_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank line of every readable archive member, split."""
    path = workspace.run_dir(spark, "archives") + "/unpacked"
    return archives.scan_zipped_logs(archives.unpack_archives(table(spark, tables_dir, "log_archives"), path))


def list_unreadable_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives that cannot be opened or read back intact."""
    return archives.unreadable_archives(table(spark, tables_dir, "log_archives")).select(
        "archive_name", "received_at"
    )


def access_log_job_from_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job over the archived log files; returns the written report."""
    run = workspace.run_dir(spark, "archive-job")
    path = f"{tables_dir.rstrip('/')}/log_archives.parquet"
    return jobs.access_log_job_from_archives(spark, path, run).report


# --- streams over arriving log lines -----------------------------------------


def _lines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the table's part files; a table of one file is watched for in its folder."""
    folder = tables_dir.rstrip("/")
    if text.is_folder(spark, f"{folder}/log_lines.parquet"):
        return streaming_jobs.line_stream(spark, f"{folder}/log_lines.parquet")
    return streaming_jobs.line_stream(spark, folder, glob="log_lines.parquet")


def stream_clean_to_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged table a stream of the delivered lines builds, once the
    whole table has arrived."""
    run = workspace.run_dir(spark, "stream-staging")
    query = streaming_jobs.clean_to_staging(_lines_stream(spark, tables_dir), f"{run}/staged", f"{run}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{run}/staged")


def stream_errors_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running status-400 counts per weekday once the whole table has arrived."""
    run = workspace.run_dir(spark, "stream-errors")
    query = streaming_jobs.errors_by_weekday(_lines_stream(spark, tables_dir), f"{run}/counts", f"{run}/checkpoint")
    query.awaitTermination()
    return streaming_jobs.latest(spark, f"{run}/counts")


def stream_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The continuously kept traffic report once the whole table has arrived."""
    run = workspace.run_dir(spark, "stream-report")
    query = streaming_jobs.traffic_report(_lines_stream(spark, tables_dir), f"{run}/report", f"{run}/checkpoint")
    query.awaitTermination()
    return streaming_jobs.latest(spark, f"{run}/report")


def stream_client_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The continuously kept visits per client once the whole table has arrived."""
    run = workspace.run_dir(spark, "stream-visits")
    query = streaming_jobs.client_visits(_lines_stream(spark, tables_dir), f"{run}/visits", f"{run}/checkpoint")
    query.awaitTermination()
    return streaming_jobs.latest(spark, f"{run}/visits")


# --- incremental staging and merging -------------------------------------------


def stage_incremental_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged table after incremental runs have covered every arrival.

    Arrivals are staged in three runs: up to one third and two thirds of the
    registry's arrival span, then everything.
    """
    lines = table(spark, tables_dir, "log_lines")
    files = table(spark, tables_dir, "log_files")
    state = workspace.run_dir(spark, "incremental-staging")
    first, last = files.agg(F.min("received_at"), F.max("received_at")).first()
    marks = [None]
    if first is not None and last is not None and last > first:
        span = last - first
        marks = [first + span / 3, first + 2 * span / 3, None]
    for mark in marks:
        incremental.stage_arrivals(spark, lines, files, state, as_of=mark, list_unregistered=mark is None)
    return incremental.read_staged(spark, state)


def merge_redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table after merging every delivery of the log lines in order.

    The table of delivered lines holds each delivery's copy of a line; the
    n-th copy of a line key belongs to its n-th delivery.
    """
    run = workspace.run_dir(spark, "merged-lines")
    incremental.delivery_copies(table(spark, tables_dir, "log_lines")).write.partitionBy("delivery").parquet(f"{run}/deliveries")
    numbered = spark.read.schema(StructType([*LOG_LINES_SCHEMA.fields, StructField("delivery", IntegerType())])).parquet(f"{run}/deliveries")
    for k in range(1, (numbered.agg(F.max("delivery")).first()[0] or 0) + 1):
        incremental.merge_delivery(spark, numbered.where(F.col("delivery") == k).drop("delivery"), f"{run}/merged")
    return incremental.read_merged(spark, f"{run}/merged")


# --- relational database copy ----------------------------------------------------

# Spark's bundled embedded database driver: the database lives inside this
# process's JVM, needs no server and no credentials.
EMBEDDED_JDBC_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


JDBC_OVERWRITE_SQL = "SELECT * FROM staged_requests"


# --- further traffic views ----------------------------------------------------------


def status_class_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per request date and status class (2xx .. 5xx)."""
    return metrics.status_class_summary(_staged(spark, tables_dir))


STATUS_CLASS_SUMMARY_SQL = """
SELECT request_date,
       CASE WHEN status BETWEEN 200 AND 599 THEN CAST(status // 100 AS VARCHAR) || 'xx'
            WHEN status IS NOT NULL THEN 'other' END AS status_class,
       count(*) AS requests, CAST(sum(response_bytes) AS BIGINT) AS total_bytes
FROM staged_requests GROUP BY 1, 2
"""


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, distinct clients and bytes per hour of day as written."""
    return metrics.hourly_traffic(_staged(spark, tables_dir))


HOURLY_TRAFFIC_SQL = """
SELECT substring(request_time, 1, 2) AS hour, count(*) AS requests,
       count(DISTINCT client_ip) AS distinct_clients, CAST(sum(response_bytes) AS BIGINT) AS total_bytes
FROM staged_requests GROUP BY 1
"""


def top_routes_by_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six routes serving the most bytes, with their rank."""
    return metrics.top_routes_by_bytes(_staged(spark, tables_dir), 6)


TOP_ROUTES_BY_BYTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, route ASC) AS INTEGER) AS rank, route, total_bytes
FROM (SELECT route, CAST(sum(response_bytes) AS BIGINT) AS total_bytes FROM staged_requests
      WHERE route IS NOT NULL AND response_bytes IS NOT NULL GROUP BY route)
QUALIFY rank <= 6
"""


def late_lines_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, delivered lines whose stamp is earlier than their file's hour."""
    staged = incremental.stage_lines(table(spark, tables_dir, "log_lines"))
    return delivery.late_lines_by_host(staged, table(spark, tables_dir, "log_files"))


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per client: a new visit after 30 minutes without requests."""
    return sessions.client_sessions(_staged(spark, tables_dir), gap_seconds=1800)


def error_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes and 5-minute windows where server errors reach 20 % of at
    least 5 requests."""
    return metrics.error_bursts(_staged(spark, tables_dir), 5, 5, 0.2)


ERROR_BURSTS_SQL = r"""
WITH t AS (
  SELECT route, status,
         CASE WHEN request_date IS NOT NULL
                   AND regexp_full_match(request_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN CAST(request_date AS TIMESTAMP) + CAST(request_time AS INTERVAL) END AS ts
  FROM staged_requests),
w AS (
  SELECT route, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS requests,
         count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors
  FROM t WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT route, window_start, window_start + INTERVAL 5 MINUTE AS window_end, requests, server_errors,
       server_errors / requests AS error_share
FROM w WHERE requests >= 5 AND server_errors / requests >= 0.2
"""


# --- visitors, links and referrers ----------------------------------------------------


def _latest(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return audience.latest_lines(table(spark, tables_dir, "delivered_fields"), columns)


def latest_requests(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    """The last version of each delivered line as a typed request."""
    lines = _latest(spark, tables_dir, *REQUIRED_RAW_FIELDS, *(c for c in keep if c in ("referrer", "user_agent")))
    return clean.clean_access_log(lines, keep=keep)


_SQL_LATEST = (
    "(SELECT * FROM delivered_fields QUALIFY row_number() OVER "
    "(PARTITION BY file_name, line_no ORDER BY delivery_id DESC) = 1)"
)
LATEST_REQUESTS_SQL = (
    "(SELECT file_name, line_no, client_ip, referrer, user_agent, " + _SQL_STRICT_INT.format(c="status", t="INTEGER") + " AS status, "
    "string_split(request, ' ')[1] AS method, "
    "trim(string_split(string_split(request, ' ')[2], '?')[1], ' ') AS route, "
    + _SQL_PARSE_DATE.format(t="(" + _SQL_DATE_TEXT_OF_STAMP + ")") + " AS request_date, "
    + _SQL_TIME + " AS request_time FROM " + _SQL_LATEST + ")"
)


def top_referrers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hosts that refer the most requests."""
    return audience.top_referrers(_latest(spark, tables_dir, "referrer"))


TOP_REFERRERS_SQL = r"""
WITH authorities AS (
    SELECT regexp_extract(referrer, '^[A-Za-z0-9+.-]+://([^/?#]*)', 1) AS a FROM """ + _SQL_LATEST + r"""),
hosts AS (SELECT lower(regexp_replace(string_split(a, '@')[-1], ':[0-9]*$', '')) AS host FROM authorities)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, host) AS INTEGER) AS rank, host, count(*) AS requests
FROM hosts WHERE host <> '' GROUP BY host ORDER BY rank LIMIT 10
"""


def user_agent_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per family of user agent."""
    return audience.user_agent_families(_latest(spark, tables_dir, "user_agent"))


USER_AGENT_FAMILIES_SQL = """
SELECT CASE WHEN user_agent IS NULL OR user_agent = '-' THEN 'none'
            WHEN user_agent ILIKE '%bot%' OR user_agent ILIKE '%crawl%' OR user_agent ILIKE '%spider%' THEN 'bot'
            WHEN user_agent ILIKE 'mozilla/%' OR user_agent ILIKE 'opera/%' THEN 'browser'
            WHEN user_agent ILIKE 'curl%' OR user_agent ILIKE 'wget%' OR user_agent ILIKE 'httpie%' THEN 'tool'
            ELSE 'other' END AS family, count(*) AS requests
FROM """ + _SQL_LATEST + " GROUP BY family"


def anonymize_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that are safe to share, as written to a table of their own."""
    path = workspace.run_dir(spark, "anonymized") + "/requests"
    audience.anonymize(latest_requests(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links to missing pages, with the page that holds each link."""
    return audience.broken_links(latest_requests(spark, tables_dir, "referrer"))


BROKEN_LINKS_SQL = """
SELECT route, referrer, count(*) AS requests, count(DISTINCT client_ip) AS clients, max(request_date) AS last_date
FROM """ + LATEST_REQUESTS_SQL + """
WHERE status = 404 AND route IS NOT NULL AND referrer <> '-' GROUP BY route, referrer
"""


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often one page is viewed after another within a visit."""
    return audience.page_transitions(latest_requests(spark, tables_dir, "file_name", "line_no"))


PAGE_TRANSITIONS_SQL = """
WITH views AS (
    SELECT client_ip, route, file_name, line_no, request_date + CAST(request_time AS TIME) AS viewed_at
    FROM """ + LATEST_REQUESTS_SQL + """
    WHERE client_ip IS NOT NULL AND method = 'GET' AND status IN (200, 304) AND request_date IS NOT NULL
      AND NOT contains(string_split(route, '/')[-1], '.')
      AND regexp_full_match(request_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')),
steps AS (
    SELECT client_ip, lag(route) OVER w AS from_route, route AS to_route, viewed_at - lag(viewed_at) OVER w AS gap
    FROM views WINDOW w AS (PARTITION BY client_ip ORDER BY viewed_at, file_name, line_no))
SELECT from_route, to_route, count(*) AS transitions, count(DISTINCT client_ip) AS clients
FROM steps WHERE gap <= INTERVAL 30 MINUTE GROUP BY from_route, to_route
"""


def weekly_client_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clients come back in the weeks after their first visit."""
    return audience.weekly_retention(_staged(spark, tables_dir))


WEEKLY_CLIENT_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT client_ip, request_date - CAST(dayofweek(request_date) AS INTEGER) AS week
    FROM staged_requests WHERE client_ip IS NOT NULL AND request_date IS NOT NULL),
since AS (SELECT *, min(week) OVER (PARTITION BY client_ip) AS first_week FROM active)
SELECT CAST(first_week AS DATE) AS first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_later, count(*) AS clients,
       count(*) / max(count(*)) OVER (PARTITION BY first_week) AS share
FROM since GROUP BY first_week, week
"""


def client_daily_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per client and day after all deliveries, taken in two runs."""
    state = workspace.run_dir(spark, "client-history")
    delivered = table(spark, tables_dir, "delivered_fields")
    half = delivered.agg(((F.min("delivery_id") + F.max("delivery_id")) / 2).cast("bigint")).first()[0]
    history.add_deliveries(spark, delivered, state, half)
    history.add_deliveries(spark, delivered, state)
    return history.read_history(spark, state)


CLIENT_DAILY_HISTORY_SQL = (
    "SELECT client_ip, request_date, count(*) AS requests, CAST(sum(size) AS BIGINT) AS total_bytes FROM (SELECT client_ip, "
    + _SQL_PARSE_DATE.format(t="(" + _SQL_DATE_TEXT_OF_STAMP + ")") + " AS request_date, "
    + _SQL_STRICT_INT.format(c="response_bytes", t="BIGINT") + " AS size FROM " + _SQL_LATEST + ") GROUP BY ALL"
)
