"""Checks on delivered log lines before they are cleaned.

Log shippers deliver at least once: a line, identified by
``(file_name, line_no)``, can arrive several times as identical copies, files
can arrive short or not be registered at all, and some lines are not access-
log records.  These operators remove the copies, set aside malformed lines
with a reason, and compare deliveries with the file registry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.fields import parse_log_date, written_timestamp
from loglens.schema import MONTH_ABBREVIATIONS

LINE_KEY = ("file_name", "line_no")

_MONTHS = "|".join(month.lower() for month in MONTH_ABBREVIATIONS)

# A well-formed Common or Combined Log Format record; group 1 is the date.
WELL_FORMED_PATTERN = (
    r"^[^ ]+ [^ ]+ [^ ]+ "
    r"\[([0-9]{1,2}/(?i:" + _MONTHS + r")/[0-9]{4})"
    r":(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{4}\] "
    r'"[^"]*" [0-9]{3} (?:[0-9]+|-)'
    r'(?: "[^"]*" "[^"]*")?\z'
)



def dedup_replayed_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``.

    Re-deliveries of a line are identical rows, so removing repeated rows
    removes the copies.  Spark plans this as a hash aggregate on the whole
    row with a map-side step (copies meeting in one task merge before the
    shuffle); deduplicating on the key alone would carry the line text in the
    aggregation buffer, which forces a slower sort-based aggregate.  No key
    is hot: a line key has only as many rows as it had deliveries.
    """
    return lines.select(*LINE_KEY, "line").distinct()


def line_body(line: Column) -> Column:
    """The line without trailing spaces and one trailing carriage return."""
    trimmed = F.rtrim(line)
    without_cr = F.when(trimmed.endswith("\r"), trimmed.substr(F.lit(1), F.length(trimmed) - 1)).otherwise(trimmed)
    return F.rtrim(without_cr)


def body_defect(body: Column) -> Column:
    """Why a line body is not a well-formed access-log record, or NULL if it
    is: ``blank`` when empty, ``bad_date`` when only the day does not exist
    (``31/Feb``), ``malformed`` otherwise."""
    date_text = F.regexp_extract(body, WELL_FORMED_PATTERN, 1)
    return (
        F.when(body == "", F.lit("blank"))
        .when(date_text == "", F.lit("malformed"))
        .when(parse_log_date(date_text).isNull(), F.lit("bad_date"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each line once, with ``reason`` (NULL for well-formed lines).

    The line body is computed in its own projection, so the checks that use
    it never evaluate it again; the well-formed pattern runs once per line
    (it always captures a non-empty date when it matches).
    """
    unique = dedup_replayed_lines(lines)
    with_body = unique.select(*LINE_KEY, "line", line_body(F.col("line")).alias("_body"))
    return with_body.select(*LINE_KEY, "line", body_defect(F.col("_body")).alias("reason"))


def quarantine_malformed_lines(
    lines: DataFrame, quarantine_path: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split delivered lines into well-formed ones and quarantined ones.

    Returns ``(well_formed, quarantined)``: the first has the input columns,
    the second adds ``reason``.  When ``quarantine_path`` is given the
    quarantined lines are written there (Parquet, replacing what was there).
    """
    classified = classify_lines(lines)
    quarantined = classified.where(F.col("reason").isNotNull()).select(*LINE_KEY, "line", "reason")
    if quarantine_path is not None:
        quarantined.write.mode("overwrite").parquet(quarantine_path)
    well_formed = classified.where(F.col("reason").isNull()).drop("reason")
    return well_formed, quarantined


def validate_file_completeness(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare delivered lines with the registry, one row per file name.

    ``delivered_lines`` counts distinct line numbers (copies add nothing);
    ``status`` is ``unregistered``, ``undeclared``, ``complete``, ``short``
    or ``over``.  Counting distinct line numbers per file shuffles on the
    line key first, so one very large file is spread over many tasks.
    """
    delivered = (
        lines.select(*LINE_KEY)
        .distinct()
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("delivered_lines"))
    )
    registry = files.select("file_name", "declared_lines", F.lit(True).alias("registered"))
    joined = registry.join(delivered, "file_name", "full_outer")
    delivered_lines = F.coalesce(F.col("delivered_lines"), F.lit(0)).cast("bigint")
    declared = F.col("declared_lines")
    status = (
        F.when(F.col("registered").isNull(), "unregistered")
        .when(declared.isNull(), "undeclared")
        .when(delivered_lines == declared, "complete")
        .when(delivered_lines < declared, "short")
        .otherwise("over")
    )
    return joined.select(
        "file_name",
        declared.cast("bigint").alias("declared_lines"),
        delivered_lines.alias("delivered_lines"),
        status.alias("status"),
    )


def late_lines_by_host(staged_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per host: staged lines of registered files (blank lines are not staged), lines whose written stamp is
    earlier than the hour their file covers (``rotated_at``), and the largest
    such delay in seconds (NULL when none is late).

    ``staged_lines`` is the typed request table with the line key in front;
    lines without a date or time are never late.
    """
    joined = staged_lines.join(files.select("file_name", "host", "rotated_at"), "file_name")
    written = written_timestamp(F.col("request_date"), F.col("request_time"))
    delay = F.timestamp_diff("SECOND", written, F.col("rotated_at"))
    late = written.isNotNull() & (written < F.col("rotated_at"))
    return joined.groupBy("host").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.max(F.when(late, delay)).alias("max_delay_seconds"),
    )
