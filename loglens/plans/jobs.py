"""The batch access-log job and its variants.

Steps of the job:

1. read the raw log (a table of delivered lines, split log fields, text
   files or ZIP archives) into the eight positional string fields;
2. screen the columns: drop those over 0.95 % NULL, then those with at most
   five values (NULL counting as one), never the fields cleaning needs, and
   log the profile of what remains;
3. clean into the typed request table and write it as the staged table,
   replacing data and schema;
4. read the staged table back and compute the traffic report;
5. write the report as one JSON object with sorted keys.

Lines delivered more than once count once: the job removes copies by line
key and writes the split fields to its run folder, so the shuffle and the
split happen once for both the screening pass and the cleaning pass, and the
lineage is cut before the later steps.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import clean, metrics, profile
from loglens.operators.delivery import LINE_KEY, dedup_replayed_lines, quarantine_malformed_lines
from loglens.schema import REPORT_FIELDS, REQUIRED_RAW_FIELDS
from loglens.sources import archives, report_json, staging, text

log = logging.getLogger(__name__)

SPARSE_LIMIT_PCT = 0.95
LOW_CARDINALITY_LIMIT = 5


@dataclass
class JobResult:
    """What a job run produced."""

    report: DataFrame
    staged_path: str
    report_path: str
    dropped_columns: list[str]
    profile: list[dict]
    unreadable_archives: DataFrame | None = None


def report_from_raw_fields(
    spark: SparkSession,
    raw: DataFrame,
    staged_path: str,
    report_path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> JobResult:
    """Steps 2-5 of the job over raw positional fields.  ``partition_by``
    (for example ``["request_date"]``) lays the staged table out by value."""
    screening = profile.screen_columns(raw, SPARSE_LIMIT_PCT, LOW_CARDINALITY_LIMIT, keep=REQUIRED_RAW_FIELDS)
    log.info("dropped sparse columns: %s", screening.dropped_sparse)
    log.info("dropped low-cardinality columns: %s", screening.dropped_low_cardinality)
    profile_rows = [row.asDict() for row in screening.profile.collect()]
    log.info("column profile: %s", profile_rows)

    staged = clean.clean_access_log(clean.name_log_fields(screening.table))
    staging.stage_overwrite(staged, staged_path, fmt, partition_by=partition_by)

    report = metrics.traffic_report(staging.stage_scan(spark, staged_path, fmt))
    report_json.write_report_json(report, report_path)
    written = report_json.read_report_json(spark, report_path).select(*REPORT_FIELDS)
    return JobResult(written, staged_path, report_path, screening.dropped, profile_rows)


def deduplicated_raw_fields(spark: SparkSession, lines: DataFrame, work_path: str) -> DataFrame:
    """Raw fields of each delivered line once, written to ``work_path``."""
    raw = text.parse_lines(dedup_replayed_lines(lines), keep=("file_name", "line_no"))
    raw.write.mode("overwrite").parquet(work_path)
    return spark.read.parquet(work_path).drop("file_name", "line_no")


def access_log_job(
    spark: SparkSession,
    lines_path: str,
    run_path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> JobResult:
    """The whole job over a stored table of delivered log lines.

    ``run_path`` receives ``raw/`` (split lines), ``staged/`` and
    ``report/``.  A missing input path raises.
    """
    lines = text.read_log_lines(spark, lines_path)
    raw = deduplicated_raw_fields(spark, lines, f"{run_path}/raw")
    return report_from_raw_fields(spark, raw, f"{run_path}/staged", f"{run_path}/report", fmt, partition_by)


def stage_well_formed(spark: SparkSession, lines: DataFrame, run_path: str) -> tuple[DataFrame, DataFrame]:
    """Sets malformed lines aside and cleans the rest.

    Returns the staged requests, with their line keys, and the quarantined
    lines with their reasons, as written to ``run_path/staged`` and
    ``run_path/quarantine``.  Together they hold every delivered line once.
    """
    well_formed, _ = quarantine_malformed_lines(lines, f"{run_path}/quarantine")
    raw = text.parse_lines(well_formed, keep=LINE_KEY)
    staging.stage_overwrite(clean.clean_access_log(raw, keep=LINE_KEY), f"{run_path}/staged")
    return spark.read.parquet(f"{run_path}/staged"), spark.read.parquet(f"{run_path}/quarantine")


def access_log_job_from_text(
    spark: SparkSession,
    paths: str | list[str],
    run_path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> JobResult:
    """The whole job over plain or compressed log text files."""
    raw = text.read_log_text(spark, paths).drop("file_name")
    return report_from_raw_fields(spark, raw, f"{run_path}/staged", f"{run_path}/report", fmt, partition_by)


def fields_to_report(
    spark: SparkSession,
    fields_path: str,
    run_path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> JobResult:
    """The job from a stored table of already split log fields; every row is
    one request."""
    raw = spark.read.parquet(fields_path)
    return report_from_raw_fields(spark, raw, f"{run_path}/staged", f"{run_path}/report", fmt, partition_by)


def access_log_job_from_archives(
    spark: SparkSession,
    archives_path: str,
    run_path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> JobResult:
    """The whole job over a stored table of ZIP archives of log files.

    Unreadable archives do not stop the job: the result returns all of them as
    a table.  Every line of every readable member is one request.  Archives are
    unpacked once, to ``run_path/unpacked``, and lines are split once, to
    ``run_path/raw``.
    """
    unpacked = archives.unpack_archives(spark.read.parquet(archives_path), f"{run_path}/unpacked")
    unreadable = unpacked.where("error IS NOT NULL").select("archive_name", "received_at", "error")
    bad_count = unreadable.count()
    if bad_count:
        log.warning("%d archives cannot be opened; they are listed in %s/unpacked", bad_count, run_path)

    raw_path = f"{run_path}/raw"
    archives.scan_zipped_logs(unpacked).write.mode("overwrite").parquet(raw_path)
    raw = spark.read.parquet(raw_path).drop("archive_name", "member_name", "line_no")
    result = report_from_raw_fields(spark, raw, f"{run_path}/staged", f"{run_path}/report", fmt, partition_by)
    result.unreadable_archives = unreadable
    return result
