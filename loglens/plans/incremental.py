"""Staging log files as they arrive, and merging re-delivered lines by key.

Incremental staging
-------------------
A file has arrived once the registry lists it.  Each run stages the lines of
the listed files that no earlier run took, so a file that is registered late is
staged by the next run.  Progress lives in the state folder:

* ``taken/run_id=N/`` -- the names of the files that run N stages, written
  before it stages anything;
* ``staged/run_id=N/`` -- the lines staged by run N (each file belongs to
  exactly one run, so runs never overlap);
* ``commits/`` -- one row per finished run.

A run stopped before its commit is redone on the next start, with the same
files, into the same partition (dynamic partition overwrite), so no line is
lost or staged twice.  Readers see only committed runs.

Merging re-deliveries
---------------------
The merged table is keyed by ``(file_name, line_no)`` and laid out in
``MERGE_PARTS`` parts by a hash of the file name.  A merge writes new versions
of the parts that the delivery touches: their lines without the delivery's
keys, plus the delivery's lines.  The new versions count once ``versions/``
records them; the files of all other parts stay as they are.
"""

from __future__ import annotations

import datetime
import logging
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType
from pyspark.sql.window import Window
from pyspark.sql.utils import AnalysisException

from loglens.operators import clean, delivery
from loglens.schema import LOG_LINES_SCHEMA, STAGED_SCHEMA
from loglens.sources import text

log = logging.getLogger(__name__)

_TAKEN_SCHEMA = "file_name string, run_id bigint"
_COMMITS_SCHEMA = "run_id bigint"
_VERSIONS_SCHEMA = "version bigint, part int"
MERGE_PARTS = 64


def read_small(spark: SparkSession, path: str, schema: str) -> list:
    try:
        return spark.read.schema(schema).parquet(path).collect()
    except AnalysisException:
        return []


def stage_lines(lines: DataFrame) -> DataFrame:
    """Each line key once, blank lines skipped, split and cleaned, with the
    line key in front."""
    unique = delivery.dedup_replayed_lines(lines)
    return clean.clean_access_log(text.parse_lines(unique, keep=delivery.LINE_KEY), keep=delivery.LINE_KEY)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The stored table, or an empty one where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


@dataclass
class RunSummary:
    run_id: int | None  # None when there was nothing to stage
    redone: bool
    unregistered_files: int  # -1 when the run did not list them


def _local_time(value: datetime.datetime) -> Column:
    """A wall-clock ``timestamp_ntz`` literal, whatever the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def lines_of(lines: DataFrame, names: DataFrame) -> DataFrame:
    """The lines of the named files.  A range of names for each host (the first
    part of a name) lets the scan pass over all row groups outside."""
    host = F.substring_index("file_name", "/", 1)
    ranges = names.groupBy(host.alias("host")).agg(F.min("file_name").alias("low"), F.max("file_name").alias("high")).collect()
    within = [F.col("file_name").between(r.low, r.high) for r in ranges]
    return lines.where(reduce(or_, within, F.lit(False))).join(names, "file_name", "left_semi")


def stage_arrivals(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    state_path: str,
    as_of: datetime.datetime | None = None,
    list_unregistered: bool = True,
) -> RunSummary:
    """One run of incremental staging, covering files received up to ``as_of``
    (all when None).  Unfinished earlier work is completed instead.

    With ``list_unregistered`` the run also writes the names of delivered
    files missing from the registry to ``unregistered/`` (a pass over all
    delivered lines, so frequent runs may do it only now and then).
    """
    taken = read_or_empty(spark, f"{state_path}/taken", _TAKEN_SCHEMA)
    last = taken.agg(F.max("run_id")).first()[0]
    committed = {r.run_id for r in read_small(spark, f"{state_path}/commits", _COMMITS_SCHEMA)}
    redone = last is not None and last not in committed
    if redone:
        run_id = last
        log.warning("redoing unfinished run %d", run_id)
    else:
        run_id = 0 if last is None else last + 1
        received = files if as_of is None else files.where(F.col("received_at") <= _local_time(as_of))
        fresh = received.select("file_name").distinct().join(taken, "file_name", "left_anti")
        fresh.write.mode("overwrite").parquet(f"{state_path}/taken/run_id={run_id}")

    names = read_or_empty(spark, f"{state_path}/taken", _TAKEN_SCHEMA).where(F.col("run_id") == run_id).select("file_name")
    if names.isEmpty():
        missing = _list_unregistered(spark, lines, files, state_path) if list_unregistered else -1
        return RunSummary(None, False, missing)
    staged = stage_lines(lines_of(lines, names)).withColumn("run_id", F.lit(run_id))
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(f"{state_path}/staged")
    )
    spark.createDataFrame([(run_id,)], _COMMITS_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{state_path}/commits"
    )
    missing = _list_unregistered(spark, lines, files, state_path) if list_unregistered else -1
    return RunSummary(run_id, redone, missing)


def _list_unregistered(spark: SparkSession, lines: DataFrame, files: DataFrame, state_path: str) -> int:
    """Write the names of delivered files missing from the registry."""
    missing = lines.select("file_name").distinct().join(files.select("file_name"), "file_name", "left_anti")
    missing.write.mode("overwrite").parquet(f"{state_path}/unregistered")
    count = spark.read.parquet(f"{state_path}/unregistered").count()
    if count:
        log.warning("%d delivered files are not registered and were not staged", count)
    return count


def _keyed_schema() -> StructType:
    """The typed request table with the line key in front."""
    return StructType([LOG_LINES_SCHEMA["file_name"], LOG_LINES_SCHEMA["line_no"], *STAGED_SCHEMA.fields])


def read_staged(spark: SparkSession, state_path: str) -> DataFrame:
    """The staged lines of all committed runs; none before the first."""
    committed = [r.run_id for r in read_small(spark, f"{state_path}/commits", _COMMITS_SCHEMA)]
    staged = read_or_empty(spark, f"{state_path}/staged", _keyed_schema().add("run_id", LongType()))
    return staged.where(F.col("run_id").isin(committed)).drop("run_id")


def _versions(spark: SparkSession, table_path: str) -> dict[int, int]:
    """The current version of each part that has lines."""
    current: dict[int, int] = {}
    for row in read_small(spark, f"{table_path}/versions", _VERSIONS_SCHEMA):
        current[row.part] = max(row.version, current.get(row.part, 0))
    return current


def current_version(spark: SparkSession, table_path: str) -> int | None:
    """The number of the newest merge, from 0."""
    return max(_versions(spark, table_path).values(), default=None)


def _read_parts(spark: SparkSession, table_path: str, versions: dict[int, int]) -> DataFrame:
    schema = _keyed_schema().add("version", LongType()).add("part", IntegerType())
    stored = read_or_empty(spark, f"{table_path}/data", schema)
    current = [(F.col("version") == version) & (F.col("part") == part) for part, version in versions.items()]
    return stored.where(reduce(or_, current, F.lit(False))).drop("version", "part")


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """The current lines of a merged table; none before the first merge."""
    return _read_parts(spark, table_path, _versions(spark, table_path))


def merge_delivery(spark: SparkSession, lines: DataFrame, table_path: str) -> int:
    """Upsert one delivery of log lines into the merged table; returns the
    new version.  A key already present is replaced by the delivery's line,
    a new key is added, other keys stay as they are."""
    part = F.pmod(F.xxhash64("file_name"), F.lit(MERGE_PARTS)).cast("int")
    versions = _versions(spark, table_path)
    touched = [r.part for r in lines.select(part.alias("part")).distinct().collect()]
    previous = _read_parts(spark, table_path, {p: v for p, v in versions.items() if p in touched})
    keys = lines.select(*delivery.LINE_KEY).distinct()
    merged = previous.join(keys, list(delivery.LINE_KEY), "left_anti").unionByName(stage_lines(lines))
    version = max(versions.values(), default=-1) + 1
    merged.withColumn("part", part).write.mode("overwrite").partitionBy("part").parquet(f"{table_path}/data/version={version}")
    spark.createDataFrame([(version, p) for p in touched], _VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{table_path}/versions"
    )
    return version


def delivery_copies(lines: DataFrame) -> DataFrame:
    """Number each copy of a line key: copy 1 is the first delivery, copy 2
    the first re-delivery, and so on (copies of a key are identical)."""
    order = F.row_number().over(Window.partitionBy(*delivery.LINE_KEY).orderBy("line"))
    return lines.withColumn("delivery", order)
