"""Structured Streaming versions of the access-log job.

Source: a folder that receives Parquet files of delivered log lines
(``file_name, line_no, line``), read as a file stream; ``glob`` picks the
files and ``files_per_batch`` bounds each micro-batch.

Every stream first drops copies of a line key with ``dropDuplicates`` on
``(file_name, line_no)``.  The seen keys live in the state store inside the
checkpoint, so a copy arriving batches later, or after a restart, is still
dropped; late lines (stamps older than their file) are kept.  There is no
watermark because a copy may arrive any time later; the key state therefore
grows with the number of distinct lines -- use the RocksDB state store
provider for large streams.

* :func:`clean_to_staging` appends typed requests to a Parquet file sink,
  which commits each batch exactly once through its own log.
* :func:`errors_by_weekday` and :func:`traffic_report` keep their counts in a
  stateful aggregation (complete mode) and, after each batch, write the
  current result to ``output/batch_id=N`` and then record ``N`` in
  ``output/done``; a batch run again after a failure rewrites the same
  folder.  :func:`latest` reads the newest recorded one.
* :func:`client_visits` writes its results in the same way, and makes each
  from the one before and the new lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.lines import is_blank, split_fields
from loglens.operators import clean, metrics, sessions
from loglens.operators.delivery import LINE_KEY
from loglens.schema import LOG_LINES_SCHEMA, RAW_FIELDS


def line_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Delivered log lines arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(LOG_LINES_SCHEMA).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder)


def staged_stream(lines: DataFrame) -> DataFrame:
    """Each line key once, blank lines skipped, cleaned into typed requests
    with the line key in front."""
    unique = lines.dropDuplicates(list(LINE_KEY))
    line = F.col("line")
    raw = split_fields(unique.where(~is_blank(line)), "line", RAW_FIELDS, keep=LINE_KEY)
    return clean.clean_access_log(raw, keep=LINE_KEY)


def _start(writer, checkpoint: str, available_now: bool, interval: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def clean_to_staging(
    lines: DataFrame,
    sink_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Continuously append each new line, cleaned, to the staged table at
    ``sink_path`` (Parquet file sink, exactly once)."""
    writer = staged_stream(lines).writeStream.format("parquet").option("path", sink_path).outputMode("append")
    return _start(writer, checkpoint, available_now, interval)


def _write_version(result: DataFrame, output: str, batch_id: int) -> None:
    """Write one batch's result, then record the batch as done."""
    result.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
    done = result.sparkSession.createDataFrame([(batch_id,)], "batch_id bigint")
    done.coalesce(1).write.mode("append").parquet(f"{output}/done")


def _versioned_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_version(batch, output, batch_id)

    return write


def errors_by_weekday(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Running count of status-400 requests per weekday."""
    staged = staged_stream(lines)
    counts = metrics.errors_by_weekday(staged)
    writer = counts.writeStream.outputMode("complete").foreachBatch(_versioned_writer(output))
    return _start(writer, checkpoint, available_now, interval)


_DIMENSIONS = ("client", "route", "error")


def _key_counts(staged: DataFrame) -> DataFrame:
    """One stateful aggregation for all three groupings of the report.

    Each request contributes a row per grouping (``client``, ``route`` and,
    for status 400, ``error`` by weekday); grouping by ``(dim, key)`` then
    keeps every count the report needs in one state store.
    """
    size = F.col("response_bytes")
    def entry(dim: str, key, with_size: bool):
        return F.struct(
            F.lit(dim).alias("dim"),
            key.cast("string").alias("key"),
            key.isNotNull().cast("long").alias("n"),
            (size.isNotNull().cast("long") if with_size else F.lit(0).cast("long")).alias("sized"),
            (size if with_size else F.lit(None).cast("long")).alias("size"),
        )

    entries = F.array(
        entry("client", F.col("client_ip"), True),
        entry("route", F.col("route"), False),
        F.when(F.col("status") == 400, entry("error", F.col("weekday"), False)),
    )
    rows = staged.select(F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e")).select("e.*")
    return rows.groupBy("dim", "key").agg(
        F.sum("n").alias("requests"),
        F.sum("sized").alias("sized"),
        F.sum("size").alias("total"),
        F.max("size").alias("largest"),
        F.min("size").alias("smallest"),
    )


def report_from_key_counts(counts: DataFrame) -> DataFrame:
    """The one-row traffic report from the output of :func:`_key_counts`."""
    clients = counts.where(F.col("dim") == "client")
    by_client = clients.select(F.col("key").alias("client_ip"), "requests")
    sizes = clients.agg(
        F.sum("sized").alias("sized"),
        F.sum("total").alias("total"),
        F.max("largest").alias("largest"),
        F.min("smallest").alias("smallest"),
    )
    by_route = counts.where(F.col("dim") == "route").select(F.col("key").alias("route"), "requests")
    by_error = counts.where(F.col("dim") == "error").select(F.col("key").alias("weekday"), "requests")
    return metrics.report_from_counts(by_client, by_route, by_error, sizes)


def traffic_report(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the traffic report current: after each batch, the report over all
    lines so far is written to ``output/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _write_version(report_from_key_counts(batch), output, batch_id)
        finally:
            batch.unpersist()

    counts = _key_counts(staged_stream(lines))
    writer = counts.writeStream.outputMode("complete").foreachBatch(write)
    return _start(writer, checkpoint, available_now, interval)


def client_visits(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    gap_seconds: int = 1800,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep every client's visits: ``client_ip, visit_start, visit_end,
    requests, total_bytes``.

    A request more than ``gap_seconds`` after the client's previous one begins
    a new visit.  Late lines add, lengthen or join visits written before: each
    batch joins its requests with the visits that the batch before it wrote,
    so the newest folder under ``output`` belongs to the stream's state and
    must be kept.  Requests without a client address or a valid date and time
    belong to no visit.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        pieces = sessions.visit_pieces(batch, gap_seconds)
        if batch_id:
            before = batch.sparkSession.read.schema(pieces.schema).parquet(f"{output}/batch_id={batch_id - 1}")
            pieces = pieces.unionByName(before)
        _write_version(sessions.join_pieces(pieces, gap_seconds).drop("visit"), output, batch_id)

    asked = staged_stream(lines).select("client_ip", "request_date", "request_time", "response_bytes")
    return _start(asked.writeStream.foreachBatch(write), checkpoint, available_now, interval)


def latest(spark: SparkSession, output: str) -> DataFrame:
    """The result of the newest batch whose write finished under ``output``.

    A batch counts once it is recorded in ``output/done``, which happens
    after its result is written, so a write cut short by a failure is never
    read; only that one batch folder is read.
    """
    newest = spark.read.parquet(f"{output}/done").agg(F.max("batch_id")).first()[0]
    if newest is None:
        raise FileNotFoundError(f"no finished batch under {output}")
    return spark.read.parquet(f"{output}/batch_id={newest}")
