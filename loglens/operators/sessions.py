"""Client visits (sessions): a new visit starts after a gap without requests.

A window over each client's whole timeline would put a busy client -- a
crawler can send a third of all requests -- into a single task.  Instead:

1. requests are counted per client and second, and the seconds are cut into
   short time buckets; a window over each ``(client, bucket)`` finds the runs
   with no gap above the limit (the *pieces* of visits inside the bucket);
2. pieces are aggregated (start, end, requests, bytes), which leaves at most
   a few rows per client and bucket;
3. a window over each client's pieces, ordered by time, merges consecutive
   pieces whose gap is within the limit and numbers the visits.

Step 1 gives a window at most one row for each second of a bucket; step 3
sees one or two rows per busy bucket of a client.  The result equals
sessionising each client's whole ordered timeline, because pieces inside a
bucket are already separated by more than the gap, and pieces in different
buckets are merged by the same rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.functions.fields import written_timestamp


def visit_pieces(staged: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 300) -> DataFrame:
    """The pieces of visits inside each time bucket: ``client_ip, visit_start,
    visit_end, requests, total_bytes``.

    Requests without a client address or a valid date and time are left out.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    timed = (
        staged.select(
            "client_ip",
            written_timestamp(F.col("request_date"), F.col("request_time")).alias("ts"),
            "response_bytes",
        )
        .where(F.col("client_ip").isNotNull() & F.col("ts").isNotNull())
        .withColumn("second", F.timestamp_diff("SECOND", epoch, F.col("ts")))
    )
    events = (
        timed.groupBy("client_ip", "second")
        .agg(F.min("ts").alias("ts"), F.count("*").alias("requests"), F.sum("response_bytes").alias("response_bytes"))
        .withColumn("bucket", F.floor(F.col("second") / F.lit(bucket_seconds)))
    )

    in_bucket = Window.partitionBy("client_ip", "bucket").orderBy("second")
    previous = F.lag("second").over(in_bucket)
    starts = F.when(previous.isNull() | (F.col("second") - previous > gap_seconds), 1).otherwise(0)
    marked = events.withColumn("starts", starts).withColumn(
        "piece", F.sum("starts").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return marked.groupBy("client_ip", "bucket", "piece").agg(
        F.min("ts").alias("visit_start"),
        F.max("ts").alias("visit_end"),
        F.sum("requests").alias("requests"),
        F.sum("response_bytes").alias("total_bytes"),
    ).drop("bucket", "piece")


def join_pieces(pieces: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Whole visits from pieces of them, with ``visit`` numbering a client's
    visits from 1 in time order.

    Pieces may overlap, so visits known before can be given again together
    with the pieces of requests that came later.
    """
    by_client = Window.partitionBy("client_ip").orderBy("visit_start")
    reached = F.max("visit_end").over(by_client.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached.isNull() | (F.timestamp_diff("SECOND", reached, F.col("visit_start")) > gap_seconds), 1).otherwise(0)
    numbered = pieces.withColumn("opens", opens).withColumn(
        "visit", F.sum("opens").over(by_client.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("client_ip", "visit").agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("requests").alias("requests"),
        F.sum("total_bytes").alias("total_bytes"),
    )


def client_sessions(staged: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 300) -> DataFrame:
    """One row per visit: ``client_ip, visit, started_at, ended_at,
    requests, total_bytes``.

    Requests without a client address or a valid date and time are left
    out.  ``visit`` numbers a client's visits from 1 in time order;
    ``total_bytes`` is NULL when no request of the visit has a size.
    """
    return join_pieces(visit_pieces(staged, gap_seconds, bucket_seconds), gap_seconds).select(
        "client_ip",
        F.col("visit").cast("int").alias("visit"),
        F.col("visit_start").alias("started_at"),
        F.col("visit_end").alias("ended_at"),
        F.col("requests").cast("bigint").alias("requests"),
        F.col("total_bytes").cast("bigint").alias("total_bytes"),
    )
