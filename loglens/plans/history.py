"""A history of requests and bytes per client and day, kept between runs.

Each run takes the deliveries after the last one that an earlier run took.  A
line may have been sent before, with other text, so the history cannot simply
be added to.  The state folder therefore holds, for each run,

* ``lines/run_id=N/`` -- the lines it took, each as its last delivery has it;
* ``changes/run_id=N/`` -- what these lines add to the totals of a client and
  date, less what their earlier versions had added;
* ``commits/`` -- one row per finished run, with the last delivery it took.

The history is the sum of all changes.  Readers see finished runs only, and the
next run writes over what a stopped one left behind: no line is lost or
counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.audience import latest_lines
from loglens.operators.clean import clean_access_log
from loglens.operators.delivery import LINE_KEY
from loglens.plans.incremental import lines_of, read_or_empty, read_small
from loglens.schema import REQUIRED_RAW_FIELDS

_COMMITS_SCHEMA = "run_id bigint, last_delivery bigint"
_LINES_SCHEMA = "file_name string, line_no bigint, client_ip string, request_date date, response_bytes bigint, run_id bigint"
_CHANGES_SCHEMA = "client_ip string, request_date date, requests bigint, sized bigint, total_bytes bigint, run_id bigint"


def add_deliveries(spark: SparkSession, delivered: DataFrame, state_path: str, up_to: int | None = None) -> int | None:
    """Brings the deliveries since the last run, up to ``up_to`` (all when
    None), into the history.  Returns the last delivery taken, or None when there
    was nothing new."""
    commits = read_small(spark, f"{state_path}/commits", _COMMITS_SCHEMA)
    run_id = len(commits)
    arrived = delivered if up_to is None else delivered.where(F.col("delivery_id") <= up_to)
    if commits:
        arrived = arrived.where(F.col("delivery_id") > max(c.last_delivery for c in commits))
    last = arrived.agg(F.max("delivery_id")).first()[0]
    if last is None:
        return None
    arrived = arrived.where(F.col("delivery_id") <= last)

    fields = ["client_ip", "request_date", "response_bytes"]
    lines = clean_access_log(latest_lines(arrived, REQUIRED_RAW_FIELDS), keep=LINE_KEY).select(*LINE_KEY, *fields)
    lines.write.mode("overwrite").parquet(f"{state_path}/lines/run_id={run_id}")
    stored = read_or_empty(spark, f"{state_path}/lines", _LINES_SCHEMA)
    taken = stored.where(F.col("run_id") == run_id)

    earlier = lines_of(stored.where(F.col("run_id") < run_id), taken.select("file_name").distinct())
    resent = earlier.join(taken.select(*LINE_KEY), list(LINE_KEY), "left_semi")
    replaced = resent.groupBy(*LINE_KEY).agg(F.max_by(F.struct(*fields), "run_id").alias("line")).select("line.*")
    signed = taken.select(*fields, F.lit(1).alias("sign")).unionByName(replaced.withColumn("sign", F.lit(-1)))
    changes = signed.groupBy("client_ip", "request_date").agg(
        F.sum("sign").alias("requests"),
        F.sum(F.when(F.col("response_bytes").isNotNull(), F.col("sign")).otherwise(0)).alias("sized"),
        F.sum(F.coalesce("response_bytes", F.lit(0)) * F.col("sign")).alias("total_bytes"),
    )
    changes.write.mode("overwrite").parquet(f"{state_path}/changes/run_id={run_id}")
    spark.createDataFrame([(run_id, last)], _COMMITS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{state_path}/commits")
    return last


def read_history(spark: SparkSession, state_path: str) -> DataFrame:
    """``client_ip, request_date, requests, total_bytes`` after all finished
    runs.  A missing client or date is a value of its own; ``total_bytes`` is NULL
    when no request has a size."""
    finished = len(read_small(spark, f"{state_path}/commits", _COMMITS_SCHEMA))
    changes = read_or_empty(spark, f"{state_path}/changes", _CHANGES_SCHEMA).where(F.col("run_id") < finished)
    totals = changes.groupBy("client_ip", "request_date").agg(
        F.sum("requests").alias("requests"), F.sum("sized").alias("sized"), F.sum("total_bytes").alias("total_bytes")
    )
    return totals.where("requests > 0").select(
        "client_ip", "request_date", "requests", F.when(F.col("sized") > 0, F.col("total_bytes")).alias("total_bytes")
    )
