"""Bounded-memory estimates of traffic metrics.

Every estimate is a fixed-size sketch built per task and merged, never a
per-key table.  Merging is two-level: rows are spread over ``buckets`` by a
hash, each bucket's sketches are merged by its own reducer, and only the
bucket results -- one row per bucket -- meet in one final task.  A single
global sketch aggregate would instead merge one sketch per input task in a
single task, which grows with the input.

* Distinct counts: HyperLogLog (``hll_sketch_agg``).  Buckets hash the value,
  so they hold disjoint sets of values and the counts add up.
* Heavy hitters: the frequent-items sketch of ``approx_top_k``, at most
  ``max_items`` counters per bucket (values again split by hash); an
  estimate is off by at most about ``3.5 n / max_items``.  A value holding a
  third of all rows is one counter in its bucket, so skew costs nothing.
* Quantiles: KLL sketches (``kll_sketch_agg_bigint`` or ``_double``) merged
  with ``kll_merge_agg_*``; the rank error is about ``2.3 / k^0.97`` of n
  (well under 0.1 % at the default ``k``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from loglens.operators.profile import value_key

DEFAULT_BUCKETS = 64
# Frequent-items and KLL sketches are larger (a frequent-items sketch keeps
# its full capacity per bucket so a hot bucket keeps the error bound), so a
# task holds fewer of them; 16 final merges still run in parallel.
LARGE_SKETCH_BUCKETS = 16

def _bucket(values: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(values), F.lit(int(buckets)))


def _hashed(values: Column) -> Column:
    """Hashes for a distinct sketch, which would pass over empty text; NULL stays NULL."""
    return F.when(values.isNotNull(), F.xxhash64(values))


def approx_distinct(
    df: DataFrame, column: str, lg_k: int = 14, count_null: bool = True, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """One row, ``distinct_<column>`` as double: estimated distinct values,
    plus one when ``count_null`` and a NULL occurs.

    Each bucket's sketch has a relative standard error of about
    ``1.04 / 2^(lg_k / 2)`` (0.8 % at ``lg_k = 14``), and the bucket errors
    average out in the sum, so the total stays far inside 2 %.
    """
    values = _hashed(value_key(df, column))
    per_bucket = df.groupBy(_bucket(values, buckets).alias("bucket")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(values, lg_k)).alias("distinct"),
        F.max(values.isNull().cast("int")).alias("has_null"),
    )
    estimate = F.coalesce(F.sum("distinct").cast("double"), F.lit(0.0))
    if count_null:
        estimate = estimate + F.coalesce(F.max("has_null"), F.lit(0)).cast("double")
    return per_bucket.agg(estimate.alias(f"distinct_{column}"))


def approx_profile_distinct(
    df: DataFrame, lg_k: int = 14, columns: Sequence[str] | None = None
) -> DataFrame:
    """``column_name, approx_distinct``: estimated distinct non-NULL values of
    every column from one pass.  Rows are unpivoted into ``(column, value)``
    pairs, each task sketches the values' hashes per column, and a column's
    sketches are merged; values are compared through an exact text key."""
    names = list(df.columns) if columns is None else list(columns)
    pairs = df.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(i).alias("column_index"), _hashed(value_key(df, n)).alias("value")) for i, n in enumerate(names)]
            )
        )
    ).where(F.col("value").isNotNull()).withColumn("task", F.spark_partition_id())
    per_task = pairs.groupBy("column_index", "task").agg(F.hll_sketch_agg("value", lg_k).alias("sketch"))
    estimates = per_task.groupBy("column_index").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct"))
    seeds = df.sparkSession.createDataFrame(
        [(i, 0) for i in range(len(names))], "column_index int, distinct bigint"
    )
    per_column = estimates.unionByName(seeds).groupBy("column_index").agg(
        F.sum("distinct").cast("double").alias("approx_distinct")
    )
    labels = F.array(*[F.lit(n) for n in names])
    return per_column.select(F.get(labels, F.col("column_index")).alias("column_name"), "approx_distinct")


def approx_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float] = (0.5, 0.9, 0.99),
    k: int = 4000,
    buckets: int = LARGE_SKETCH_BUCKETS,
) -> DataFrame:
    """``p, <column>``: one row per probability, NULL when there are no
    values.  Each answer is one of the values, at a rank within a small
    fraction of ``n`` of ``p n``.  Integral columns are sketched as
    ``bigint``, other numeric columns as ``double``."""
    probs = [float(p) for p in probabilities]
    integral = isinstance(df.schema[column].dataType, T.IntegralType)
    values = F.col(column).cast("bigint" if integral else "double")
    sketch_agg, merge_agg, quantile = (
        (F.kll_sketch_agg_bigint, F.kll_merge_agg_bigint, F.kll_sketch_get_quantile_bigint)
        if integral
        else (F.kll_sketch_agg_double, F.kll_merge_agg_double, F.kll_sketch_get_quantile_double)
    )
    per_bucket = (
        df.where(values.isNotNull())
        .groupBy(_bucket(values, buckets).alias("bucket"))
        .agg(sketch_agg(values, F.lit(int(k))).alias("sketch"), F.count(F.lit(1)).alias("n"))
    )
    merged = per_bucket.agg(merge_agg("sketch").alias("sketch"), F.sum("n").alias("n"))
    answers = F.when(F.col("n") > 0, quantile("sketch", F.array(*[F.lit(p) for p in probs])))
    items = F.transform(
        F.array(*[F.lit(p) for p in probs]),
        lambda p, i: F.struct(p.alias("p"), F.get(answers, i).alias(column)),
    )
    return merged.select(F.inline(items))


def heavy_hitters(
    df: DataFrame,
    column: str,
    min_share: float = 0.01,
    max_items: int = 100_000,
    buckets: int = LARGE_SKETCH_BUCKETS,
) -> DataFrame:
    """``<column>, requests``: values holding at least ``min_share`` of all rows.

    ``n`` counts all rows; NULL values are never reported.  Values are
    reported when their estimate reaches ``0.75 * min_share * n``: with the
    sketch error far below ``0.25 * min_share * n``, every value with at least
    ``min_share * n`` rows appears and none with fewer than half of that.
    Estimates are within 1 % of the true counts of reported values.
    """
    if 3.5 / max_items > 0.1 * min_share:
        raise ValueError("max_items too small for the requested share")
    threshold = 0.75 * min_share
    # Fewer than 1 / threshold values can reach the threshold in all and so
    # in any bucket; asking for twice as many keeps sketch error from pushing
    # one out of its bucket's list.
    k = int(math.ceil(2.0 / threshold)) + 1
    values = F.col(column).cast("string")
    top = F.call_function("approx_top_k", values, F.lit(k), F.lit(int(max_items)))
    per_bucket = df.groupBy(_bucket(values, buckets).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), top.alias("top")
    )
    # At most ``buckets`` rows: the total row count is a window over them.
    with_total = per_bucket.withColumn("total", F.sum("n").over(Window.partitionBy(F.lit(0))))
    entries = with_total.select("total", F.explode("top").alias("entry"))
    return entries.where(
        F.col("entry.item").isNotNull() & (F.col("entry.count") >= F.col("total") * F.lit(threshold))
    ).select(F.col("entry.item").alias(column), F.col("entry.count").cast("double").alias("requests"))
