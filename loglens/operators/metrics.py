"""Traffic metrics over the typed request table.

Plan notes, for tables far larger than one machine:

* every count is a hash aggregate with a map-side partial step, so a client
  or route holding a third of all rows leaves each map task as one row;
* top-k lists use ``orderBy(...).limit(k)``, which Spark plans as
  ``TakeOrderedAndProject``: each task keeps k rows, no global sort;
* the report shuffles the table once per grouping key: the count by client
  serves both the top clients and the distinct-client count (Spark reuses
  its exchange), and the four size statistics are one global aggregate
  whose map-side partials leave each task as one row;
* the one-row report is assembled with a union and a global aggregate of
  one-row pieces; there is no join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.fields import written_timestamp

DEFAULT_ERROR_CODES = (400,)
CLIENT_ERROR_CODES = tuple(range(400, 500))


def filter_status(df: DataFrame, codes: Iterable[int] = DEFAULT_ERROR_CODES) -> DataFrame:
    """Rows whose integer ``status`` is one of ``codes``; NULL never matches.

    ``status`` must be an integer column so the predicate reaches the
    Parquet scan as a pushed filter.
    """
    codes = sorted(set(int(c) for c in codes))
    if not codes:
        return df.where(F.lit(False))
    status = F.col("status")
    if codes == list(range(codes[0], codes[-1] + 1)) and len(codes) > 1:
        return df.where(status.between(codes[0], codes[-1]))
    return df.where(status.isin(codes))


def count_by(df: DataFrame, key: str) -> DataFrame:
    """``(key, requests)`` with ``requests = count(key)``: a NULL key forms a
    group whose count is 0."""
    return df.groupBy(key).agg(F.count(F.col(key)).alias("requests"))


def _rank_order(key: str) -> list[Column]:
    return [F.col("requests").desc(), F.col(key).asc_nulls_last()]


def top_k(counts: DataFrame, key: str, k: int) -> DataFrame:
    """First ``k`` groups of ``(key, requests)`` by requests descending, then
    key ascending in binary order with NULL last."""
    return counts.orderBy(*_rank_order(key)).limit(k)


def ranked_list(top: DataFrame, key: str) -> DataFrame:
    """Fold a top-k table into one row holding ``items``, an array of
    ``struct(key, requests)`` in rank order.  The input is at most k rows."""
    ordering = F.struct(
        (-F.col("requests")).alias("neg"),
        F.col(key).isNull().alias("null_key"),
        F.col(key).alias("key"),
        F.col("requests").alias("requests"),
    )
    items = F.sort_array(F.collect_list(ordering))
    return top.agg(
        F.transform(items, lambda s: F.struct(s["key"].alias(key), s["requests"].alias("requests"))).alias(
            "items"
        )
    )


def ranked_table(top: DataFrame, key: str) -> DataFrame:
    """``(rank, key, requests)`` with rank 1..k from a top-k table."""
    return ranked_list(top, key).select(F.posexplode("items").alias("pos", "item")).select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col(f"item.{key}").alias(key),
        F.col("item.requests").alias("requests"),
    )


def top_clients(staged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clients with the most requests, as ``(rank, client_ip, requests)``."""
    return ranked_table(top_k(count_by(staged, "client_ip"), "client_ip", k), "client_ip")


def top_routes(staged: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` most requested routes, as ``(rank, route, requests)``."""
    return ranked_table(top_k(count_by(staged, "route"), "route", k), "route")


def errors_by_weekday(staged: DataFrame, codes: Iterable[int] = DEFAULT_ERROR_CODES) -> DataFrame:
    """Requests with status in ``codes`` per weekday, across all weeks.

    ``requests`` counts rows with a non-NULL weekday, so a NULL weekday
    group shows 0; weekdays without such requests are absent.
    """
    return count_by(filter_status(staged, codes), "weekday")


def peak_error_weekday(staged: DataFrame, codes: Iterable[int] = DEFAULT_ERROR_CODES) -> DataFrame:
    """The weekday with the most such requests (ties: weekday ascending, NULL
    last), or no row when there are none."""
    return top_k(errors_by_weekday(staged, codes), "weekday", 1).select("weekday", "requests")


def distinct_clients(staged: DataFrame) -> DataFrame:
    """Number of distinct ``client_ip`` texts, NULL counting as one more."""
    return count_by(staged, "client_ip").agg(F.count(F.lit(1)).alias("distinct_clients"))


def _size_columns(sized: Column, total: Column, largest: Column, smallest: Column) -> list[Column]:
    return [
        sized.alias("sized_requests"),
        total.alias("total_bytes"),
        largest.alias("max_bytes"),
        smallest.alias("min_bytes"),
        F.try_divide(total.cast("double"), F.nullif(sized, F.lit(0))).alias("avg_bytes"),
    ]


def size_statistics(staged: DataFrame) -> DataFrame:
    """One row: count, sum, max, min and mean of the non-NULL response sizes.

    All but ``sized_requests`` are NULL when no row has a size.
    """
    size = F.col("response_bytes")
    return staged.agg(*_size_columns(F.count(size), F.sum(size), F.max(size), F.min(size)))


def traffic_report(staged: DataFrame, top_clients_k: int = 10, top_routes_k: int = 6) -> DataFrame:
    """The eight traffic metrics as one row (see ``loglens.schema.REPORT_SCHEMA``)."""
    size = F.col("response_bytes")
    sizes = staged.agg(
        F.count(size).alias("sized"),
        F.sum(size).alias("total"),
        F.max(size).alias("largest"),
        F.min(size).alias("smallest"),
    )
    return report_from_counts(
        count_by(staged, "client_ip"),
        count_by(staged, "route"),
        errors_by_weekday(staged),
        sizes,
        top_clients_k,
        top_routes_k,
    )


def report_from_counts(
    by_client: DataFrame,
    by_route: DataFrame,
    by_error_weekday: DataFrame,
    sizes: DataFrame,
    top_clients_k: int = 10,
    top_routes_k: int = 6,
) -> DataFrame:
    """Assemble the one-row report from per-key counts.

    ``by_client``, ``by_route`` and ``by_error_weekday`` are ``(key,
    requests)`` counts; ``sizes`` is one row of ``sized, total, largest,
    smallest``.  The number of distinct clients is the number of rows of
    ``by_client`` (a NULL address is one group); it is counted through the
    ``requests`` column so that it reads exactly the aggregate the top list
    reads, and Spark shuffles the clients once for both.
    """
    distinct = by_client.agg(F.count_if(F.col("requests") >= 0).alias("distinct_clients"))
    totals = sizes.select(
        *_size_columns(F.col("sized"), F.col("total"), F.col("largest"), F.col("smallest"))[1:]
    )
    clients = ranked_list(top_k(by_client, "client_ip", top_clients_k), "client_ip")
    routes = ranked_list(top_k(by_route, "route", top_routes_k), "route")
    peak = ranked_list(top_k(by_error_weekday, "weekday", 1), "weekday")

    pieces = [
        clients.select(F.col("items").alias("top_clients")),
        routes.select(F.col("items").alias("top_routes")),
        peak.select(F.col("items").alias("peak_error_weekday")),
        distinct,
        totals,
    ]
    schema = {}
    for piece in pieces:
        for field in piece.schema.fields:
            schema[field.name] = field.dataType

    def widen(piece: DataFrame) -> DataFrame:
        present = set(piece.columns)
        return piece.select(
            *[F.col(n) if n in present else F.lit(None).cast(t).alias(n) for n, t in schema.items()]
        )

    union = widen(pieces[0])
    for piece in pieces[1:]:
        union = union.unionByName(widen(piece))

    report = union.agg(*[F.any_value(F.col(n), True).alias(n) for n in schema])
    return report.select(
        "top_clients",
        "top_routes",
        "distinct_clients",
        "total_bytes",
        "max_bytes",
        "min_bytes",
        "avg_bytes",
        "peak_error_weekday",
    )


def daily_traffic_summary(staged: DataFrame) -> DataFrame:
    """Per request date (NULL date is one group): requests, distinct non-NULL
    clients, bytes served (NULL if none) and status-400 requests."""
    return staged.groupBy("request_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("client_ip").alias("distinct_clients"),
        F.sum("response_bytes").alias("total_bytes"),
        F.count_if(F.col("status") == 400).alias("bad_requests"),
    )


def status_class(status: Column) -> Column:
    """``2xx`` .. ``5xx`` for statuses 200-599, ``other`` for any other
    integer, NULL for a missing status."""
    return (
        F.when(status.between(200, 599), F.concat((status / 100).cast("int").cast("string"), F.lit("xx")))
        .when(status.isNotNull(), F.lit("other"))
    )


def status_class_summary(staged: DataFrame) -> DataFrame:
    """Per request date and status class: requests and bytes served (NULL
    when no request of the group has a size)."""
    return staged.groupBy("request_date", status_class(F.col("status")).alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("response_bytes").alias("total_bytes"),
    )


def hourly_traffic(staged: DataFrame) -> DataFrame:
    """Per hour of day as written (``00`` .. ``23``, NULL without a time):
    requests, distinct non-NULL clients and bytes served."""
    hour = F.substring(F.col("request_time"), 1, 2)
    return staged.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("client_ip").alias("distinct_clients"),
        F.sum("response_bytes").alias("total_bytes"),
    )


def top_routes_by_bytes(staged: DataFrame, k: int = 6) -> DataFrame:
    """``(rank, route, total_bytes)``: the ``k`` routes serving the most bytes
    (routes without any size are left out), ties by route ascending."""
    by_route = (
        staged.where(F.col("route").isNotNull() & F.col("response_bytes").isNotNull())
        .groupBy("route")
        .agg(F.sum("response_bytes").alias("requests"))
    )
    return ranked_table(top_k(by_route, "route", k), "route").withColumnRenamed("requests", "total_bytes")


def error_bursts(
    staged: DataFrame, window_minutes: int = 5, min_requests: int = 5, min_share: float = 0.2
) -> DataFrame:
    """Windows of ``window_minutes`` (aligned to the hour, time as written) in
    which a route had at least ``min_requests`` requests and server errors
    (5xx) made up at least ``min_share`` of them.

    Columns: ``route, window_start, window_end, requests, server_errors,
    error_share``.  Requests without a valid date and time are left out.  A
    busy route is spread over its windows, and counts are combined map-side.
    """
    stamp = written_timestamp(F.col("request_date"), F.col("request_time"))
    timed = staged.select("route", "status", stamp.alias("ts")).where(F.col("ts").isNotNull())
    windows = timed.groupBy("route", F.window("ts", f"{int(window_minutes)} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
    )
    share = F.col("server_errors").cast("double") / F.col("requests")
    return windows.where((F.col("requests") >= min_requests) & (share >= min_share)).select(
        "route",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "requests",
        "server_errors",
        share.alias("error_share"),
    )


def traffic_cube(requests: DataFrame) -> DataFrame:
    """Requests, clients and bytes by every subset of date, method and status class.

    ``grouped_by`` names the subset of a row; columns outside it are NULL.
    Requests are first counted per client and combination, so a busy client
    is one row when the eight groupings are spread out.
    """
    dimensions = ["request_date", "method", "status_class"]
    status = F.floor(F.col("status") / 100)
    status_class = F.when(status.between(2, 5), F.concat(status.cast("string"), F.lit("xx"))).otherwise("other")
    per_client = requests.groupBy("request_date", "method", status_class.alias("status_class"), "client_ip").agg(
        F.count("*").alias("requests"), F.sum("response_bytes").alias("total_bytes")
    )
    left_out = F.grouping_id()  # one bit for each column, the first one highest
    names = [F.when(left_out.bitwiseAND(4 >> i) == 0, name) for i, name in enumerate(dimensions)]
    return per_client.cube(*dimensions).agg(
        F.concat_ws(",", *names).alias("grouped_by"),
        F.sum("requests").alias("requests"),
        F.countDistinct("client_ip").alias("distinct_clients"),
        F.sum("total_bytes").alias("total_bytes"),
    ).select("grouped_by", *dimensions, "requests", "distinct_clients", "total_bytes")
