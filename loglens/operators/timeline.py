"""What happens when: open visits, unusual hours, and bursts of missing pages.

Running totals over a long time line are taken in two steps, inside short
stretches of time and over the stretches, so that no task has to walk through
all moments of a table or of a busy client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.operators.audience import written_second
from loglens.operators.sessions import client_sessions

_DAY = 86_400


def running_totals(changes: DataFrame, keys: list[str], stretch: int = _DAY) -> DataFrame:
    """(``keys``, ``at``, ``total``, ``asked``): the sum of all changes of a key
    up to each moment, that moment included.

    ``changes`` has ``keys``, ``at`` in whole seconds, ``change``, and
    ``asked``, whether the total of that moment is needed.  Only those come back.
    """
    moments = changes.groupBy(*keys, "at").agg(F.sum("change").alias("change"), F.max("asked").alias("asked"))
    moments = moments.withColumn("stretch", F.floor(F.col("at") / F.lit(stretch)))
    inside = Window.partitionBy(*keys, "stretch").orderBy("at")
    everything_before = Window.partitionBy(*keys).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = moments.groupBy(*keys, "stretch").agg(F.sum("change").alias("change"))
    carried = stretches.select(*keys, "stretch", F.coalesce(F.sum("change").over(everything_before), F.lit(0)).alias("carried"))
    return (
        moments.withColumn("inside", F.sum("change").over(inside)).where("asked")
        .join(carried, [*keys, "stretch"])
        .select(*keys, "at", (F.col("inside") + F.col("carried")).alias("total"))
    )


def peak_concurrent_visits(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """For each date with requests the largest number of visits open in one
    second, and the first such second.

    A visit is open from its first to its last request, both included, also
    across midnight; a client's next visit begins after more than
    ``gap_seconds`` without requests.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    second = lambda moment: F.timestamp_diff("SECOND", epoch, F.col(moment))
    visits = client_sessions(requests, gap_seconds)
    changes = visits.select(
        F.inline(F.array(
            F.struct(second("started_at").alias("at"), F.lit(1).alias("change"), F.lit(True).alias("asked")),
            F.struct((second("ended_at") + 1).alias("at"), F.lit(-1).alias("change"), F.lit(False).alias("asked")),
        ))
    )
    # Visits that are still open at midnight may be a date's largest number.
    dates = requests.where(F.col("client_ip").isNotNull()).select(F.floor(written_second() / _DAY).alias("day")).where("day IS NOT NULL").distinct()
    midnights = dates.select((F.col("day") * _DAY).alias("at"), F.lit(0).alias("change"), F.lit(True).alias("asked"))
    totals = running_totals(changes.unionByName(midnights).withColumn("line", F.lit(0)), ["line"])
    peaks = totals.groupBy(F.floor(F.col("at") / _DAY).cast("int").alias("day")).agg(F.max(F.struct("total", (-F.col("at")).alias("before"))).alias("peak"))
    clock = F.pmod(-F.col("peak.before"), F.lit(_DAY))
    parts = [F.lpad(part.cast("string"), 2, "0") for part in (F.floor(clock / 3600), F.floor(clock / 60) % 60, clock % 60)]
    return peaks.select(
        F.date_from_unix_date("day").alias("request_date"), F.col("peak.total").alias("peak_visits"), F.concat_ws(":", *parts).alias("peak_time")
    )


def probing_clients(requests: DataFrame, k: int = 10, hours: int = 24) -> DataFrame:
    """The ``k`` clients that asked for the most different missing routes
    within ``hours``, from which request on, and how many they were.

    A request for a missing route counts for all windows that begin after the
    client's request before it for the same route, and hold it.  So each route
    counts once in a window, and a running total over the beginnings of these
    stretches, less their ends, is the number of routes of every window.
    """
    length = hours * 3600
    missing = requests.where("status = 404 AND client_ip IS NOT NULL AND route IS NOT NULL")
    asked = missing.select("client_ip", "route", written_second().alias("second")).where("second IS NOT NULL").distinct()
    before = F.lag("second").over(Window.partitionBy("client_ip", "route").orderBy("second"))
    counted_from = F.greatest(before + 1, F.col("second") - length + 1)  # greatest() leaves out NULL
    changes = asked.select("client_ip", "second", counted_from.alias("from")).select(
        "client_ip",
        F.inline(F.array(
            F.struct(F.col("from").alias("at"), F.lit(1).alias("change"), F.lit(False).alias("asked")),
            F.struct(F.col("second").alias("at"), F.lit(0).alias("change"), F.lit(True).alias("asked")),
            F.struct((F.col("second") + 1).alias("at"), F.lit(-1).alias("change"), F.lit(False).alias("asked")),
        )),
    )
    largest = running_totals(changes, ["client_ip"]).groupBy("client_ip").agg(F.max(F.struct("total", (-F.col("at")).alias("before"))).alias("most"))
    first = largest.orderBy(F.desc("most.total"), "client_ip").limit(k)
    order = Window.orderBy(F.desc("most.total"), "client_ip")  # over k rows
    start = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, -most.before)")
    return first.select(F.row_number().over(order).alias("rank"), "client_ip", F.col("most.total").alias("missing_routes"), start.alias("window_start"))


def unusual_hours(requests: DataFrame, times: float = 5) -> DataFrame:
    """Hours whose number of requests is further from the usual number of that
    hour of the week than ``times`` the typical deviation of all hours.

    Dates with any request have all their 24 hours; the usual number and the
    typical deviation are medians.
    """
    hour_of = F.floor(written_second() / 3600)
    counted = requests.groupBy(hour_of.alias("hour_number")).agg(F.count("*").alias("requests")).where("hour_number IS NOT NULL")
    dates = counted.select(F.floor(F.col("hour_number") / 24).alias("day")).distinct()
    hours = dates.select("day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")).withColumn("hour_number", F.col("day") * 24 + F.col("hour"))
    every = hours.join(counted, "hour_number", "left").select("day", "hour", F.coalesce("requests", F.lit(0)).alias("requests"))
    same_hour = Window.partitionBy(F.pmod("day", F.lit(7)), "hour")
    usual = every.withColumn("usual", F.median("requests").over(same_hour)).withColumn("deviation", F.col("requests") - F.col("usual"))
    typical = usual.agg(F.median(F.abs("deviation")).alias("typical"))
    return usual.join(F.broadcast(typical), F.abs("deviation") > times * F.col("typical")).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("request_date"), "hour", "requests", "usual", "deviation"
    )
