"""How a site is used: kinds of pages, pages that lead to errors, and where links lead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.operators.audience import is_page_view, referrer_host, written_second
from loglens.operators.delivery import LINE_KEY
from loglens.plans.workspace import stored

_VARIABLE = "{}"


def route_templates(requests: DataFrame, most_values: int = 30) -> DataFrame:
    """Requests and distinct routes per kind of page: ``template, requests, routes``.

    A route's segments are looked at from the left.  Where routes that are
    alike so far go on with more than ``most_values`` different segments, these
    are values such as item numbers, and ``{}`` takes their place.

    The routes that are alike so far form a group.  A group of no more than
    ``most_values`` routes can't have more segments at any place, so its routes
    are finished; a step passes over all segments that a whole group shares.
    So there are as many steps as places where large groups branch, however
    long the routes are.
    """
    counted = requests.where("route IS NOT NULL").groupBy("route").agg(F.count("*").alias("requests"))
    open_routes = stored(counted.select(F.array().cast("array<string>").alias("made"), F.split("route", "/", -1).alias("rest"), "requests"), "routes")
    finished = None
    while True:
        groups = open_routes.groupBy("made").agg(F.count("*").alias("routes"), F.min("rest").alias("least"), F.max("rest").alias("most"))
        # All members of a sorted group share what its first and last member share.
        equal = F.zip_with("least", "most", lambda a, b: F.coalesce(a == b, F.lit(False)))
        first_change = F.array_position(equal, F.lit(False)).cast("int")
        shared = F.when(first_change > 0, first_change - 1).otherwise(F.least(F.size("least"), F.size("most")))
        sized = open_routes.join(groups.select("made", "routes", shared.alias("shared")), "made")
        done = (F.col("routes") <= most_values) | (F.size("rest") == F.col("shared"))
        marked = stored(sized.withColumn("done", done), "marked_routes")

        whole = marked.where("done").select(F.concat("made", "rest").alias("parts"), "requests")
        finished = whole if finished is None else finished.unionByName(whole)
        left = marked.where("NOT done").withColumn("segment", F.get("rest", F.col("shared")))
        if left.isEmpty():
            break
        branches = left.groupBy("made").agg(F.countDistinct("segment").alias("segments"))
        part = F.when(F.col("segments") > most_values, _VARIABLE).otherwise(F.col("segment"))
        so_far = F.concat("made", F.slice("rest", F.lit(1), F.col("shared")), F.array(part))
        rest = F.slice("rest", F.col("shared") + 2, F.size("rest"))
        open_routes = stored(left.join(branches, "made").select(so_far.alias("made"), rest.alias("rest"), "requests"), "routes")
    return finished.groupBy(F.array_join("parts", "/").alias("template")).agg(F.sum("requests").alias("requests"), F.count("*").alias("routes"))


def last_page_before_error(requests: DataFrame, status: int = 400, bucket_seconds: int = 300) -> DataFrame:
    """For each request with the error ``status`` the page that its client
    viewed last before it, and how many seconds before.

    ``requests`` needs the line key, which orders requests of the same second.
    Both are NULL where there is no such page, or no valid time.  A busy
    client's requests are spread over short time buckets; what it viewed last
    before each bucket is carried over from bucket to bucket.
    """
    moment = F.struct(F.col("second"), *LINE_KEY)
    viewed = F.when(F.col("is_view"), F.struct("second", *LINE_KEY, "route"))
    wanted = requests.where("client_ip IS NOT NULL").select(
        *LINE_KEY, "client_ip", "route", written_second().alias("second"),
        F.coalesce(F.col("status") == status, F.lit(False)).alias("is_error"), F.coalesce(is_page_view(), F.lit(False)).alias("is_view"),
    ).where("is_error OR is_view")
    timed = wanted.where("second IS NOT NULL").withColumn("bucket", F.floor(F.col("second") / F.lit(bucket_seconds))).withColumn("viewed", viewed)

    before = Window.partitionBy("client_ip", "bucket").orderBy(moment).rowsBetween(Window.unboundedPreceding, -1)
    inside = timed.withColumn("last", F.last("viewed", ignorenulls=True).over(before)).where("is_error")
    buckets = timed.groupBy("client_ip", "bucket").agg(F.max("viewed").alias("viewed"))
    earlier = Window.partitionBy("client_ip").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select("client_ip", "bucket", F.last("viewed", ignorenulls=True).over(earlier).alias("carried"))
    found = inside.join(carried, ["client_ip", "bucket"]).withColumn("page", F.coalesce("last", "carried"))
    errors = found.select(*LINE_KEY, "client_ip", "route", F.col("page.route").alias("last_page"), (F.col("second") - F.col("page.second")).alias("seconds_before"))
    untimed = wanted.where("is_error AND second IS NULL")
    return errors.unionByName(untimed.select(*LINE_KEY, "client_ip", "route"), allowMissingColumns=True)


def referrer_path(referrer: Column) -> Column:
    """The path that a referrer names: after host and port, up to ``?`` or ``#``; ``/`` if empty."""
    path = F.regexp_extract(referrer, r"^[A-Za-z0-9+.-]+://[^/?#]*([^?#]*)", 1)
    return F.when(path == "", "/").otherwise(path)


def page_importance(requests: DataFrame, host: str, followed: float = 0.85, tolerance: float = 2e-5, steps_at_once: int = 5) -> DataFrame:
    """How important each page is by the links between the pages of ``host``:
    ``route, links_in, importance``.

    A visitor follows a link of the current page with the chance ``followed``,
    or goes to any page; importance is the share of time spent on a page.  From
    a page without links out the visitor goes to any page.  That spreads
    evenly, like the visits that follow no link, so it is left out while
    importance is passed on along the links, and made up for by dividing by the
    sum at the end.

    Importance is passed on until no page changes by more than ``tolerance`` of
    its value.  ``requests`` needs a ``referrer`` column.
    """
    viewed = requests.where(is_page_view() & (referrer_host(F.col("referrer")) == host))
    links = viewed.select(referrer_path(F.col("referrer")).alias("page"), F.col("route").alias("to")).distinct()
    links = stored(links.withColumn("share", followed / F.count("*").over(Window.partitionBy("page"))), "page_links")
    pages = stored(links.select("page").union(links.select("to")).distinct(), "pages")

    start = pages.withColumn("value", F.lit(1.0))
    values = start
    while True:
        for _ in range(steps_at_once):
            before = values
            passed_on = links.join(values, "page").select(F.col("to").alias("page"), (F.col("share") * F.col("value")).alias("value"))
            values = passed_on.unionByName(start).groupBy("page").agg(F.sum("value").alias("value"))
        both = stored(values.join(before.withColumnRenamed("value", "earlier"), "page"), "page_values")
        change = both.agg(F.max(F.abs(F.col("value") - F.col("earlier")) / F.col("value"))).first()[0]
        values = both.select("page", "value")
        if change is None or change <= tolerance:
            break
    total = values.agg(F.sum("value")).first()[0]
    links_in = links.groupBy(F.col("to").alias("page")).agg(F.count("*").alias("links_in"))
    return values.join(links_in, "page", "left").select(
        F.col("page").alias("route"), F.coalesce("links_in", F.lit(0)).alias("links_in"), (F.col("value") / F.lit(total)).alias("importance")
    )
