"""Who visits, from where, and how they move: views over delivered requests.

The input of most functions is a table of split log lines with their
deliveries, of which ``latest_lines`` keeps the last version of each line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.functions.fields import written_timestamp
from loglens.operators.delivery import LINE_KEY
from loglens.operators.metrics import count_by, ranked_table, top_k

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"(?:{_OCTET}\.){{3}}{_OCTET}"
_GROUPS = "[0-9a-f]{1,4}(?::[0-9a-f]{1,4})*"


def latest_lines(delivered: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The line key and ``columns`` of each delivered line, once, as its last
    delivery has them."""
    last = F.max_by(F.struct(*columns), "delivery_id").alias("last")
    return delivered.groupBy(*LINE_KEY).agg(last).select(*LINE_KEY, "last.*")


def referrer_host(referrer: Column) -> Column:
    """The host that a referrer names, in lower case, without user and port;
    NULL when it has no scheme or no host."""
    authority = F.regexp_extract(referrer, r"^[A-Za-z0-9+.-]+://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, r"(?s)^.*@", ""), r":[0-9]*\z", "")
    return F.lower(F.nullif(host, F.lit("")))


def top_referrers(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts that refer the most requests, ties by host: ``rank, host, requests``."""
    hosts = lines.select(referrer_host(F.col("referrer")).alias("host")).where("host IS NOT NULL")
    return ranked_table(top_k(count_by(hosts, "host"), "host", k), "host")


def user_agent_family(user_agent: Column) -> Column:
    """``none``, ``bot``, ``browser``, ``tool`` or ``other``; a bot that also
    calls itself a browser is a bot."""
    name = F.lower(user_agent)

    def starts(*words: str) -> Column:
        return name.rlike(f"^(?:{'|'.join(words)})")

    return (
        F.when(name.isNull() | (name == "-"), "none")
        .when(name.rlike("bot|crawl|spider"), "bot")
        .when(starts("mozilla/", "opera/"), "browser")
        .when(starts("curl", "wget", "httpie"), "tool")
        .otherwise("other")
    )


def user_agent_families(lines: DataFrame) -> DataFrame:
    """Requests per family of user agent."""
    return lines.groupBy(user_agent_family(F.col("user_agent")).alias("family")).agg(F.count("*").alias("requests"))


def address_parts(address: Column) -> Column:
    """The four numbers of an IPv4 address, or the eight groups of an IPv6
    address in lower-case hexadecimal without leading zeros, the same for all
    its spellings; NULL for any other text."""
    # An IPv4 address at the end stands for the last two groups.
    text = F.lower(address)
    ending = F.split(F.regexp_extract(text, rf"(?<=:)({_IPV4})\z", 1), r"\.")
    number = lambda i: F.get(ending, i).try_cast("int")
    pair = lambda i: F.lower(F.hex(number(i) * 256 + number(i + 1)))
    written = F.when(F.size(ending) == 4, F.concat(F.regexp_replace(text, rf"(?<=:){_IPV4}\z", ""), pair(0), F.lit(":"), pair(2))).otherwise(text)

    def groups(text: Column) -> Column:
        return F.filter(F.split(text, ":"), lambda g: g != "")

    shortened = written.contains("::")
    missing = 8 - F.size(groups(written))
    legal = written.rlike(rf"^(?:{_GROUPS})?(?:::(?:{_GROUPS})?)?\z") & F.when(shortened, missing >= 1).otherwise(missing == 0)
    before = groups(F.substring_index(written, "::", 1))
    after = F.when(shortened, groups(F.substring_index(written, "::", -1))).otherwise(F.array().cast("array<string>"))
    every = F.concat(before, F.array_repeat(F.lit("0"), F.greatest(missing, F.lit(0))), after)
    return F.when(address.rlike(rf"^{_IPV4}\z"), F.split(address, r"\.")).when(
        legal, F.transform(every, lambda g: F.regexp_replace(g, "^0+(?=.)", ""))
    )


def client_network(address: Column) -> Column:
    """The network of a client address: an IPv4 address with its last number
    set to 0, or the first three groups of an IPv6 address; NULL for any other text."""
    parts = address_parts(address)
    first = F.slice(parts, 1, 3)
    return F.when(F.size(parts) == 4, F.concat(F.array_join(first, "."), F.lit(".0"))).when(
        F.size(parts) == 8, F.concat(F.array_join(first, ":"), F.lit("::"))
    )


def anonymize(requests: DataFrame) -> DataFrame:
    """Requests that are safe to share: clients as networks, without weekday.

    Lines without a client address, a date or a status are left out: they are
    shifted or junk, and any of their fields may hold personal text.
    """
    shared = requests.where("request_date IS NOT NULL AND status IS NOT NULL").select(
        client_network(F.col("client_ip")).alias("client_network"),
        "request_date", "request_time", "method", "route", "status", "response_bytes",
    )
    return shared.where("client_network IS NOT NULL")


def broken_links(requests: DataFrame) -> DataFrame:
    """Each missing page and the page that links to it, with requests, distinct
    clients and the last date.  ``requests`` needs a ``referrer`` column."""
    broken = requests.where("status = 404 AND route IS NOT NULL AND referrer != '-'")
    return broken.groupBy("route", "referrer").agg(
        F.count("*").alias("requests"),
        F.countDistinct("client_ip").alias("clients"),
        F.max("request_date").alias("last_date"),
    )


def written_second() -> Column:
    """A request's date and time as written, in seconds since 1970; NULL when
    either is missing or not valid."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", epoch, written_timestamp(F.col("request_date"), F.col("request_time")))


def is_page_view() -> Column:
    """Whether a request shows a page to a client at a known time: method GET,
    status 200 or 304, and a route that names no static file."""
    shown = (F.col("method") == "GET") & F.col("status").isin(200, 304) & ~F.substring_index("route", "/", -1).contains(".")
    return F.col("client_ip").isNotNull() & shown & written_second().isNotNull()


def page_transitions(requests: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 300) -> DataFrame:
    """How often, and by how many clients, one page was viewed after another.

    Two consecutive page views of a client at most ``gap_seconds`` apart are a
    transition.  ``requests`` needs the line key, which orders views of the
    same second.

    A busy client's views are not ordered in one task: neighbours are found
    within short time buckets, and then between the last view of a bucket and
    the first one of the client's next bucket.
    """
    views = (
        requests.where(is_page_view())
        .select("client_ip", F.struct(written_second().alias("second"), *LINE_KEY, "route").alias("view"))
        .withColumn("bucket", F.floor(F.col("view.second") / F.lit(bucket_seconds)))
    )
    in_bucket = Window.partitionBy("client_ip", "bucket").orderBy("view")
    within = views.select("client_ip", F.lag("view").over(in_bucket).alias("left"), F.col("view").alias("entered"))
    ends = views.groupBy("client_ip", "bucket").agg(F.min("view").alias("first"), F.max("view").alias("last"))
    by_client = Window.partitionBy("client_ip").orderBy("bucket")
    between = ends.select("client_ip", F.lag("last").over(by_client).alias("left"), F.col("first").alias("entered"))
    followed = within.unionByName(between).where(F.col("entered.second") - F.col("left.second") <= gap_seconds)
    return followed.groupBy(F.col("left.route").alias("from_route"), F.col("entered.route").alias("to_route")).agg(
        F.count("*").alias("transitions"), F.countDistinct("client_ip").alias("clients")
    )


def browser_visits(requests: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 300) -> DataFrame:
    """The visits that people make with browsers: ``client_ip, user_agent,
    landing_page, page_views``, one row each.

    A visitor is a client address with a user agent.  A page view more than
    ``gap_seconds`` after the visitor's previous one begins a new visit.
    ``requests`` needs the line key, which orders views of the same second, and
    ``user_agent``.

    Views are first gathered by visitor and short time bucket.  A bucket is no
    longer than the gap, so its views belong to one visit, and only one row for
    each bucket is put in order with the visitor's others.
    """
    if bucket_seconds > gap_seconds:
        raise ValueError("buckets must not be longer than the gap between visits")
    visitor = ["client_ip", "user_agent"]
    browsing = requests.where(is_page_view() & (user_agent_family(F.col("user_agent")) == "browser"))
    views = browsing.select(*visitor, F.struct(written_second().alias("second"), *LINE_KEY, "route").alias("view"))
    buckets = views.groupBy(*visitor, F.floor(F.col("view.second") / F.lit(bucket_seconds)).alias("bucket")).agg(
        F.min("view").alias("first"), F.max("view.second").alias("last_second"), F.count("*").alias("page_views")
    )
    in_order = Window.partitionBy(*visitor).orderBy("bucket")
    before = F.lag("last_second").over(in_order)
    begins = F.when(before.isNull() | (F.col("first.second") - before > gap_seconds), 1).otherwise(0)
    numbered = buckets.withColumn("begins", begins).withColumn("visit", F.sum("begins").over(in_order))
    visits = numbered.groupBy(*visitor, "visit").agg(F.min("first").alias("first"), F.sum("page_views").alias("page_views"))
    return visits.select(*visitor, F.col("first.route").alias("landing_page"), "page_views")


def landing_pages(visits: DataFrame) -> DataFrame:
    """For each page on which visits begin: visits, those without a second page
    view, distinct visitors and the mean number of page views."""
    return visits.groupBy("landing_page").agg(
        F.count("*").alias("visits"),
        F.count_if(F.col("page_views") == 1).alias("single_page_visits"),
        F.countDistinct("client_ip", "user_agent").alias("visitors"),
        F.avg("page_views").alias("pages_per_visit"),
    )


def weekly_retention(requests: DataFrame) -> DataFrame:
    """Clients that come back, by the week of their first request (named by its
    Sunday) and the weeks since then, with their share of all who came that week."""
    week = F.date_sub("request_date", F.dayofweek("request_date") - 1)
    active = requests.where("client_ip IS NOT NULL AND request_date IS NOT NULL").select("client_ip", week.alias("week"))
    weeks = active.groupBy("client_ip").agg(F.min("week").alias("first_week"), F.collect_set("week").alias("weeks"))
    later = weeks.select("first_week", F.explode("weeks").alias("week")).select(
        "first_week", (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later")
    )
    clients = later.groupBy("first_week", "weeks_later").agg(F.count("*").alias("clients"))
    all_clients = F.max("clients").over(Window.partitionBy("first_week"))  # nobody misses week 0
    return clients.select("first_week", "weeks_later", "clients", (F.col("clients") / all_clients).alias("share"))
