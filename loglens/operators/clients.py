"""Where traffic comes from: busy networks, and clients that act alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.audience import address_parts
from loglens.plans.workspace import stored

#: Address parts within a network, from small networks to large ones: numbers
#: of an IPv4 address (/32, /24, /16, /8), groups of an IPv6 address (/128, /64, /48, /32).
IPV4_PARTS, IPV6_PARTS = (4, 3, 2, 1), (8, 4, 3, 2)

_BANDS, _ROWS = 64, 3  # clients alike by 0.4 meet in some band with a chance of 98.5 %


def _network_name(parts: Column, is_v4: Column) -> Column:
    size = F.size(parts)
    v4 = F.concat(F.array_join(F.concat(parts, F.array_repeat(F.lit("0"), 4 - size)), "."), F.lit("/"), (size * 8).cast("string"))
    v6 = F.concat(F.array_join(parts, ":"), F.when(size < 8, "::").otherwise(""), F.lit("/"), (size * 16).cast("string"))
    return F.when(is_v4, v4).otherwise(v6)


def heavy_networks(requests: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Networks that send at least ``least_share`` of all requests on their own:
    ``network, own_requests, requests``.

    A network's own requests are those that lie in no heavy network inside it.
    Each size of network is summed up from the one below, which passes on only
    what it does not account for itself.
    """
    least = least_share * requests.count()
    known = requests.groupBy("client_ip").agg(F.count("*").alias("requests")).withColumn("parts", address_parts(F.col("client_ip")))
    is_v4 = F.col("is_v4")
    level = known.where("parts IS NOT NULL").select((F.size("parts") == 4).alias("is_v4"), "parts", F.col("requests").alias("own_requests"), "requests")
    heavy = None
    for v4_parts, v6_parts in zip(IPV4_PARTS, IPV6_PARTS, strict=True):
        network = F.slice("parts", F.lit(1), F.when(is_v4, v4_parts).otherwise(v6_parts))
        level = stored(
            level.groupBy("is_v4", network.alias("parts")).agg(F.sum("own_requests").alias("own_requests"), F.sum("requests").alias("requests")), "networks"
        )
        is_heavy = F.col("own_requests") >= least
        found = level.where(is_heavy).select(_network_name(F.col("parts"), is_v4).alias("network"), "own_requests", "requests")
        heavy = found if heavy is None else heavy.unionByName(found)
        level = level.withColumn("own_requests", F.when(is_heavy, 0).otherwise(F.col("own_requests")))
    return heavy


def similar_clients(requests: DataFrame, least_similarity: float = 0.4, least_routes: int = 10) -> DataFrame:
    """Pairs of clients that request much the same routes:
    ``client_a, client_b, shared_routes, similarity``.

    Similarity is the share of common routes among all routes of both; clients
    with fewer than ``least_routes`` are left out.  A client's signature holds,
    for each of many ways to order all routes, the first one that it requests;
    two signatures agree as often as the clients are similar.  Clients whose
    signatures agree in some band of places are compared exactly where they
    meet, so only similar pairs leave the join.  At most a few in a hundred
    pairs at the very limit are missed; no other pair appears.
    """
    visited = requests.where("client_ip IS NOT NULL AND route IS NOT NULL")
    sets = visited.groupBy("client_ip").agg(F.collect_set(F.xxhash64("route")).alias("routes")).where(F.size("routes") >= least_routes)
    first = lambda way: F.array_min(F.transform("routes", lambda route: F.xxhash64(route, way)))
    bands = F.transform(F.sequence(F.lit(0), F.lit(_BANDS - 1)), lambda b: F.xxhash64(b, *(first(b * _ROWS + row) for row in range(_ROWS))))
    marks = F.expr("aggregate(routes, 0L, (marks, route) -> marks | shiftleft(1L, CAST(pmod(route, 64) AS INT)))")
    listed = stored(sets.select("client_ip", "routes", marks.alias("marks"), bands.alias("bands")), "route_sets").select("client_ip", "routes", "marks", F.explode("bands").alias("band"))
    a, b = (listed.select("band", *(F.col(c).alias(f"{c}_{side}") for c in ("client_ip", "routes", "marks"))) for side in "ab")
    of_a, of_b = F.size("routes_a"), F.size("routes_b")
    # Similar clients share at least so many routes; each mark that only one of them has stands for a route that they don't.
    needed = (of_a + of_b) * (least_similarity / (1 + least_similarity)) - 1e-6
    possible = [size - F.bit_count(F.col(own).bitwiseAND(F.bitwise_not(other))) >= needed for size, own, other in ((of_a, "marks_a", "marks_b"), (of_b, "marks_b", "marks_a"))]
    shared = F.size(F.array_intersect("routes_a", "routes_b"))
    # The files look small enough to send to every task, but each set is listed once a band.
    meeting = a.join(b.hint("merge"), "band").where(F.col("client_ip_a") < F.col("client_ip_b")).where(possible[0] & possible[1] & (shared >= needed))
    pairs = meeting.select(
        F.col("client_ip_a").alias("client_a"), F.col("client_ip_b").alias("client_b"),
        shared.cast("bigint").alias("shared_routes"), (shared / (of_a + of_b - shared)).alias("similarity"),
    )
    return pairs.where(F.col("similarity") >= least_similarity).distinct()
