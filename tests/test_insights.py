"""Views of site use that SQL can't state, against plain computations on made-up rows."""

from __future__ import annotations

import datetime
import ipaddress
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from loglens.operators import clients, site, timeline
from loglens.plans import insights
from loglens.schema import STAGED_SCHEMA


def address(draw: random.Random) -> str | None:
    if draw.random() < 0.5:
        return ".".join(str(draw.choice([1, 2, draw.randrange(256)])) for _ in range(4))
    groups = [draw.choice(["0", "0db8", "DB8", f"{draw.randrange(9):x}"]) for _ in range(8)]
    text = ":".join(groups)
    return draw.choice([text, text.lower(), "::1.2.3.4", "2001:db8::7", "01.2.3.4", "-", None])


def plain_networks(addresses: list[str | None]) -> list[tuple]:
    least, counted = 0.01 * len(addresses), Counter()
    for text in addresses:
        try:
            counted[ipaddress.ip_address(text or "")] += 1
        except ValueError:
            continue
    own, found = Counter(counted), []
    for level in range(4):
        networks = defaultdict(list)
        for one in counted:
            networks[ipaddress.ip_network((one, ((32, 24, 16, 8), (128, 64, 48, 32))[one.version == 6][level]), strict=False)].append(one)
        for network, inside in networks.items():
            total = sum(own[a] for a in inside)
            if total >= least:
                kept = network.prefixlen // 16
                groups = [f"{int(g, 16):x}" for g in network.network_address.exploded.split(":")[:kept]] if network.version == 6 else None
                name = str(network) if groups is None else ":".join(groups) + ("::" if kept < 8 else "") + f"/{network.prefixlen}"
                found.append((name, total, sum(counted[a] for a in inside)))
                own.update({a: -own[a] for a in inside})
    return sorted(found)


def test_heavy_networks_equal_a_plain_count(spark):
    draw = random.Random(8)
    addresses = [address(draw) for _ in range(3000)]
    rows = spark.createDataFrame([(a,) for a in addresses], "client_ip string")
    assert sorted(map(tuple, clients.heavy_networks(rows).collect())) == plain_networks(addresses)
    assert clients.heavy_networks(rows.limit(0)).count() == 0


def test_similar_clients_are_exact_and_hardly_any_is_missed(spark):
    draw = random.Random(3)
    visited = {}
    for family in range(60):
        common = draw.sample(range(2000), 40)
        for member in range(6):
            visited[f"{family}.{member}"] = set(draw.sample(common, draw.randrange(6, 40))) | set(draw.sample(range(2000), draw.randrange(12)))
    rows = [(client, f"/{route}") for client, routes in visited.items() for route in routes for _ in range(draw.randrange(1, 3))]
    rows += [(None, "/1"), ("60.0", None)]
    expected = {}
    for a, b in combinations(sorted(c for c, routes in visited.items() if len(routes) >= 10), 2):
        shared = len(visited[a] & visited[b])
        if shared / len(visited[a] | visited[b]) >= 0.4:
            expected[a, b] = (shared, shared / len(visited[a] | visited[b]))
    found = clients.similar_clients(spark.createDataFrame(rows, "client_ip string, route string")).collect()
    pairs = {(r.client_a, r.client_b): (r.shared_routes, r.similarity) for r in found}
    assert len(pairs) == len(found) and pairs.items() <= expected.items()
    assert len(expected) > 150 and len(pairs) >= 0.97 * len(expected)


def test_clients_that_are_not_similar_enough_are_never_written_as_pairs(spark, monkeypatch):
    rows = [(f"c{i}", f"/{route}") for i in range(200) for route in [*range(10), *(f"{i}/{own}" for own in range(10))]]
    kept, written = clients.stored, []
    monkeypatch.setattr(clients, "stored", lambda df, name: written.append(kept(df, name)) or written[-1])
    assert clients.similar_clients(spark.createDataFrame(rows, "client_ip string, route string")).count() == 0
    assert [table.count() for table in written] == [200]


def test_page_importance_solves_the_equations(spark, tables_medium):
    found = insights.page_importance(spark, tables_medium).collect()
    requests = insights.latest_requests(spark, tables_medium, "referrer")
    viewed = requests.where(site.is_page_view()).select("referrer", "route").collect()
    links = set()
    for referrer, route in viewed:
        scheme, _, rest = (referrer or "").partition("://")
        authority = rest.split("/")[0].split("?")[0].split("#")[0]
        if scheme and authority.rpartition("@")[2].partition(":")[0].lower() == insights.SITE_HOST:
            links.add((rest[len(authority):].split("?")[0].split("#")[0] or "/", route))
    pages = sorted({page for link in links for page in link})
    place = {page: i for i, page in enumerate(pages)}
    passed_on = np.zeros((len(pages), len(pages)))
    for page, to in links:
        passed_on[place[to], place[page]] = 1
    passed_on = np.where(passed_on.sum(0) > 0, passed_on / np.maximum(passed_on.sum(0), 1), 1 / len(pages))
    exact = np.linalg.solve(np.eye(len(pages)) - 0.85 * passed_on, np.full(len(pages), 0.15 / len(pages)))
    assert {r.route: r.links_in for r in found} == {p: sum(to == p for _, to in links) for p in pages}
    assert len(pages) > 20 and {r.route: r.importance for r in found} == pytest.approx(dict(zip(pages, exact, strict=True)), rel=1e-3)


def test_no_links_give_no_pages(spark, tables_small):
    requests = insights.latest_requests(spark, tables_small, "referrer")
    assert site.page_importance(requests, "nowhere.example").count() == 0


def test_templates_merge_only_places_with_many_values(spark):
    routes = [f"/item/{i}/{part}" for i in range(31) for part in ("", "a")] + [f"/shelf/{i}" for i in range(30)] + ["/item", "x", "", "/item/{}/a"]
    routes += [f"/{'deep/' * 40}{i}/end" for i in range(31)]
    found = site.route_templates(spark.createDataFrame([(r,) for r in [*routes, "x", None]], "route string")).collect()
    expected = {"/item/{}/": (31, 31), "/item/{}/a": (32, 32), "/item": (1, 1), "x": (2, 1), "": (1, 1), f"/{'deep/' * 40}{{}}/end": (31, 31)}
    expected |= {f"/shelf/{i}": (1, 1) for i in range(30)}
    assert {r.template: (r.requests, r.routes) for r in found} == expected


def staged(spark, rows: list[tuple]):
    """Requests made up for the tests: client, status, route, date and time."""
    full = [(client, status, None, "GET", route, day, time, None) for client, status, route, day, time in rows]
    return spark.createDataFrame(full, STAGED_SCHEMA)


def test_visits_stay_open_across_midnight(spark):
    first, second = datetime.date(2026, 3, 2), datetime.date(2026, 3, 3)
    rows = [("a", 200, "/", first, "23:50:00"), ("a", 200, "/", second, "00:05:00"), ("b", 200, "/", first, "23:40:00"), ("b", 200, "/", second, "00:00:00")]
    rows += [("c", 200, "/", first, "23:59:59"), ("d", 200, "/", second, "12:00:00"), (None, 200, "/", second, "12:00:00"), ("e", 200, "/", second, "9:00:00")]
    found = timeline.peak_concurrent_visits(staged(spark, rows)).orderBy("request_date").collect()
    assert list(map(tuple, found)) == [(first, 3, "23:59:59"), (second, 2, "00:00:00")]


def test_windows_hold_their_beginning_but_not_their_end(spark):
    days = [datetime.date(2026, 3, d) for d in (2, 3)]
    rows = [("a", 404, "/x", days[0], "10:00:00"), ("a", 404, "/y", days[0], "10:00:01"), ("a", 404, "/z", days[1], "10:00:00")]
    rows += [("a", 404, "/y", days[1], "09:00:00"), ("a", 404, "/x", days[1], "10:00:00"), ("b", 404, "/x", days[0], "10:00:00"), ("b", 200, "/y", days[0], "10:00:00")]
    found = timeline.probing_clients(staged(spark, rows)).collect()
    start = datetime.datetime(2026, 3, 2, 10)
    assert list(map(tuple, found)) == [(1, "a", 3, start + datetime.timedelta(seconds=1)), (2, "b", 1, start)]
