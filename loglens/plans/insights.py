"""Named queries about how a site is used and what goes wrong on it.

Like ``queries``, each function takes ``(spark, tables_dir)``; a ``*_SQL``
constant beside it states the result for DuckDB where plain SQL can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import audience, clients, metrics, site, timeline
from loglens.plans import workspace
from loglens.plans.queries import LATEST_REQUESTS_SQL, latest_requests, table

#: The host whose own links ``page_importance`` follows.
SITE_HOST = "www.shop.example.com"

_TIMED = (
    "(SELECT *, request_date + CAST(request_time AS TIME) AS asked_at FROM {source} WHERE request_date IS NOT NULL "
    "AND regexp_full_match(request_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))"
)
_TIMED_REQUESTS = _TIMED.format(source="staged_requests")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "staged_requests")


def traffic_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, clients and bytes by date, method and status class, with all subtotals."""
    return metrics.traffic_cube(_requests(spark, tables_dir))


TRAFFIC_CUBE_SQL = """
WITH classed AS (
    SELECT *, CASE WHEN status BETWEEN 200 AND 599 THEN (status // 100) || 'xx' ELSE 'other' END AS status_class FROM staged_requests)
SELECT concat_ws(',', CASE WHEN grouping(request_date) = 0 THEN 'request_date' END, CASE WHEN grouping(method) = 0 THEN 'method' END,
                 CASE WHEN grouping(status_class) = 0 THEN 'status_class' END) AS grouped_by,
       request_date, method, status_class, count(*) AS requests, count(DISTINCT client_ip) AS distinct_clients,
       CAST(sum(response_bytes) AS BIGINT) AS total_bytes
FROM classed GROUP BY CUBE (request_date, method, status_class)
"""


def unusual_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours with far more or fewer requests than usual for that hour of the week."""
    return timeline.unusual_hours(_requests(spark, tables_dir))


UNUSUAL_HOURS_SQL = """
WITH counted AS (SELECT request_date, CAST(hour(asked_at) AS INTEGER) AS hour, count(*) AS requests FROM """ + _TIMED_REQUESTS + """ GROUP BY ALL),
every AS (
    SELECT d.request_date, h.hour, coalesce(c.requests, 0) AS requests
    FROM (SELECT DISTINCT request_date FROM counted) d CROSS JOIN (SELECT CAST(range AS INTEGER) AS hour FROM range(24)) h
    LEFT JOIN counted c ON c.request_date = d.request_date AND c.hour = h.hour),
compared AS (SELECT *, median(requests) OVER (PARTITION BY dayofweek(request_date), hour) AS usual FROM every)
SELECT request_date, hour, requests, usual, requests - usual AS deviation FROM compared
WHERE abs(requests - usual) > 5 * (SELECT median(abs(requests - usual)) FROM compared)
"""


def peak_concurrent_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest number of visits open at the same time on each day, and when."""
    return timeline.peak_concurrent_visits(_requests(spark, tables_dir))


PEAK_CONCURRENT_VISITS_SQL = """
WITH timed AS (SELECT DISTINCT client_ip, request_date, asked_at FROM """ + _TIMED_REQUESTS + """ WHERE client_ip IS NOT NULL),
marked AS (
    SELECT *, coalesce(asked_at - lag(asked_at) OVER (PARTITION BY client_ip ORDER BY asked_at) > INTERVAL 30 MINUTE, true) AS opens FROM timed),
numbered AS (SELECT *, count_if(opens) OVER (PARTITION BY client_ip ORDER BY asked_at) AS visit FROM marked),
visits AS (SELECT client_ip, visit, min(asked_at) AS begun, max(asked_at) AS ended FROM numbered GROUP BY client_ip, visit),
moments AS (SELECT begun AS moment FROM visits UNION SELECT CAST(request_date AS TIMESTAMP) FROM timed),
open_visits AS (SELECT moment, count(*) AS visits FROM moments JOIN visits ON moment BETWEEN begun AND ended GROUP BY moment)
SELECT CAST(moment AS DATE) AS request_date, visits AS peak_visits, strftime(moment, '%H:%M:%S') AS peak_time FROM open_visits
WHERE CAST(moment AS DATE) IN (SELECT request_date FROM timed)
QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY visits DESC, moment) = 1
"""


def probing_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clients that asked for the most different missing routes within a day."""
    return timeline.probing_clients(_requests(spark, tables_dir))


PROBING_CLIENTS_SQL = """
WITH missing AS (
    SELECT DISTINCT client_ip, route, asked_at FROM """ + _TIMED_REQUESTS + """
    WHERE status = 404 AND client_ip IS NOT NULL AND route IS NOT NULL),
windows AS (
    SELECT a.client_ip, a.asked_at, count(DISTINCT b.route) AS routes
    FROM (SELECT DISTINCT client_ip, asked_at FROM missing) a JOIN missing b
      ON a.client_ip = b.client_ip AND b.asked_at >= a.asked_at AND b.asked_at < a.asked_at + INTERVAL 24 HOUR
    GROUP BY a.client_ip, a.asked_at),
best AS (SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY client_ip ORDER BY routes DESC, asked_at) = 1)
SELECT CAST(row_number() OVER (ORDER BY routes DESC, client_ip) AS INTEGER) AS rank, client_ip, routes AS missing_routes, asked_at AS window_start
FROM best QUALIFY rank <= 10
"""


def route_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per kind of page, with variable parts of routes merged."""
    return site.route_templates(_requests(spark, tables_dir))


ROUTE_TEMPLATES_SQL = """
WITH RECURSIVE steps AS (
    SELECT string_split(route, '/') AS parts, CAST([] AS VARCHAR[]) AS made, count(*) AS requests
    FROM staged_requests WHERE route IS NOT NULL GROUP BY route
    UNION ALL
    SELECT parts, list_append(made, CASE WHEN count(DISTINCT parts[len(made) + 1]) OVER (PARTITION BY made) > 30
                                         THEN '{}' ELSE parts[len(made) + 1] END), requests
    FROM steps WHERE len(made) < len(parts))
SELECT array_to_string(made, '/') AS template, CAST(sum(requests) AS BIGINT) AS requests, count(*) AS routes
FROM steps WHERE len(made) = len(parts) GROUP BY made
"""


def last_page_before_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each bad request the page its client viewed last before it."""
    return site.last_page_before_error(latest_requests(spark, tables_dir, "file_name", "line_no"))


LAST_PAGE_BEFORE_ERROR_SQL = """
WITH lines AS (SELECT * FROM """ + LATEST_REQUESTS_SQL + """ WHERE client_ip IS NOT NULL),
timed AS (SELECT *, epoch(asked_at) AS second FROM """ + _TIMED.format(source="lines") + """),
views AS (
    SELECT * FROM timed WHERE method = 'GET' AND status IN (200, 304) AND NOT contains(string_split(route, '/')[-1], '.')),
found AS (
    SELECT e.file_name, e.line_no, v.route AS last_page, CAST(e.second - v.second AS BIGINT) AS seconds_before
    FROM timed e JOIN views v ON e.client_ip = v.client_ip
     AND (v.second, v.file_name, v.line_no) < (e.second, e.file_name, e.line_no)
    WHERE e.status = 400
    QUALIFY row_number() OVER (PARTITION BY e.file_name, e.line_no ORDER BY v.second DESC, v.file_name DESC, v.line_no DESC) = 1)
SELECT file_name, line_no, client_ip, route, last_page, seconds_before
FROM lines LEFT JOIN found USING (file_name, line_no) WHERE status = 400
"""


def landing_page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages on which people's visits begin, and how many see no second page.

    The table of visits is written first, so that other reports can use it."""
    requests = latest_requests(spark, tables_dir, "file_name", "line_no", "user_agent")
    return audience.landing_pages(workspace.stored(audience.browser_visits(requests), "browser-visits"))


LANDING_PAGE_REPORT_SQL = """
WITH lines AS (SELECT * FROM """ + LATEST_REQUESTS_SQL + """ WHERE client_ip IS NOT NULL),
views AS (
    SELECT * FROM """ + _TIMED.format(source="lines") + """
    WHERE method = 'GET' AND status IN (200, 304) AND NOT contains(string_split(route, '/')[-1], '.')
      AND (user_agent ILIKE 'mozilla/%' OR user_agent ILIKE 'opera/%')
      AND NOT regexp_matches(lower(user_agent), 'bot|crawl|spider')),
marked AS (
    SELECT *, coalesce(asked_at - lag(asked_at) OVER w > INTERVAL 30 MINUTE, true) AS begins
    FROM views WINDOW w AS (PARTITION BY client_ip, user_agent ORDER BY asked_at, file_name, line_no)),
numbered AS (
    SELECT *, count_if(begins) OVER (PARTITION BY client_ip, user_agent ORDER BY asked_at, file_name, line_no) AS visit FROM marked),
visits AS (
    SELECT client_ip, user_agent, max(route) FILTER (begins) AS landing_page, count(*) AS page_views
    FROM numbered GROUP BY client_ip, user_agent, visit)
SELECT landing_page, count(*) AS visits, count_if(page_views = 1) AS single_page_visits,
       count(DISTINCT (client_ip, user_agent)) AS visitors, avg(page_views) AS pages_per_visit
FROM visits GROUP BY landing_page
"""


def page_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site's pages by how its own links lead to them."""
    return site.page_importance(latest_requests(spark, tables_dir, "referrer"), SITE_HOST)


def heavy_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address ranges that send much traffic beyond that of busy ranges inside them."""
    return clients.heavy_networks(_requests(spark, tables_dir))


def similar_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of clients that request much the same routes."""
    return clients.similar_clients(_requests(spark, tables_dir))
