"""DuckDB reference queries that compute the weblog jobs' expected results from the input tables."""

from tallymill.functions.expected_sql import (
    split_fields_sql,
    percent_sql,
    parse_integer_sql,
)

_URL_LINES_SQL = f"""
SELECT *, f[13] AS url, string_split(split_part(url, '?', 1), '/')[-1] AS endpoint,
       split_part(endpoint, '.', 1) AS method
FROM (SELECT line, {split_fields_sql("line", "' '")} AS f FROM access_log) WHERE len(f) >= 13
"""

REQUEST_LINES_SQL = rf"""
SELECT line, try_strptime(f[1], '%Y-%m-%dT%H:%M:%S.%fZ') AS request_time,
       request_time::DATE AS request_day, f[2] AS balancer, split_part(f[3], ':', 1) AS client,
       {parse_integer_sql("f[8]")} AS status, {parse_integer_sql("f[11]")} AS sent_bytes,
       if(regexp_full_match(f[6], '\d+(\.\d+)?'), try_cast(f[6] AS DOUBLE), NULL)
       AS backend_seconds,
       regexp_replace(f[12], '^"', '') AS verb, url, endpoint, method
FROM ({_URL_LINES_SQL})
WHERE regexp_full_match(f[1], '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{{6}}Z')
  AND request_time IS NOT NULL
"""

REQUESTS_SQL = f"SELECT * EXCLUDE (line) FROM ({REQUEST_LINES_SQL})"

ENDPOINT_SHARES_SQL = f"""
WITH urls AS ({_URL_LINES_SQL})
SELECT endpoint, method, count(*) AS count,
       {percent_sql("count(*)", "(SELECT count(*) FROM urls)")} AS percentage
FROM urls WHERE contains(url, '?') GROUP BY endpoint, method
"""

PARAMETER_USAGE_SQL = f"""
WITH queries AS (
    SELECT row_number() OVER () AS request, method,
           string_split(url[strpos(url, '?') + 1:], '&') AS pieces
    FROM ({REQUESTS_SQL}) WHERE contains(url, '?')
), winners AS (
    SELECT request, method, split_part(piece, '=', 1) AS parameter,
           arg_max(split_part(piece, '=', 2), place) AS value
    FROM (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM queries)
    WHERE piece <> '' GROUP BY ALL
)
SELECT method, parameter, count(*) AS requests, count(DISTINCT value) AS distinct_values
FROM winners GROUP BY ALL
"""

HOURLY_HEALTH_SQL = f"""
SELECT hour_start, method, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS hour_share,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       avg(backend_seconds) AS mean_backend_seconds, max(backend_seconds) AS max_backend_seconds
FROM (SELECT *, date_trunc('hour', request_time) AS hour_start FROM ({REQUESTS_SQL}))
GROUP BY hour_start, method
"""

_CALLS_SQL = f"""
SELECT *, lag(method) OVER calls AS previous_method,
       coalesce(request_time > lag(request_time) OVER calls + INTERVAL 30 MINUTE, true) AS opens
FROM ({REQUESTS_SQL}) WINDOW calls AS (PARTITION BY client ORDER BY request_time, method)
"""

CLIENT_SESSIONS_SQL = f"""
SELECT client, min(request_time) AS session_start, max(request_time) AS session_end,
       count(*) AS requests, count(DISTINCT method) AS methods
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY client ORDER BY request_time) AS session
      FROM ({_CALLS_SQL}))
GROUP BY client, session
"""

METHOD_RANKS_SQL = f"""
WITH RECURSIVE calls AS ({_CALLS_SQL}),
methods AS (SELECT method, count(*) OVER () AS n FROM calls GROUP BY method),
links AS (
    SELECT previous_method AS source, method AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY previous_method) AS chance
    FROM calls WHERE NOT opens GROUP BY previous_method, method
),
scores(step, method, score) AS (
    SELECT 0, method, 1 / n FROM methods
    UNION ALL
    SELECT step + 1, method, 0.15 / n + 0.85 * (coalesce(received, 0)
           + sum(if(method IN (SELECT source FROM links), 0, score)) OVER () / n)
    FROM scores JOIN methods USING (method)
    LEFT JOIN (SELECT target, sum(score * chance) AS received
               FROM scores JOIN links ON method = source GROUP BY target) ON method = target
    WHERE step < 20
)
SELECT method, score FROM scores WHERE step = 20
"""

EXACT_CLIENTS_PER_METHOD_SQL = f"""
SELECT request_day, method, count(*) AS requests, count(DISTINCT client) AS clients
FROM ({REQUESTS_SQL}) GROUP BY ALL
"""
