"""Reference SQL (DuckDB dialect) for the feed, the event store and the endpoint."""

from clickstar.operators.reference_sql import CAST_RAW_TYPES, parsed_time_sql, period_bound_sql

# The declared shape of a response body, for DuckDB's from_json.
_BODY = (
    '{"data": [{"event": "VARCHAR", "properties": {"time": "VARCHAR", "unique_visitor_id": "VARCHAR", '
    '"ha_user_id": "VARCHAR", "browser": "VARCHAR", "os": "VARCHAR", "country_code": "VARCHAR"}}]}'
)

FLAGGED = """
flagged AS (
    SELECT *, status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
    FROM feed_responses
)"""

_ENVELOPE_COLUMNS = """e.event AS event, e.properties.time AS time, e.properties.unique_visitor_id AS unique_visitor_id,
       e.properties.ha_user_id AS ha_user_id, e.properties.browser AS browser, e.properties.os AS os,
       e.properties.country_code AS country_code"""

EXTRACT_WINDOWS = f"""
WITH {FLAGGED},
parsed AS (
    SELECT fetch_id, source, window_start, window_end, unnest(from_json(body, '{_BODY}').data) AS e
    FROM flagged WHERE ok
)
SELECT fetch_id, source, window_start, window_end, {_ENVELOPE_COLUMNS}
FROM parsed
"""

FAILED_FETCHES = f"""
WITH {FLAGGED}
SELECT a.fetch_id, a.source, a.window_start, a.status,
       CASE WHEN a.status <> 200 THEN 'status' ELSE 'bad_body' END AS reason,
       EXISTS (SELECT 1 FROM flagged b WHERE b.ok AND b.source = a.source AND b.window_start = a.window_start
                                         AND b.fetched_at > a.fetched_at) AS refetched
FROM flagged a WHERE NOT a.ok
"""

# Rows landed from the latest usable fetch of every (source, window).
LANDED_CTE = f"""
WITH {FLAGGED},
latest_fetch AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source, window_start, window_end
                                     ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM flagged WHERE ok
    ) WHERE rn = 1
),
fetch_rows AS (
    SELECT source, strftime(window_start, '%Y%m%dT%H%M%S') || '_' || strftime(window_end, '%Y%m%dT%H%M%S') AS window_id,
           unnest(from_json(body, '{_BODY}').data) AS e
    FROM latest_fetch
),
landed AS (
    SELECT source, window_id, e.event AS event, {parsed_time_sql("e.properties.time")} AS time,
           e.properties.unique_visitor_id AS unique_visitor_id, e.properties.ha_user_id AS ha_user_id,
           e.properties.browser AS browser, e.properties.os AS os, e.properties.country_code AS country_code
    FROM fetch_rows
)"""

FETCH_RAW_WINDOWS = LANDED_CTE + "\nSELECT * FROM landed"

# What the raw stage holds for every window after all fetches.
TRACK_LANDED_WINDOWS = LANDED_CTE + """,
landed_counts AS (SELECT source, window_id, count(*) AS n FROM landed GROUP BY ALL)
SELECT w.source, w.window_start, w.window_end, f.fetch_id,
       CASE WHEN f.fetch_id IS NOT NULL THEN coalesce(c.n, 0) END AS nevents,
       CASE WHEN f.fetch_id IS NULL THEN 'failed' WHEN c.n IS NULL THEN 'empty' ELSE 'landed' END AS state
FROM (SELECT DISTINCT source, window_start, window_end FROM feed_responses) w
LEFT JOIN latest_fetch f USING (source, window_start, window_end)
LEFT JOIN landed_counts c ON c.source = w.source
    AND c.window_id = strftime(w.window_start, '%Y%m%dT%H%M%S') || '_' || strftime(w.window_end, '%Y%m%dT%H%M%S')
"""

# The queryable store: distinct typed envelope rows with a complete key.
STORE_CTE = f"""
WITH store AS (
    SELECT DISTINCT * FROM ({CAST_RAW_TYPES})
    WHERE event IS NOT NULL AND time IS NOT NULL AND unique_visitor_id IS NOT NULL
)"""

# The endpoint's calls with their filters.
REQUESTS_CTE = STORE_CTE + f""",
req AS (
    SELECT request_id, nullif(event_id, '') AS name, nullif(timeperiod, '') AS tp,
           string_split(nullif(timeperiod, ''), '::') AS p
    FROM api_requests
),
ok AS (
    SELECT request_id, name, tp IS NOT NULL AS has_period,
           CASE WHEN tp IS NOT NULL AND len(p) = 2 THEN {period_bound_sql("p[1]")} END AS lo,
           CASE WHEN tp IS NOT NULL AND len(p) = 2 THEN {period_bound_sql("p[2]")} END AS hi
    FROM req
)"""

SERVE_EVENT_REQUESTS = REQUESTS_CTE + """
SELECT r.request_id, s.*
FROM ok r JOIN store s
  ON (r.name IS NULL OR s.event = r.name) AND (NOT r.has_period OR s.time BETWEEN r.lo AND r.hi)
WHERE NOT r.has_period OR (r.lo IS NOT NULL AND r.hi IS NOT NULL)
"""

COUNT_REQUEST_MATCHES = REQUESTS_CTE + """
SELECT r.request_id, count(s.event)::BIGINT AS nmatches
FROM ok r LEFT JOIN store s
  ON (r.name IS NULL OR s.event = r.name) AND (NOT r.has_period OR coalesce(s.time BETWEEN r.lo AND r.hi, false))
GROUP BY r.request_id
"""

QUERY_EVENTS = STORE_CTE + """
SELECT event,
       {'time': CASE WHEN microsecond(time) % 1000000 = 0 THEN strftime(time, '%Y-%m-%d %H:%M:%S')
                     ELSE strftime(time, '%Y-%m-%d %H:%M:%S.%f') END,
        'unique_visitor_id': unique_visitor_id, 'ha_user_id': ha_user_id, 'browser': browser, 'os': os,
        'country_code': country_code} AS properties
FROM store
WHERE event = 'search' AND time BETWEEN TIMESTAMP '2025-12-24 00:00:00' AND TIMESTAMP '2025-12-26 00:00:00'
"""

LOAD_EVENT_STORE = f"""
WITH typed AS ({CAST_RAW_TYPES}),
violations AS (
    SELECT (SELECT count(*) FROM typed WHERE event IS NULL OR time IS NULL OR unique_visitor_id IS NULL)
         + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM typed
                WHERE event IS NOT NULL AND time IS NOT NULL AND unique_visitor_id IS NOT NULL
                GROUP BY event, time, unique_visitor_id HAVING count(*) > 1)) AS n
)
SELECT * FROM typed WHERE (SELECT n FROM violations) = 0
"""

# The raw stage read back holds exactly the raw events, window ids included.
WRITE_RAW_WINDOWS = """
SELECT event, time, unique_visitor_id, ha_user_id, browser, os, country_code, window_id FROM raw_events
"""

REJECTED_REQUESTS = f"""
WITH req AS (
    SELECT request_id, nullif(timeperiod, '') AS tp, string_split(nullif(timeperiod, ''), '::') AS p FROM api_requests
)
SELECT request_id,
       CASE WHEN len(p) <> 2 THEN 'bad_period_shape' ELSE 'bad_period_bound' END AS reason
FROM req
WHERE tp IS NOT NULL
  AND (len(p) <> 2 OR ({period_bound_sql("p[1]")}) IS NULL OR ({period_bound_sql("p[2]")}) IS NULL)
"""
