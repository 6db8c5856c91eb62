"""Reference SQL (DuckDB dialect) for the row-level operators.

Each constant states, over views named after the input tables, what the
matching job returns; tests compare the two row for row.
"""

# Unicode white space, as a regular-expression class (RE2 and Java agree on it).
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

_BLANKED_RAW = rf"""
SELECT event, time, unique_visitor_id,
       CASE WHEN regexp_full_match(ha_user_id, '{_WS}*') THEN NULL ELSE ha_user_id END AS ha_user_id,
       CASE WHEN regexp_full_match(browser, '{_WS}*') THEN NULL ELSE browser END AS browser,
       CASE WHEN regexp_full_match(os, '{_WS}*') THEN NULL ELSE os END AS os,
       country_code, window_id
FROM raw_events
"""

FILL_BLANKS = """
SELECT event, time, unique_visitor_id, coalesce(ha_user_id, '') AS ha_user_id, coalesce(browser, '') AS browser,
       coalesce(os, '') AS os, country_code, window_id
FROM raw_events
"""

BLANK_TO_NULL = _BLANKED_RAW

DEDUP_EVENTS = """
SELECT DISTINCT event, time, unique_visitor_id, ha_user_id, browser, os, country_code FROM raw_events
"""

NORMALIZE_COUNTRY = """
WITH aliases AS (
    SELECT alias, min(name) AS country FROM (
        SELECT name, lower(alpha2) AS alias FROM country_codes
        UNION ALL SELECT name, lower(alpha3) FROM country_codes
        UNION ALL SELECT name, lower(numeric_code) FROM country_codes
        UNION ALL SELECT name, lower(name) FROM country_codes
        UNION ALL SELECT name, lower(official_name) FROM country_codes
    ) WHERE alias IS NOT NULL GROUP BY alias
)
SELECT v.country_code, coalesce(a.country, 'Unknown') AS country
FROM (SELECT DISTINCT country_code FROM raw_events) v LEFT JOIN aliases a ON lower(v.country_code) = a.alias
"""

EXTRACT_USER_ID = r"""
SELECT ha_user_id, nullif(regexp_extract(ha_user_id, '\p{Nd}+'), '') AS user_id
FROM (SELECT DISTINCT ha_user_id FROM raw_events)
"""

CLASSIFY_USER_TYPE = r"""
SELECT ha_user_id, user_id,
       CASE WHEN regexp_matches(user_id, '^0*[1-9]') THEN 'Authenticated' ELSE 'Unauthenticated' END AS user_type
FROM (SELECT ha_user_id, nullif(regexp_extract(ha_user_id, '\p{Nd}+'), '') AS user_id
      FROM (SELECT DISTINCT ha_user_id FROM raw_events))
"""

CLASSIFY_DEVICE = rf"""
SELECT browser, os,
       CASE
         WHEN b LIKE '%mobile%' AND o LIKE '%windows%' THEN 'unknown'
         WHEN b LIKE '%mobile%' OR o = 'android' THEN 'mobile'
         WHEN b <> '' AND o <> '' THEN 'desktop'
         ELSE 'unknown'
       END AS device_type
FROM (
    SELECT browser, os,
           lower(regexp_replace(coalesce(browser, ''), '^{_WS}+|{_WS}+$', '', 'g')) AS b,
           lower(regexp_replace(coalesce(os, ''), '^{_WS}+|{_WS}+$', '', 'g')) AS o
    FROM (SELECT DISTINCT browser, os FROM raw_events)
)
"""

FILTER_EVENT_NAME = "SELECT * FROM raw_events WHERE event = 'search'"

FILTER_TIME_RANGE = """
SELECT * FROM raw_events
WHERE time BETWEEN TIMESTAMP '2025-12-24 00:00:00' AND TIMESTAMP '2025-12-25 00:00:00'
"""

_DEDUPED = f"""
deduped AS (
    SELECT DISTINCT event, time, unique_visitor_id, ha_user_id, browser, os, country_code
    FROM ({_BLANKED_RAW})
)"""

BACKFILL_DEVICE = f"""
WITH {_DEDUPED},
first_device AS (
    SELECT unique_visitor_id, browser AS fb, os AS fo FROM (
        SELECT unique_visitor_id, browser, os,
               row_number() OVER (PARTITION BY unique_visitor_id ORDER BY time, event, browser, os) AS rn
        FROM deduped WHERE browser IS NOT NULL AND os IS NOT NULL
    ) WHERE rn = 1
)
SELECT d.event, d.time, d.unique_visitor_id, d.ha_user_id, coalesce(d.browser, f.fb) AS browser,
       coalesce(d.os, f.fo) AS os, d.country_code
FROM deduped d LEFT JOIN first_device f USING (unique_visitor_id)
"""

BACKFILL_USER_ID = rf"""
WITH {_DEDUPED},
extracted AS (
    SELECT event, time, unique_visitor_id, nullif(regexp_extract(ha_user_id, '\p{{Nd}}+'), '') AS ha_user_id,
           browser, os, country_code
    FROM deduped
),
first_user AS (
    SELECT unique_visitor_id, ha_user_id AS fid FROM (
        SELECT unique_visitor_id, ha_user_id,
               row_number() OVER (PARTITION BY unique_visitor_id ORDER BY time, event, ha_user_id) AS rn
        FROM extracted WHERE ha_user_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT e.event, e.time, e.unique_visitor_id, coalesce(e.ha_user_id, f.fid) AS ha_user_id, e.browser, e.os,
       e.country_code
FROM extracted e LEFT JOIN first_user f USING (unique_visitor_id)
"""

FIRST_KNOWN_DEVICE = f"""
SELECT unique_visitor_id, browser, os FROM (
    SELECT unique_visitor_id, browser, os,
           row_number() OVER (PARTITION BY unique_visitor_id ORDER BY time, event, browser, os) AS rn
    FROM ({_BLANKED_RAW}) WHERE browser IS NOT NULL AND os IS NOT NULL
) WHERE rn = 1
"""

FIRST_KNOWN_USER = r"""
SELECT unique_visitor_id, ha_user_id FROM (
    SELECT unique_visitor_id, ha_user_id,
           row_number() OVER (PARTITION BY unique_visitor_id ORDER BY time, event, ha_user_id) AS rn
    FROM (SELECT unique_visitor_id, time, event, nullif(regexp_extract(ha_user_id, '\p{Nd}+'), '') AS ha_user_id
          FROM raw_events)
    WHERE ha_user_id IS NOT NULL
) WHERE rn = 1
"""

RANK_VISITOR_EVENTS = f"""
SELECT *, (rank() OVER (PARTITION BY unique_visitor_id ORDER BY time DESC, event DESC))::INT AS rank
FROM ({DEDUP_EVENTS})
"""

CALENDAR_ATTRIBUTES = """
SELECT time, CAST(time AS DATE) AS date, monthname(time) AS month, year(time)::INT AS year,
       year(time)::VARCHAR || 'Q' || quarter(time)::VARCHAR AS quarter, dayname(time) AS day
FROM (SELECT DISTINCT time FROM raw_events)
"""

EVENT_DATE_BOUNDS = """
SELECT CAST(min(time) AS DATE) AS min_date, CAST(max(time) AS DATE) AS max_date FROM raw_events
"""

FLAG_HOLIDAYS = """
WITH dates AS (SELECT DISTINCT CAST(time AS DATE) AS date FROM raw_events),
years AS (
    SELECT unnest(range(lo, hi + 1)) AS y
    FROM (SELECT year(min(date))::INT AS lo, year(max(date))::INT + 1 AS hi FROM dates)
),
rule_years AS (
    SELECT r.*, y, make_date(y, r.month, coalesce(r.day_of_month, 1)) AS d0,
           last_day(make_date(y, r.month, 1)) AS month_end
    FROM holiday_rules r, years
    WHERE r.first_year IS NULL OR y >= r.first_year
),
holidays AS (
    SELECT date, min(rule_name) AS rule_name FROM (
        SELECT rule_name,
               CASE
                 WHEN day_of_month IS NOT NULL AND observed AND dayofweek(d0) = 6 THEN d0 - 1
                 WHEN day_of_month IS NOT NULL AND observed AND dayofweek(d0) = 0 THEN d0 + 1
                 WHEN day_of_month IS NOT NULL THEN d0
                 WHEN nth = -1 THEN month_end - ((isodow(month_end) - 1 - weekday + 7) % 7)::INT
                 ELSE d0 + ((weekday - (isodow(d0) - 1) + 7) % 7 + 7 * (nth - 1))::INT
               END AS date
        FROM rule_years
    ) GROUP BY date
)
SELECT d.date, h.rule_name IS NOT NULL AS is_holiday, h.rule_name FROM dates d LEFT JOIN holidays h USING (date)
"""

# Windows of the landed period, read from the window ids, and each deduplicated event
# in every closed window containing it.
_ASSIGNED = """
WITH period AS (
    SELECT min(strptime(substr(window_id, 1, 15), '%Y%m%dT%H%M%S')) AS s,
           max(strptime(substr(window_id, 17, 15), '%Y%m%dT%H%M%S')) AS e
    FROM raw_events
),
grid AS (
    SELECT w AS window_start, w + INTERVAL 5 MINUTE AS window_end,
           strftime(w, '%Y%m%dT%H%M%S') || '_' || strftime(w + INTERVAL 5 MINUTE, '%Y%m%dT%H%M%S') AS window_id
    FROM period, unnest(generate_series(s, e - INTERVAL 5 MINUTE, INTERVAL 5 MINUTE)) AS g(w)
),
assigned AS (
    SELECT d.*, g.window_id
    FROM (SELECT DISTINCT event, time, unique_visitor_id, ha_user_id, browser, os, country_code FROM raw_events) d
    JOIN grid g ON d.time BETWEEN g.window_start AND g.window_end
)
"""

ASSIGN_WINDOWS = _ASSIGNED + "SELECT * FROM assigned"

GENERATE_WINDOWS = _ASSIGNED + "SELECT * FROM grid"

EVENTS_PER_WINDOW = _ASSIGNED + "SELECT window_id, count(*)::BIGINT AS nevents FROM assigned GROUP BY window_id"

LABEL_WINDOWS = """
SELECT window_start, window_end,
       strftime(window_start, '%Y-%m-%d %H:%M:%S') || '::' || strftime(window_end, '%Y-%m-%d %H:%M:%S') AS timeperiod,
       strftime(window_start, '%Y%m%dT%H%M%S') || '_' || strftime(window_end, '%Y%m%dT%H%M%S') AS window_id
FROM (SELECT DISTINCT window_start, window_end FROM feed_responses)
"""

_BOUND = r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"


def period_bound_sql(expr: str) -> str:
    """DuckDB expression: a request-period bound as a timestamp, NULL unless valid."""
    parts = ", ".join(f"TRY_CAST(regexp_extract({expr}, '^{_BOUND}$', {i}) AS INT)" for i in range(1, 7))
    return (
        f"CASE WHEN regexp_full_match({expr}, '{_BOUND}') AND TRY_CAST(regexp_extract({expr}, '^{_BOUND}$', 6) AS INT) < 60 "
        f"THEN try(make_timestamp({parts})) END"
    )


def _valid_bound(expr: str) -> str:
    return f"(({period_bound_sql(expr)}) IS NOT NULL)"


VALIDATE_PERIODS = f"""
SELECT request_id, n_parts::INT AS n_parts,
       CASE WHEN n_parts = 2 THEN coalesce({_valid_bound("p[1]")}, false) END AS start_valid,
       CASE WHEN n_parts = 2 THEN coalesce({_valid_bound("p[2]")}, false) END AS end_valid
FROM (SELECT request_id, string_split(timeperiod, '::') AS p, len(string_split(timeperiod, '::')) AS n_parts
      FROM api_requests WHERE timeperiod IS NOT NULL)
"""

_TIME = r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{1,2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?)?"


def parsed_time_sql(expr: str) -> str:
    """DuckDB expression parsing feed time text the way the jobs do (NULL if not accepted)."""
    g = [f"regexp_extract({expr}, '^{_TIME}$', {i})" for i in range(8)]
    clock = f"({g[4]} <> '')"
    hour = f"CASE WHEN {clock} THEN TRY_CAST({g[4]} AS INT) ELSE 0 END"
    minute = f"CASE WHEN {clock} THEN TRY_CAST({g[5]} AS INT) ELSE 0 END"
    second = f"CASE WHEN {clock} THEN TRY_CAST({g[6]} AS INT) ELSE 0 END"
    frac = f"CASE WHEN {g[7]} <> '' THEN TRY_CAST(rpad(substr({g[7]}, 2), 6, '0') AS BIGINT) ELSE 0 END"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{_TIME}') AND {second} < 60 THEN "
        f"try(make_timestamp(TRY_CAST({g[1]} AS INT), TRY_CAST({g[2]} AS INT), TRY_CAST({g[3]} AS INT), "
        f"{hour}, {minute}, {second})) "
        f"+ to_microseconds({frac}) END"
    )


FLATTEN_EVENTS = """
SELECT event, properties.time AS time, properties.unique_visitor_id AS unique_visitor_id,
       properties.ha_user_id AS ha_user_id, properties.browser AS browser, properties.os AS os,
       properties.country_code AS country_code
FROM event_envelopes
"""

CAST_RAW_TYPES = f"""
SELECT event, {parsed_time_sql("time")} AS time, unique_visitor_id, ha_user_id, browser, os, country_code
FROM ({FLATTEN_EVENTS})
"""

QUARANTINE_FEED_ROWS = f"""
SELECT received_at, event, properties.time AS time_text, properties.unique_visitor_id AS unique_visitor_id,
       CASE
         WHEN properties IS NULL THEN 'no_properties'
         WHEN event IS NULL THEN 'no_event'
         WHEN properties.unique_visitor_id IS NULL THEN 'no_visitor'
         WHEN ({parsed_time_sql("properties.time")}) IS NULL THEN 'bad_time'
       END AS reason
FROM event_envelopes
WHERE properties IS NULL OR event IS NULL OR properties.unique_visitor_id IS NULL
   OR ({parsed_time_sql("properties.time")}) IS NULL
"""

NEST_EVENTS = """
SELECT event,
       {'time': CASE WHEN microsecond(time) % 1000000 = 0 THEN strftime(time, '%Y-%m-%d %H:%M:%S')
                     ELSE strftime(time, '%Y-%m-%d %H:%M:%S.%f') END,
        'unique_visitor_id': unique_visitor_id, 'ha_user_id': ha_user_id, 'browser': browser, 'os': os,
        'country_code': country_code} AS properties
FROM raw_events
"""
