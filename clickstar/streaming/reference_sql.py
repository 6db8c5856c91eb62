"""Reference SQL (DuckDB dialect) for the envelope stream's results, stated as batch queries."""

from clickstar.operators.reference_sql import parsed_time_sql
from clickstar.sources.reference_sql import FLAGGED

# Distinct accepted typed rows, each with its earliest arrival.
FIRST_ARRIVALS_CTE = f"""
WITH typed AS (
    SELECT event, {parsed_time_sql("properties.time")} AS time, properties.unique_visitor_id AS unique_visitor_id,
           properties.ha_user_id AS ha_user_id, properties.browser AS browser, properties.os AS os,
           properties.country_code AS country_code, received_at
    FROM event_envelopes
),
first_arrivals AS (
    SELECT event, time, unique_visitor_id, ha_user_id, browser, os, country_code, min(received_at) AS received_at
    FROM typed
    WHERE event IS NOT NULL AND time IS NOT NULL AND unique_visitor_id IS NOT NULL
    GROUP BY ALL
)"""

STREAM_INGEST = FIRST_ARRIVALS_CTE + """
SELECT event, time, unique_visitor_id, ha_user_id, browser, os, country_code FROM first_arrivals
"""

STREAM_WINDOW_COUNTS = FIRST_ARRIVALS_CTE + """
SELECT time_bucket(INTERVAL 5 MINUTE, time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, time) + INTERVAL 5 MINUTE AS window_end,
       count(*)::BIGINT AS nevents
FROM first_arrivals GROUP BY 1, 2
"""

LATE_ARRIVALS_BY_WINDOW = FIRST_ARRIVALS_CTE + """
SELECT time_bucket(INTERVAL 5 MINUTE, time) AS window_start, count(*)::BIGINT AS nevents,
       count(*) FILTER (WHERE received_at > time_bucket(INTERVAL 5 MINUTE, time) + INTERVAL 10 MINUTE)::BIGINT AS nlate
FROM first_arrivals GROUP BY 1
"""

STALE_WINDOW_REFETCH = FIRST_ARRIVALS_CTE + f""",{FLAGGED},
fetches AS (
    SELECT source, window_start, window_end, max(fetched_at) AS last_fetched_at FROM flagged WHERE ok GROUP BY ALL
)
SELECT f.*, count(*)::BIGINT AS nmissed
FROM fetches f JOIN first_arrivals e
  ON e.time BETWEEN f.window_start AND f.window_end AND e.received_at > f.last_fetched_at
GROUP BY ALL
"""

# The latest delivery of each event key.
UPSERT_EVENT_STORE = FIRST_ARRIVALS_CTE + """
SELECT event, time, unique_visitor_id, ha_user_id, browser, os, country_code, received_at
FROM typed
WHERE event IS NOT NULL AND time IS NOT NULL AND unique_visitor_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event, time, unique_visitor_id
    ORDER BY received_at DESC, ha_user_id DESC NULLS LAST, browser DESC NULLS LAST, os DESC NULLS LAST,
             country_code DESC NULLS LAST) = 1
"""
