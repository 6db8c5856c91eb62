"""Reference SQL (DuckDB dialect) for the visit reports."""

from clickstar.plans.clean_sql import FILLED_EVENTS_CTE

SESSIONIZE_VISITS = FILLED_EVENTS_CTE + """,
gaps AS (
    SELECT unique_visitor_id, time, event,
           coalesce(time > lag(time) OVER (PARTITION BY unique_visitor_id ORDER BY time) + INTERVAL 30 MINUTE, true) AS new
    FROM clean
),
numbered AS (
    SELECT *, sum(new::INT) OVER (PARTITION BY unique_visitor_id ORDER BY time) AS visit FROM gaps
)
SELECT unique_visitor_id, min(time) AS session_start, max(time) AS session_end, count(*)::BIGINT AS nevents,
       min({'t': time, 'e': event}).e AS entry_event, max({'t': time, 'e': event}).e AS exit_event
FROM numbered GROUP BY unique_visitor_id, visit
"""

BOOKING_FUNNEL = FILLED_EVENTS_CTE + """,
s1 AS (SELECT unique_visitor_id, min(time) AS t FROM clean WHERE event = 'search' GROUP BY 1),
s2 AS (SELECT unique_visitor_id, min(c.time) AS t, min(s1.t) AS p FROM clean c JOIN s1 USING (unique_visitor_id)
       WHERE event = 'listing_view' AND c.time >= s1.t GROUP BY 1),
s3 AS (SELECT unique_visitor_id, min(c.time) AS t, min(s2.t) AS p FROM clean c JOIN s2 USING (unique_visitor_id)
       WHERE event = 'booking_request' AND c.time >= s2.t GROUP BY 1),
s4 AS (SELECT unique_visitor_id, min(c.time) AS t, min(s3.t) AS p FROM clean c JOIN s3 USING (unique_visitor_id)
       WHERE event = 'booking' AND c.time >= s3.t GROUP BY 1)
SELECT 1 AS step_no, 'search' AS step, count(*) AS nvisitors, NULL::DOUBLE AS avg_seconds FROM s1
UNION ALL SELECT 2, 'listing_view', count(*), avg(date_diff('microsecond', p, t) / 1e6) FROM s2
UNION ALL SELECT 3, 'booking_request', count(*), avg(date_diff('microsecond', p, t) / 1e6) FROM s3
UNION ALL SELECT 4, 'booking', count(*), avg(date_diff('microsecond', p, t) / 1e6) FROM s4
"""

VISITOR_RETENTION = FILLED_EVENTS_CTE + """,
firsts AS (SELECT unique_visitor_id, min(time)::DATE AS cohort_date FROM clean GROUP BY 1),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort_date, (time::DATE - cohort_date)::INT AS days_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT unique_visitor_id) AS nvisitors,
       count(DISTINCT unique_visitor_id) / any_value(cohort_size)::DOUBLE AS retention
FROM clean JOIN firsts USING (unique_visitor_id) JOIN sizes USING (cohort_date) GROUP BY 1, 2
"""
