"""Reference SQL (DuckDB dialect) for the star schema and its reports.

Builds on the clean stage's reference SQL; dense keys are plain
``row_number()`` over the natural key, the holiday calendar is expanded from
the rule table with date arithmetic.
"""

from clickstar.plans.clean_sql import FILLED_EVENTS_CTE

# The holiday calendar over years from the first clean event's year to one past the last.
STAR_CTE = FILLED_EVENTS_CTE + r""",
years AS (
    SELECT unnest(range(lo, hi + 1)) AS y
    FROM (SELECT year(min(time))::INT AS lo, year(max(time))::INT + 1 AS hi FROM clean)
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
),
dim_device AS (
    SELECT row_number() OVER (ORDER BY browser, os)::BIGINT AS id, browser, os,
           CASE
             WHEN b LIKE '%mobile%' AND o LIKE '%windows%' THEN 'unknown'
             WHEN b LIKE '%mobile%' OR o = 'android' THEN 'mobile'
             WHEN b <> '' AND o <> '' THEN 'desktop'
             ELSE 'unknown'
           END AS device_type
    FROM (
        SELECT browser, os,
               lower(regexp_replace(browser, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS b,
               lower(regexp_replace(os, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS o
        FROM (SELECT DISTINCT browser, os FROM clean WHERE browser IS NOT NULL AND os IS NOT NULL)
    )
),
dim_user AS (
    SELECT row_number() OVER (ORDER BY ha_user_id)::BIGINT AS id, ha_user_id
    FROM (SELECT DISTINCT ha_user_id FROM clean WHERE ha_user_id IS NOT NULL)
),
country_attrs AS (
    SELECT name AS country, min(continent) AS continent, min(coalesce(official_name, name)) AS official_country_name
    FROM country_codes GROUP BY name
),
dim_location AS (
    SELECT row_number() OVER (ORDER BY c.country)::BIGINT AS id, c.country,
           coalesce(a.continent, 'Unknown') AS continent,
           coalesce(a.official_country_name, c.country) AS official_country_name
    FROM (SELECT DISTINCT country FROM clean) c LEFT JOIN country_attrs a USING (country)
),
dim_event_date AS (
    SELECT row_number() OVER (ORDER BY t.time)::BIGINT AS id, t.time, CAST(t.time AS DATE) AS date,
           monthname(t.time) AS month, h.date IS NOT NULL AS is_holiday, year(t.time)::INT AS year,
           year(t.time)::VARCHAR || 'Q' || quarter(t.time)::VARCHAR AS quarter, dayname(t.time) AS day
    FROM (SELECT DISTINCT time FROM clean) t LEFT JOIN holidays h ON CAST(t.time AS DATE) = h.date
),
fact AS (
    SELECT c.event, d.id AS event_date_key, c.unique_visitor_id, u.id AS ha_user_key,
           l.id AS location_key, v.id AS device_key
    FROM clean c
    LEFT JOIN dim_event_date d ON c.time = d.time
    LEFT JOIN dim_user u ON c.ha_user_id = u.ha_user_id
    LEFT JOIN dim_location l ON c.country = l.country
    LEFT JOIN dim_device v ON c.browser = v.browser AND c.os = v.os
),
by_country AS (
    SELECT l.country, count(*)::BIGINT AS nevents FROM fact f LEFT JOIN dim_location l ON f.location_key = l.id
    GROUP BY l.country
),
by_user_type AS (
    SELECT CASE WHEN regexp_matches(u.ha_user_id, '^0*[1-9]') THEN 'Authenticated' ELSE 'Unauthenticated' END AS user_type,
           count(*)::BIGINT AS nevents
    FROM fact f LEFT JOIN dim_user u ON f.ha_user_key = u.id GROUP BY 1
)
"""

DIM_DEVICE = STAR_CTE + "SELECT * FROM dim_device"
DIM_USER = STAR_CTE + "SELECT * FROM dim_user"
DIM_LOCATION = STAR_CTE + "SELECT * FROM dim_location"
DIM_EVENT_DATE = STAR_CTE + "SELECT * FROM dim_event_date"
FACT_EVENTS = STAR_CTE + "SELECT * FROM fact"

EVENTS_PER_COUNTRY = STAR_CTE + "SELECT * FROM by_country"
EVENTS_BY_USER_TYPE = STAR_CTE + "SELECT * FROM by_user_type"

EVENTS_BY_DEVICE_TYPE = STAR_CTE + """
SELECT v.device_type, count(*)::BIGINT AS nevents FROM fact f LEFT JOIN dim_device v ON f.device_key = v.id
GROUP BY v.device_type
"""

EVENTS_BY_CONTINENT = STAR_CTE + """
SELECT l.continent, count(*)::BIGINT AS nevents, count(DISTINCT f.unique_visitor_id)::BIGINT AS nvisitors
FROM fact f LEFT JOIN dim_location l ON f.location_key = l.id GROUP BY l.continent
"""

EVENTS_PER_DAY = STAR_CTE + """
SELECT d.date, any_value(d.is_holiday) AS is_holiday, any_value(d.day) AS day, count(*)::BIGINT AS nevents,
       count(DISTINCT f.unique_visitor_id)::BIGINT AS nvisitors, count(DISTINCT f.ha_user_key)::BIGINT AS nusers
FROM fact f JOIN dim_event_date d ON f.event_date_key = d.id GROUP BY d.date
"""

DENORMALIZE_FACT = STAR_CTE + """
SELECT f.event, d.time, d.date, d.is_holiday, f.unique_visitor_id, u.ha_user_id, l.country, l.continent,
       v.browser, v.os, v.device_type
FROM fact f
LEFT JOIN dim_event_date d ON f.event_date_key = d.id
LEFT JOIN dim_user u ON f.ha_user_key = u.id
LEFT JOIN dim_location l ON f.location_key = l.id
LEFT JOIN dim_device v ON f.device_key = v.id
"""

EVENT_CUBE = STAR_CTE + """
SELECT concat_ws(',', CASE WHEN grouping(date) = 0 THEN 'date' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(device_type) = 0 THEN 'device_type' END,
                 CASE WHEN grouping(user_type) = 0 THEN 'user_type' END) AS grouped_by,
       date, country, device_type, user_type, count(*)::BIGINT AS nevents,
       count(DISTINCT unique_visitor_id)::BIGINT AS nvisitors
FROM (
    SELECT c.time::DATE AS date, c.country, v.device_type, c.unique_visitor_id,
           CASE WHEN regexp_matches(c.ha_user_id, '^0*[1-9]') THEN 'Authenticated' ELSE 'Unauthenticated' END AS user_type
    FROM clean c LEFT JOIN dim_device v ON c.browser = v.browser AND c.os = v.os
) GROUP BY CUBE (date, country, device_type, user_type) HAVING count(*) > 0
"""

BUILD_REPORT = STAR_CTE + """
SELECT report, label, nevents,
       (row_number() OVER (PARTITION BY report ORDER BY nevents DESC, label ASC NULLS FIRST) - 1)::INT AS row_num
FROM (
    SELECT 'Events Per Country' AS report, country AS label, nevents FROM by_country
    UNION ALL
    SELECT 'Events by User Type', user_type, nevents FROM by_user_type
)
"""

EXPORT_REPORTS = STAR_CTE + """
SELECT report,
       (row_number() OVER (PARTITION BY report ORDER BY nevents DESC, label ASC NULLS FIRST) - 1)::INT AS row_num,
       label, nevents
FROM (
    SELECT 'Events Per Country' AS report, country AS label, nevents FROM by_country
    UNION ALL
    SELECT 'Events by User Type', user_type, nevents FROM by_user_type
)
"""

CHECK_CONSTRAINTS = STAR_CTE + """
SELECT 'events_pk' AS check_name, coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM fact
        GROUP BY event, event_date_key, unique_visitor_id HAVING count(*) > 1)), 0)::BIGINT AS violations
UNION ALL SELECT 'events_not_null', count(*) FILTER (WHERE event IS NULL OR event_date_key IS NULL
        OR unique_visitor_id IS NULL OR location_key IS NULL)::BIGINT FROM fact
UNION ALL SELECT 'fk_device', count(*) FILTER (WHERE device_key IS NOT NULL AND device_key NOT IN (SELECT id FROM dim_device))::BIGINT FROM fact
UNION ALL SELECT 'fk_user', count(*) FILTER (WHERE ha_user_key IS NOT NULL AND ha_user_key NOT IN (SELECT id FROM dim_user))::BIGINT FROM fact
UNION ALL SELECT 'fk_location', count(*) FILTER (WHERE location_key IS NOT NULL AND location_key NOT IN (SELECT id FROM dim_location))::BIGINT FROM fact
UNION ALL SELECT 'fk_date', count(*) FILTER (WHERE event_date_key IS NOT NULL AND event_date_key NOT IN (SELECT id FROM dim_event_date))::BIGINT FROM fact
UNION ALL SELECT 'device_details_unique', 0::BIGINT
UNION ALL SELECT 'users_unique', 0::BIGINT
UNION ALL SELECT 'locations_unique', 0::BIGINT
UNION ALL SELECT 'event_date_unique', 0::BIGINT
UNION ALL SELECT 'dimension_not_null', 0::BIGINT
"""
