"""Reference SQL (DuckDB dialect) for the clean stage and its conflict reports.

Written independently of the DataFrame plan, with window functions where the
plan uses aggregates, so the two can be compared row for row. Each constant
runs over views named after the input tables.
"""

# Steps 1 to 6 of the clean stage as CTEs ending in ``filled``, plus the
# conflicted visitors and their winning ids.
FILLED_EVENTS_CTE = r"""
WITH blanked AS (
    SELECT event, time, unique_visitor_id,
           CASE WHEN regexp_full_match(ha_user_id, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN NULL ELSE ha_user_id END AS ha_user_id,
           CASE WHEN regexp_full_match(browser, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN NULL ELSE browser END AS browser,
           CASE WHEN regexp_full_match(os, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN NULL ELSE os END AS os,
           country_code
    FROM raw_events
),
deduped AS (SELECT DISTINCT * FROM blanked),
aliases AS (
    SELECT alias, min(name) AS country FROM (
        SELECT name, lower(alpha2) AS alias FROM country_codes
        UNION ALL SELECT name, lower(alpha3) FROM country_codes
        UNION ALL SELECT name, lower(numeric_code) FROM country_codes
        UNION ALL SELECT name, lower(name) FROM country_codes
        UNION ALL SELECT name, lower(official_name) FROM country_codes
    ) WHERE alias IS NOT NULL GROUP BY alias
),
countried AS (
    SELECT d.*, coalesce(a.country, 'Unknown') AS country
    FROM deduped d LEFT JOIN aliases a ON lower(d.country_code) = a.alias
),
first_device AS (
    SELECT unique_visitor_id, browser AS first_browser, os AS first_os FROM (
        SELECT unique_visitor_id, browser, os,
               row_number() OVER (PARTITION BY unique_visitor_id ORDER BY time, event, browser, os) AS rn
        FROM countried WHERE browser IS NOT NULL AND os IS NOT NULL
    ) WHERE rn = 1
),
device_filled AS (
    SELECT c.event, c.time, c.unique_visitor_id,
           nullif(regexp_extract(c.ha_user_id, '\p{Nd}+'), '') AS ha_user_id,
           coalesce(c.browser, f.first_browser) AS browser,
           coalesce(c.os, f.first_os) AS os,
           c.country
    FROM countried c LEFT JOIN first_device f USING (unique_visitor_id)
),
first_user AS (
    SELECT unique_visitor_id, ha_user_id AS first_id FROM (
        SELECT unique_visitor_id, ha_user_id,
               row_number() OVER (PARTITION BY unique_visitor_id ORDER BY time, event, ha_user_id) AS rn
        FROM device_filled WHERE ha_user_id IS NOT NULL
    ) WHERE rn = 1
),
filled AS (
    SELECT d.event, d.time, d.unique_visitor_id, coalesce(d.ha_user_id, f.first_id) AS ha_user_id,
           d.browser, d.os, d.country
    FROM device_filled d LEFT JOIN first_user f USING (unique_visitor_id)
),
conflicted AS (
    SELECT unique_visitor_id, count(DISTINCT ha_user_id) AS n_ids, count(ha_user_id) AS n_rows
    FROM filled GROUP BY unique_visitor_id HAVING count(DISTINCT ha_user_id) > 1
),
latest AS (
    SELECT unique_visitor_id, ha_user_id AS latest_id FROM (
        SELECT unique_visitor_id, ha_user_id,
               row_number() OVER (PARTITION BY unique_visitor_id
                                  ORDER BY time DESC, event DESC, ha_user_id DESC) AS rn
        FROM filled
        WHERE ha_user_id IS NOT NULL AND unique_visitor_id IN (SELECT unique_visitor_id FROM conflicted)
    ) WHERE rn = 1
),
clean AS (
    SELECT f.* FROM filled f LEFT JOIN latest l USING (unique_visitor_id)
    WHERE l.latest_id IS NULL OR f.ha_user_id = l.latest_id
)
"""

CLEAN_EVENTS = FILLED_EVENTS_CTE + "SELECT * FROM clean"

CONFLICTING_VISITORS = FILLED_EVENTS_CTE + "SELECT unique_visitor_id, n_ids, n_rows FROM conflicted"

LATEST_USER_PER_VISITOR = FILLED_EVENTS_CTE + "SELECT unique_visitor_id, latest_id AS ha_user_id FROM latest"

STALE_PAIR_ROWS = FILLED_EVENTS_CTE + """
SELECT f.* FROM filled f JOIN latest l USING (unique_visitor_id)
WHERE f.ha_user_id IS DISTINCT FROM l.latest_id
"""

LATEST_PAIR_ROWS = FILLED_EVENTS_CTE + """
SELECT f.* FROM filled f JOIN latest l USING (unique_visitor_id) WHERE f.ha_user_id = l.latest_id
"""

CONFLICT_AUDIT = FILLED_EVENTS_CTE + """
SELECT (SELECT count(*) FROM conflicted)::BIGINT AS conflicted_visitors,
       (SELECT count(*) FROM filled WHERE ha_user_id IS NOT NULL
            AND unique_visitor_id IN (SELECT unique_visitor_id FROM conflicted))::BIGINT AS conflicted_rows,
       ((SELECT count(*) FROM filled) - (SELECT count(*) FROM clean))::BIGINT AS deleted_rows
"""

VISITOR_PROFILES = FILLED_EVENTS_CTE + """
SELECT unique_visitor_id, max(ha_user_id) AS ha_user_id, count(*)::BIGINT AS nevents,
       min(time) AS first_time, max(time) AS last_time, count(DISTINCT country)::BIGINT AS n_countries
FROM clean GROUP BY unique_visitor_id
"""

TOP_VISITORS = FILLED_EVENTS_CTE + """
SELECT rank::INT AS rank, unique_visitor_id, nevents, nevents / (SELECT count(*) FROM clean)::DOUBLE AS share
FROM (
    SELECT unique_visitor_id, count(*)::BIGINT AS nevents,
           row_number() OVER (ORDER BY count(*) DESC, unique_visitor_id) AS rank
    FROM clean GROUP BY unique_visitor_id
) WHERE rank <= 10
"""
