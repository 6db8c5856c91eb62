"""Reference SQL (DuckDB dialect) for the full refresh: the feed landed, cleaned, loaded and reported."""

from clickstar.plans.clean_sql import FILLED_EVENTS_CTE
from clickstar.plans.star_sql import BUILD_REPORT
from clickstar.sources.reference_sql import LANDED_CTE

# The report query with its raw events read from the landed feed instead of the raw table.
RUN_FULL_REFRESH = LANDED_CTE + BUILD_REPORT.replace("WITH blanked AS (", ", blanked AS (", 1).replace(
    "FROM raw_events", "FROM landed", 1
)

# What became of each landed row, by day.
ACCOUNT_FOR_EVENTS = (
    LANDED_CTE
    + """,
complete AS (SELECT * FROM landed WHERE event IS NOT NULL AND time IS NOT NULL AND unique_visitor_id IS NOT NULL)
"""
    + FILLED_EVENTS_CTE.replace("WITH blanked AS (", ", blanked AS (", 1).replace("FROM raw_events", "FROM complete", 1)
    + """
SELECT event_date, outcome, sum(n)::BIGINT AS nrows FROM (
    SELECT time::DATE AS event_date, 'incomplete' AS outcome, 1 AS n FROM landed
    WHERE event IS NULL OR time IS NULL OR unique_visitor_id IS NULL
    UNION ALL SELECT time::DATE, 'repeat', 1 FROM complete
    UNION ALL SELECT time::DATE, 'repeat', -1 FROM filled
    UNION ALL SELECT time::DATE, 'conflict', 1 FROM filled
    UNION ALL SELECT time::DATE, 'conflict', -1 FROM clean
    UNION ALL SELECT time::DATE, 'loaded', 1 FROM clean
) GROUP BY ALL HAVING sum(n) <> 0
"""
)
