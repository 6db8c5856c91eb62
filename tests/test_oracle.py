"""Every job with reference SQL agrees with it row for row, on the smallest scale and on odd rows."""

from __future__ import annotations

import os

import pytest

from clickstar import jobs
from clickstar.operators import reference_sql as op_sql
from clickstar.plans import clean_sql, refresh_sql, star_sql, visits_sql
from clickstar.sources import reference_sql as source_sql
from clickstar.streaming import reference_sql as stream_sql
from tests.helpers import assert_same_rows

CASES = {
    "fill_blanks": op_sql.FILL_BLANKS,
    "blank_to_null": op_sql.BLANK_TO_NULL,
    "dedup_events": op_sql.DEDUP_EVENTS,
    "normalize_country": op_sql.NORMALIZE_COUNTRY,
    "extract_user_id": op_sql.EXTRACT_USER_ID,
    "classify_user_type": op_sql.CLASSIFY_USER_TYPE,
    "classify_device": op_sql.CLASSIFY_DEVICE,
    "filter_event_name": op_sql.FILTER_EVENT_NAME,
    "filter_time_range": op_sql.FILTER_TIME_RANGE,
    "backfill_device": op_sql.BACKFILL_DEVICE,
    "backfill_user_id": op_sql.BACKFILL_USER_ID,
    "first_known_device": op_sql.FIRST_KNOWN_DEVICE,
    "first_known_user": op_sql.FIRST_KNOWN_USER,
    "rank_visitor_events": op_sql.RANK_VISITOR_EVENTS,
    "calendar_attributes": op_sql.CALENDAR_ATTRIBUTES,
    "event_date_bounds": op_sql.EVENT_DATE_BOUNDS,
    "flag_holidays": op_sql.FLAG_HOLIDAYS,
    "assign_windows": op_sql.ASSIGN_WINDOWS,
    "events_per_window": op_sql.EVENTS_PER_WINDOW,
    "label_windows": op_sql.LABEL_WINDOWS,
    "validate_periods": op_sql.VALIDATE_PERIODS,
    "flatten_events": op_sql.FLATTEN_EVENTS,
    "cast_raw_types": op_sql.CAST_RAW_TYPES,
    "quarantine_feed_rows": op_sql.QUARANTINE_FEED_ROWS,
    "nest_events": op_sql.NEST_EVENTS,
    "clean_events": clean_sql.CLEAN_EVENTS,
    "conflicting_visitors": clean_sql.CONFLICTING_VISITORS,
    "latest_user_per_visitor": clean_sql.LATEST_USER_PER_VISITOR,
    "stale_pair_rows": clean_sql.STALE_PAIR_ROWS,
    "latest_pair_rows": clean_sql.LATEST_PAIR_ROWS,
    "generate_windows": op_sql.GENERATE_WINDOWS,
    "conflict_audit": clean_sql.CONFLICT_AUDIT,
    "visitor_profiles": clean_sql.VISITOR_PROFILES,
    "top_visitors": clean_sql.TOP_VISITORS,
    "dim_device": star_sql.DIM_DEVICE,
    "dim_user": star_sql.DIM_USER,
    "dim_location": star_sql.DIM_LOCATION,
    "dim_event_date": star_sql.DIM_EVENT_DATE,
    "events_per_country": star_sql.EVENTS_PER_COUNTRY,
    "events_by_user_type": star_sql.EVENTS_BY_USER_TYPE,
    "events_by_device_type": star_sql.EVENTS_BY_DEVICE_TYPE,
    "events_by_continent": star_sql.EVENTS_BY_CONTINENT,
    "events_per_day": star_sql.EVENTS_PER_DAY,
    "denormalize_fact": star_sql.DENORMALIZE_FACT,
    "build_report": star_sql.BUILD_REPORT,
    "fact_events": star_sql.FACT_EVENTS,
    "write_stage": clean_sql.CLEAN_EVENTS,
    "check_constraints": star_sql.CHECK_CONSTRAINTS,
    "export_reports": star_sql.EXPORT_REPORTS,
    "run_full_refresh": refresh_sql.RUN_FULL_REFRESH,
    "account_for_events": refresh_sql.ACCOUNT_FOR_EVENTS,
    "event_cube": star_sql.EVENT_CUBE,
    "extract_windows": source_sql.EXTRACT_WINDOWS,
    "failed_fetches": source_sql.FAILED_FETCHES,
    "fetch_raw_windows": source_sql.FETCH_RAW_WINDOWS,
    "track_landed_windows": source_sql.TRACK_LANDED_WINDOWS,
    "serve_event_requests": source_sql.SERVE_EVENT_REQUESTS,
    "query_events": source_sql.QUERY_EVENTS,
    "rejected_requests": source_sql.REJECTED_REQUESTS,
    "load_event_store": source_sql.LOAD_EVENT_STORE,
    "late_arrivals_by_window": stream_sql.LATE_ARRIVALS_BY_WINDOW,
    "sessionize_visits": visits_sql.SESSIONIZE_VISITS,
    "booking_funnel": visits_sql.BOOKING_FUNNEL,
    "visitor_retention": visits_sql.VISITOR_RETENTION,
    "count_request_matches": source_sql.COUNT_REQUEST_MATCHES,
    "stale_window_refetch": stream_sql.STALE_WINDOW_REFETCH,
    "upsert_event_store": stream_sql.UPSERT_EVENT_STORE,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    assert_same_rows(getattr(jobs, name)(spark, root), CASES[name], root)
