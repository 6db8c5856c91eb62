"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes a ``SparkSession`` and the folder holding the input tables
(``raw_events``, ``event_envelopes``, ``feed_responses``, ``api_requests``,
``country_codes``, ``holiday_rules``, one ``<name>.parquet`` each) and returns
a DataFrame. Jobs that store data write under the session's shared
checkpoint folder and return what they read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar import schemas
from clickstar.functions.devices import device_type
from clickstar.functions.text import extract_user_id as extract_user_id_col
from clickstar.functions.users import user_type
from clickstar.operators import cleaning, filters, geo, holidays, identity, quality, windows
from clickstar.plans import clean as clean_plan
from clickstar.plans import accounting, active, daily, refresh, reports, star, visits
from clickstar.session import materialize, read_table, scratch_path
from clickstar.sources import delivery_store, event_store, exports, feed, landings, stages
from clickstar.sources.ledger import Ledger
from clickstar.sources.warehouse import Warehouse
from clickstar.streaming import arrivals

log = logging.getLogger(__name__)

# Parameters of the sample filter jobs.
SAMPLE_EVENT_NAME = "search"
SAMPLE_RANGE = ("2025-12-24 00:00:00", "2025-12-25 00:00:00")
SAMPLE_QUERY_PERIOD = ("2025-12-24 00:00:00", "2025-12-26 00:00:00")


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_events")


def _countries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "country_codes")


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "holiday_rules")


def _deduped(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.dedup_events(cleaning.blank_to_null(_raw(spark, root)))


# --- row cleaning -----------------------------------------------------------------


def fill_blanks(spark: SparkSession, root: str) -> DataFrame:
    """Raw events with NULL browser, os and user id stored as ''."""
    return cleaning.fill_blanks(_raw(spark, root))


def blank_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Raw events with blank browser, os and user id turned into NULL."""
    return cleaning.blank_to_null(_raw(spark, root))


def dedup_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw events over the seven data columns."""
    return cleaning.dedup_events(_raw(spark, root))


def normalize_country(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw country value with its canonical country name."""
    values = _raw(spark, root).select("country_code").distinct()
    return geo.normalize_country(values.withColumn("_keep", F.col("country_code")), _countries(spark, root)).select(
        F.col("_keep").alias("country_code"), "country"
    )


def extract_user_id(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw user id with its first run of digits."""
    values = _raw(spark, root).select("ha_user_id").distinct()
    return values.select("ha_user_id", extract_user_id_col("ha_user_id").alias("user_id"))


def classify_device(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw (browser, os) pair with its device type."""
    pairs = _raw(spark, root).select("browser", "os").distinct()
    return pairs.select("browser", "os", device_type("browser", "os").alias("device_type"))


def classify_user_type(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw user id, its extracted id and whether it is authenticated."""
    values = _raw(spark, root).select("ha_user_id").distinct()
    uid = extract_user_id_col("ha_user_id")
    return values.select("ha_user_id", uid.alias("user_id"), user_type(uid).alias("user_type"))


def filter_event_name(spark: SparkSession, root: str) -> DataFrame:
    """Raw events named exactly 'search'."""
    return filters.filter_event_name(_raw(spark, root), SAMPLE_EVENT_NAME)


def filter_time_range(spark: SparkSession, root: str) -> DataFrame:
    """Raw events on 24 December 2025, both midnights included."""
    return filters.filter_time_range(_raw(spark, root), *SAMPLE_RANGE)


# --- identity -----------------------------------------------------------------------


def backfill_device(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated events with browser and os filled from the visitor's first complete row."""
    return identity.backfill_device(_deduped(spark, root))


def backfill_user_id(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated events with ids extracted and filled from the visitor's first id."""
    rows = _deduped(spark, root).withColumn("ha_user_id", extract_user_id_col("ha_user_id"))
    return identity.backfill_user_id(rows)


def first_known_device(spark: SparkSession, root: str) -> DataFrame:
    """Per visitor, browser and os of its first complete row."""
    return identity.first_known_device(cleaning.blank_to_null(_raw(spark, root)))


def first_known_user(spark: SparkSession, root: str) -> DataFrame:
    """Per visitor, the first extracted user id it carried."""
    rows = _raw(spark, root).withColumn("ha_user_id", extract_user_id_col("ha_user_id"))
    return identity.first_known_user(rows)


def _filled(spark: SparkSession, root: str) -> DataFrame:
    return clean_plan.filled_events(_raw(spark, root), _countries(spark, root))


def conflicting_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Visitors with more than one distinct id after the id backfill."""
    return identity.conflicting_visitors(_filled(spark, root).select(*schemas.CLEAN_COLUMNS))


def latest_user_per_visitor(spark: SparkSession, root: str) -> DataFrame:
    """For each conflicted visitor, the id of its latest row."""
    return identity.latest_user_per_visitor(_filled(spark, root).select(*schemas.CLEAN_COLUMNS))


def conflict_audit(spark: SparkSession, root: str) -> DataFrame:
    """Counts of conflicted visitors, their rows and the rows deleted."""
    return clean_plan.conflict_counts(_filled(spark, root))


def latest_pair_rows(spark: SparkSession, root: str) -> DataFrame:
    """The filled rows of conflicted visitors that carry the winning id."""
    return clean_plan.latest_pair_rows(_filled(spark, root))


def stale_pair_rows(spark: SparkSession, root: str) -> DataFrame:
    """The filled rows deleted because their id is not the visitor's latest."""
    return clean_plan.stale_rows(_filled(spark, root))


def rank_visitor_events(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated events ranked per visitor from most recent to oldest."""
    return identity.rank_visitor_events(dedup_events(spark, root))


def clean_events(spark: SparkSession, root: str) -> DataFrame:
    """The clean stage of the raw events."""
    return clean_plan.clean_events(_raw(spark, root), _countries(spark, root))


def visitor_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per visitor after cleaning: id, event count, first and last time, countries."""
    return reports.visitor_profiles(clean_events(spark, root))


def top_visitors(spark: SparkSession, root: str) -> DataFrame:
    """The ten visitors with the most clean events and their share of all clean events."""
    return reports.top_visitors(clean_events(spark, root))


def approx_visitors_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct visitors per country after cleaning."""
    return reports.approx_visitors_per_country(clean_events(spark, root))


def active_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly active visitors per country, from stored daily sketches."""
    path = scratch_path(spark, "daily-visitors")
    active.store_daily_visitors(clean_events(spark, root), path)
    return active.active_visitors(spark, path)


def sessionize_visits(spark: SparkSession, root: str) -> DataFrame:
    """Each visitor's clean events grouped into visits, split by 30 minutes of inactivity."""
    return visits.sessionize_visits(clean_events(spark, root))


def booking_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How many visitors get from search to booking, and how long each step takes."""
    return visits.booking_funnel(_stored_clean(spark, root))


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of the visitors first seen on a day are active on each later day."""
    return visits.visitor_retention(clean_events(spark, root))


# --- calendar -------------------------------------------------------------------------


def calendar_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of each distinct raw event time."""
    return star.calendar_attributes(_raw(spark, root).select("time").distinct())


def event_date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Dates of the earliest and latest raw event."""
    return holidays.event_date_bounds(_raw(spark, root))


def flag_holidays(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw event date with its holiday flag and rule."""
    dates = _raw(spark, root).select(F.to_date("time").alias("date")).distinct()
    return holidays.flag_holidays(dates, _rules(spark, root)).select("date", "is_holiday", "rule_name")


# --- star schema and reports ------------------------------------------------------------


def _stored_clean(spark: SparkSession, root: str) -> DataFrame:
    """The clean events, written once for the several passes that build a dimension or the fact."""
    return materialize(clean_events(spark, root), "clean-stage")


def dim_device(spark: SparkSession, root: str) -> DataFrame:
    """The device dimension of the clean events."""
    return star.dim_device(_stored_clean(spark, root))


def dim_user(spark: SparkSession, root: str) -> DataFrame:
    """The user dimension of the clean events."""
    return star.dim_user(_stored_clean(spark, root))


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    """The location dimension of the clean events."""
    return star.dim_location(_stored_clean(spark, root), _countries(spark, root))


def dim_event_date(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dimension of the clean events."""
    return star.dim_event_date(_stored_clean(spark, root), _rules(spark, root))


def star_tables(spark: SparkSession, root: str, *dimensions: str) -> dict[str, DataFrame]:
    """The fact table and the named dimensions (all, if none is named), not loaded into a warehouse."""
    tables = _stored_clean(spark, root), _countries(spark, root), _rules(spark, root)
    return star.build_star(*tables, dimensions or tuple(star.LOOKUPS))


def events_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows per country."""
    return reports.events_per_country(star_tables(spark, root, "locations"))


def events_by_user_type(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows by authenticated versus unauthenticated user."""
    return reports.events_by_user_type(star_tables(spark, root, "users"))


def events_by_device_type(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows by device type."""
    return reports.events_by_device_type(star_tables(spark, root, "device_details"))


def events_by_continent(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows and distinct visitors per continent."""
    return reports.events_by_continent(star_tables(spark, root, "locations"))


def events_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows, visitors and users per calendar day."""
    return reports.events_per_day(star_tables(spark, root, "event_date", "users"))


def denormalize_fact(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row resolved to its dimension attributes."""
    return reports.denormalize_fact(star_tables(spark, root))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violation counts of the star tables."""
    return quality.check_constraints(star_tables(spark, root))


def build_report(spark: SparkSession, root: str) -> DataFrame:
    """The two sample reports with their row numbers."""
    return reports.build_report(star_tables(spark, root, "locations", "users"))


def load_daily_increments(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw events day by day into star tables that grow, and return the fact table after the last day."""
    store = daily.DailyStar(spark, scratch_path(spark, "daily-star"))
    daily.load_days(store, _raw(spark, root), _countries(spark, root), _rules(spark, root))
    return store.star()["events"]


# --- fetch windows ----------------------------------------------------------------------


def generate_windows(spark: SparkSession, root: str) -> DataFrame:
    """The consecutive five-minute windows of the period the raw stage was landed for."""
    start, end = windows.stage_period(_raw(spark, root))
    return windows.generate_windows(spark, start, end)


def assign_windows(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated events assigned to the closed five-minute windows of the landed period."""
    raw = _raw(spark, root)
    start, end = windows.stage_period(raw)
    grid = windows.generate_windows(spark, start, end)
    rows = cleaning.dedup_events(raw)
    return windows.assign_windows(rows, grid, start)


def events_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Events each five-minute window should land, edge events counted in both windows."""
    return windows.events_per_window(assign_windows(spark, root))


def label_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each fetched window as a request period and a window id."""
    return windows.label_windows(read_table(spark, root, "feed_responses"))


def validate_periods(spark: SparkSession, root: str) -> DataFrame:
    """Shape and validity of every requested period."""
    return quality.validate_periods(read_table(spark, root, "api_requests"))


def quarantine_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feed envelopes that cannot become event rows, with the reason."""
    return quality.quarantine_feed_rows(read_table(spark, root, "event_envelopes"))


def flatten_events(spark: SparkSession, root: str) -> DataFrame:
    """Feed envelopes with their properties lifted to columns."""
    return cleaning.flatten_events(read_table(spark, root, "event_envelopes"))


def cast_raw_types(spark: SparkSession, root: str) -> DataFrame:
    """Flattened feed envelopes with the event time parsed."""
    return cleaning.cast_raw_types(flatten_events(spark, root))


def nest_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw events turned back into feed envelopes."""
    return cleaning.nest_events(_raw(spark, root))


# --- feed, stages and warehouse ----------------------------------------------------------


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_responses")


def extract_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every envelope of every usable feed fetch."""
    return feed.extract_windows(_feed(spark, root))


def failed_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Feed fetches that landed nothing usable."""
    return feed.failed_fetches(_feed(spark, root))


def fetch_raw_windows(spark: SparkSession, root: str) -> DataFrame:
    """Land every window of the feed as raw-stage chunks and read the stage back."""
    stage = landings.LandedFeed(spark, scratch_path(spark, "raw-stage"))
    stage.land(_feed(spark, root))
    return stage.rows()


def track_landed_windows(spark: SparkSession, root: str) -> DataFrame:
    """Land the feed day by day and list what the raw stage then holds for every window."""
    stage = landings.LandedFeed(spark, scratch_path(spark, "raw-stage"))
    landings.land_by_day(stage, _feed(spark, root))
    return stage.windows()


def write_raw_windows(spark: SparkSession, root: str) -> DataFrame:
    """Store the raw events as one chunk per window and read the stage back."""
    path = scratch_path(spark, "raw-stage")
    stages.write_raw_windows(_raw(spark, root), path)
    return stages.read_raw_stage(spark, path)


def write_stage(spark: SparkSession, root: str) -> DataFrame:
    """Store the clean events as the clean stage and read it back."""
    path = scratch_path(spark, "clean-stage")
    clean_plan.write_clean_stage(_raw(spark, root), _countries(spark, root), path)
    return stages.read_stage(spark, path, schemas.CLEAN)


def _loaded_warehouse(spark: SparkSession, root: str):
    path = scratch_path(spark, "warehouse")
    clean_path = scratch_path(spark, "clean-stage")
    clean_plan.write_clean_stage(_raw(spark, root), _countries(spark, root), clean_path)
    clean = stages.read_stage(spark, clean_path, schemas.CLEAN)
    warehouse, _ = refresh.load_warehouse(spark, clean, _countries(spark, root), _rules(spark, root), path)
    return warehouse


def fact_events(spark: SparkSession, root: str) -> DataFrame:
    """Load the five star tables from the raw events and return the stored fact table."""
    return _loaded_warehouse(spark, root).read("events")


def export_reports(spark: SparkSession, root: str) -> DataFrame:
    """Export both sample reports as datasets and read them back."""
    star_tables_ = _loaded_warehouse(spark, root).star()
    paths = exports.export_reports(reports.report_tables(star_tables_), scratch_path(spark, "reports"))
    return exports.read_exports(spark, paths)


def run_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The whole daily run from the feed to the two reports."""
    return refresh.run_full_refresh(
        spark, _feed(spark, root), _countries(spark, root), _rules(spark, root), scratch_path(spark, "refresh")
    )


def account_for_events(spark: SparkSession, root: str) -> DataFrame:
    """Run the refresh in recorded steps and count what became of every landed event."""
    ledger = Ledger(spark, scratch_path(spark, "refresh-steps"))
    steps = accounting.refresh_in_steps(ledger, _feed(spark, root), _countries(spark, root), _rules(spark, root))
    return accounting.account_for_events(ledger, steps)


def event_cube(spark: SparkSession, root: str) -> DataFrame:
    """Store the counts of events and visitors by all combinations of attributes, and read them back."""
    stored = Warehouse(spark, scratch_path(spark, "event-cube"), {"event_cube": schemas.EVENT_CUBE})
    stored.replace_all({"event_cube": reports.event_cube(_loaded_warehouse(spark, root).star())})
    return stored.read("event_cube")


# --- event store and endpoint ----------------------------------------------------------------


def _envelopes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_envelopes")


def load_event_store(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the keyed event store from the envelopes; empty when the load is refused."""
    try:
        return event_store.load_event_store(_envelopes(spark, root), scratch_path(spark, "event-store")).select(
            *schemas.RAW_COLUMNS
        )
    except quality.ConstraintViolation as refused:
        log.warning("event store not replaced: %s", refused)
        return spark.createDataFrame([], schemas.RAW)


def serve_event_requests(spark: SparkSession, root: str) -> DataFrame:
    """Answer every recorded endpoint request against the envelope store."""
    store = event_store.distinct_store(_envelopes(spark, root))
    return event_store.serve_event_requests(read_table(spark, root, "api_requests"), store)


def count_request_matches(spark: SparkSession, root: str) -> DataFrame:
    """How many stored events each recorded endpoint request matches."""
    store = event_store.distinct_store(_envelopes(spark, root))
    return event_store.count_request_matches(read_table(spark, root, "api_requests"), store)


def upsert_event_store(spark: SparkSession, root: str) -> DataFrame:
    """Merge the envelopes into an event store day by day and return each event as last delivered."""
    envelopes, store = _envelopes(spark, root), delivery_store.DeliveryStore(spark, scratch_path(spark, "delivery-store"))
    for day in delivery_store.delivery_days(envelopes):
        store.merge(envelopes, day)
    return store.read()


def rejected_requests(spark: SparkSession, root: str) -> DataFrame:
    """Endpoint requests that match nothing because their period is malformed, with the reason."""
    return event_store.rejected_requests(read_table(spark, root, "api_requests"))


def query_events(spark: SparkSession, root: str) -> DataFrame:
    """'search' events of 24 and 25 December 2025 from the store, as envelopes."""
    store = event_store.distinct_store(_envelopes(spark, root))
    return filters.query_events(store, SAMPLE_EVENT_NAME, *SAMPLE_QUERY_PERIOD)


def late_arrivals_by_window(spark: SparkSession, root: str) -> DataFrame:
    """Per five-minute event-time window, events and those that arrived late."""
    return arrivals.late_arrivals_by_window(_envelopes(spark, root))


def stale_window_refetch(spark: SparkSession, root: str) -> DataFrame:
    """Fetch windows whose latest usable fetch came before some of their events."""
    return arrivals.stale_window_refetch(_feed(spark, root), _envelopes(spark, root))


def link_people(spark: SparkSession, root: str) -> DataFrame:
    """The person behind each visitor: visitors joined by shared accounts."""
    return identity.link_people(read_table(spark, root, "raw_events"))
