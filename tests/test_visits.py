"""Visit reports and the delivery store on rows worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from clickstar.plans import visits
from clickstar.session import scratch_path
from clickstar.sources import delivery_store


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2026-01-{text}")


def events(spark, rows):
    return spark.createDataFrame(
        [(visitor, event, at(time)) for visitor, event, time in rows],
        "unique_visitor_id string, event string, time timestamp_ntz",
    )


def test_visits_split_after_thirty_minutes(spark):
    rows = events(spark, [
        ("a", "view", "01 23:50:00"), ("a", "search", "01 23:50:00"), ("a", "view", "02 00:20:00"),
        ("a", "booking", "02 00:50:01"), ("b", "view", "01 10:00:00"),
    ])
    found = sorted(tuple(r) for r in visits.sessionize_visits(rows).collect())
    assert found == [
        ("a", at("01 23:50:00"), at("02 00:20:00"), 3, "search", "view"),
        ("a", at("02 00:50:01"), at("02 00:50:01"), 1, "booking", "booking"),
        ("b", at("01 10:00:00"), at("01 10:00:00"), 1, "view", "view"),
    ]


def test_funnel_steps_come_in_order(spark):
    rows = events(spark, [
        ("a", "search", "01 10:00:00"), ("a", "listing_view", "01 09:00:00"), ("a", "listing_view", "01 10:00:30"),
        ("b", "search", "01 10:00:00"), ("b", "listing_view", "01 10:00:00"), ("b", "booking", "01 11:00:00"),
        ("c", "listing_view", "01 10:00:00"),
    ])
    found = sorted(tuple(r) for r in visits.booking_funnel(rows).collect())
    assert found == [(1, "search", 2, None), (2, "listing_view", 2, 15.0), (3, "booking_request", 0, None), (4, "booking", 0, None)]
    assert [r.nvisitors for r in visits.booking_funnel(rows.limit(0)).collect()] == [0, 0, 0, 0]


def test_retention_counts_a_visitor_once_a_day(spark):
    rows = events(spark, [
        ("a", "view", "01 10:00:00"), ("a", "view", "03 10:00:00"), ("a", "view", "03 11:00:00"), ("b", "view", "01 12:00:00"),
    ])
    found = sorted(tuple(r) for r in visits.visitor_retention(rows).collect())
    assert found == [(dt.date(2026, 1, 1), 0, 2, 2, 1.0), (dt.date(2026, 1, 1), 2, 2, 1, 0.5)]


@pytest.fixture
def envelopes(spark):
    def envelope(received, time, user, browser="Firefox"):
        return "view", (time, "v1", user, browser, "Linux", "DE"), at(received)

    return spark.createDataFrame(
        [envelope("02 08:00:00", "2026-01-01 10:00:00", "7"), envelope("03 08:00:00", "2026-01-01 10:00:00", None),
         envelope("03 08:00:00", "2026-01-02 10:00:00", "7"), envelope("03 08:00:00", "2026-01-02 10:00:00", "8"),
         envelope("03 09:00:00", "not a time", "7")],
        "event string, properties struct<time: string, unique_visitor_id: string, ha_user_id: string, browser: string,"
        " os: string, country_code: string>, received_at timestamp_ntz",
    )


def test_merging_days_again_or_in_another_order_changes_nothing(spark, envelopes):
    days = delivery_store.delivery_days(envelopes)
    assert days == [dt.date(2026, 1, 2), dt.date(2026, 1, 3)]
    for order in (days, [*reversed(days), days[0]]):
        store = delivery_store.DeliveryStore(spark, scratch_path(spark, "delivery-test"))
        for day in order:
            store.merge(envelopes, day)
        found = sorted((r.time, r.ha_user_id) for r in store.read().collect())
        assert found == [(at("01 10:00:00"), None), (at("02 10:00:00"), "8")]
        assert [r.time_text for r in spark.read.parquet(f"{store.parts.root}/quarantine").collect()] == ["not a time"]


def test_a_merge_rewrites_only_its_event_days(spark, envelopes):
    store = delivery_store.DeliveryStore(spark, scratch_path(spark, "delivery-test"))
    first, second = delivery_store.delivery_days(envelopes)
    store.merge(envelopes.where("properties.time != '2026-01-01 10:00:00'"), second)
    files = set(store.read().inputFiles())
    store.merge(envelopes, first)
    assert files < set(store.read().inputFiles())


def test_a_period_reads_only_its_event_days(spark, envelopes):
    store = delivery_store.DeliveryStore(spark, scratch_path(spark, "delivery-test"))
    for day in delivery_store.delivery_days(envelopes):
        store.merge(envelopes, day)
    found = store.read("2026-01-02 00:00:00", "2026-01-02 12:00:00")
    assert [r.time for r in found.collect()] == [at("02 10:00:00")]
    assert all("event_day=2026-01-02" in path for path in found.inputFiles())


def test_a_merge_reads_each_envelope_once(spark, envelopes):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(event):
        reads.add(1)
        return event

    first, _ = delivery_store.delivery_days(envelopes)
    store = delivery_store.DeliveryStore(spark, scratch_path(spark, "delivery-test"))
    store.merge(envelopes.withColumn("event", seen.asNondeterministic()("event")), first)
    assert store.read().count() == 1
    assert reads.value == envelopes.count()
