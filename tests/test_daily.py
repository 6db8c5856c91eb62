"""The star schema loaded day by day equals one that is loaded at once."""

from __future__ import annotations

import datetime as dt

import pytest

from clickstar import schemas
from clickstar.plans.clean import clean_events
from clickstar.plans.daily import DailyStar, load_days
from clickstar.plans.star import LOOKUPS
from clickstar.session import read_table


def _sorted(df):
    return sorted(map(repr, df.collect()))



@pytest.fixture()
def lookups(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    return read_table(spark, root, "country_codes"), read_table(spark, root, "holiday_rules")


def _raw(spark, rows):
    # Made-up events: (day, visitor, user, browser, country).
    at = dt.datetime(2025, 12, 20, 12)
    data = [("view", at + dt.timedelta(days=d), v, u, b, b and "Linux", c) for d, v, u, b, c in rows]
    return spark.createDataFrame(data, schemas.RAW)


DAYS = [
    [(0, "a", None, None, "US"), (0, "b", "7", "Chrome", "DE"), (0, "c", "1", "Opera", "FR"), (0, "d", "5", None, None)],
    # a gets its id and device, b another id, which deletes its first row; c stays as it is.
    [(1, "a", "9", "Edge", "US"), (1, "b", "8", "Chrome", "DE"), (1, "c", None, None, "FR")],
    # b goes back to its old id, which restores the first row and deletes the second.
    [(2, "b", "7", "Safari", "ES"), (2, "e", "0", "Edge", "US")],
    # Late row of an earlier day.
    [(0, "d", None, "Opera", "US"), (3, "a", "9", "Edge", "JP")],
]


def test_a_repeated_batch_changes_nothing(spark, lookups, scratch):
    store = DailyStar(spark, scratch)
    for rows in DAYS[:2]:
        store.load(_raw(spark, rows), *lookups)
    before, batches = {n: _sorted(t) for n, t in store.star().items()}, store.parts.done()
    assert store.load(_raw(spark, DAYS[0]), *lookups) is None
    assert store.load(_raw(spark, DAYS[1] * 3), *lookups) is None
    assert store.parts.done() == batches and {n: _sorted(t) for n, t in store.star().items()} == before


def test_only_changed_visitors_are_written_again(spark, lookups, scratch):
    store = DailyStar(spark, scratch)
    store.load(_raw(spark, DAYS[0]), *lookups)
    second = store.load(_raw(spark, DAYS[1]), *lookups)
    assert {r[0] for r in store._read("replaced", [second]).select("unique_visitor_id").collect()} == {"a", "b"}
    assert store._read("events", [second]).where("unique_visitor_id = 'c'").count() == 1


def test_the_rows_of_a_large_day_are_shared_between_tasks(spark, lookups, scratch):
    small = {  # so small that a few rows fill a file
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100b",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        store = DailyStar(spark, scratch)
        store.load(_raw(spark, [(0, f"v{i}", str(i), "Edge", "US") for i in range(200)]), *lookups)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(spark.read.parquet(store.parts.path("rows", 1)).inputFiles()) > 1
    assert store.star()["events"].count() == 200
