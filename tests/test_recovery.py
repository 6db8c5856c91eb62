"""Damaged feed bodies, refused loads, odd calendar rules and shared accounts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from clickstar.operators.holidays import holiday_dates
from clickstar.operators.identity import link_people
from clickstar.sources import feed, json_files
from pyspark.sql import functions as F

T0 = dt.datetime(2025, 12, 20)
RESPONSES = "fetch_id long, source string, window_start timestamp_ntz, window_end timestamp_ntz, status int, body string"


def _events(spark, *bodies):
    rows = [(i, "s", T0, T0 + dt.timedelta(minutes=5), 200, body) for i, body in enumerate(bodies)]
    return feed.extract_windows(spark.createDataFrame(rows, RESPONSES))


def test_one_bad_element_leaves_its_neighbours_alone(spark):
    # Made-up bodies: a number among the envelopes, and text after the object.
    good = '{"event": "view", "properties": {"time": "2025-12-20 00:01:00"}}'
    rows = _events(spark, f'{{"data": [{good}, 5, {good}]}}').collect()
    assert [r["event"] for r in rows] == ["view", None, "view"]
    assert rows[2]["time"] == "2025-12-20 00:01:00"


@pytest.mark.parametrize("tail", [" and more", '{"data": []}', ', {"data": []}'])
def test_bodies_with_trailing_text_are_unusable(spark, tail):
    body = '{"data": [{"event": "view"}]}'
    assert _events(spark, body + " \n").count() == 1
    assert _events(spark, body + tail).count() == 0


def test_dates_that_a_year_lacks_are_skipped(spark):
    rules = "rule_name string, month int, day_of_month int, weekday int, nth int, observed boolean, first_year int"
    leap = spark.createDataFrame([("leap day", 2, 29, None, None, False, None)], rules)
    dates = holiday_dates(leap, F.lit(2023), F.lit(2025)).collect()
    assert [r["date"] for r in dates] == [dt.date(2024, 2, 29)]


def test_people_are_chains_of_shared_accounts(spark):
    rows = [("c", "7"), ("b", "7"), ("b", "id 8"), ("a", "8"), ("d", "007"), ("e", "0"), ("f", "guest"), ("g", None), ("e", "0")]
    people = link_people(spark.createDataFrame(rows, "unique_visitor_id string, ha_user_id string"))
    expected = {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e", "f": "f", "g": "g"}
    assert sorted(map(tuple, people.collect())) == sorted(expected.items())


def test_broken_feed_files_do_not_pass_unnoticed(spark, scratch):
    # Made-up files: one is cut short.
    whole = '[{"event": "view", "properties": null}, {"event": "search", "properties": {"os": "Linux"}}]'
    for name, text in (("whole", whole), ("broken", whole[:-30])):
        os.makedirs(os.path.join(scratch, "feed"), exist_ok=True)
        with open(os.path.join(scratch, "feed", f"{name}.json"), "w") as file:
            file.write(text)
    assert json_files.read_json_envelopes(spark, os.path.join(scratch, "feed", "whole.json")).count() == 2
    with pytest.raises(Exception, match="(?i)malformed"):
        json_files.read_json_envelopes(spark, os.path.join(scratch, "feed")).collect()
    kept = json_files.read_json_envelopes(spark, os.path.join(scratch, "feed"), skip_broken=True).collect()
    assert [r["event"] for r in kept if r["event"]].count("search") == 1
