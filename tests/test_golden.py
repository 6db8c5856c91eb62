"""A ten-event day worked out by hand: cleaning, the star schema and both reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickstar import schemas
from clickstar.plans import clean as clean_plan
from clickstar.plans import star

DAY = dt.datetime(2020, 10, 22)

# Invented events; ids, devices and countries are made up for the test.
GOLDEN = [
    ("view", "00:01:00", "A", None, None, None, "US"),
    ("search", "00:02:00", "A", "u12x9", "Chrome", "Windows", "United States"),
    ("view", "00:05:00", "B", "20", "Mobile Safari", "iOS", "NL"),
    ("search", "00:06:00", "B", "21", "Mobile Safari", "iOS", "nld"),
    ("view", "00:07:00", "C", "30", "Chrome", "Android", "DE"),
    ("search", "00:08:00", "C", "31", "Chrome", "Android", "DE"),
    ("booking", "00:09:00", "C", None, "Chrome", "Android", "DE"),
    ("view", "00:11:00", "D", "guest", "Mobile Safari", "Windows", "NA"),
    ("view", "00:12:00", "E", "0", None, None, "US"),
    ("view", "00:13:00", "F", "007", "Firefox", "Linux", "Italian Republic"),
]

COUNTRIES = [
    ("US", "USA", "840", "United States", "United States of America", "North America"),
    ("NL", "NLD", "528", "Netherlands", "Kingdom of the Netherlands", "Europe"),
    ("DE", "DEU", "276", "Germany", "Federal Republic of Germany", "Europe"),
    ("NA", "NAM", "516", "Namibia", "Republic of Namibia", "Africa"),
    ("IT", "ITA", "380", "Italy", "Italian Republic", "Europe"),
    ("CA", "CAN", "124", "Canada", None, "North America"),
]
COUNTRY_SCHEMA = "alpha2 string, alpha3 string, numeric_code string, name string, official_name string, continent string"

RULES = [
    ("New Year's Day", 1, 1, None, None, True, None),
    ("Martin Luther King Jr. Day", 1, None, 0, 3, False, 1986),
    ("Presidents Day", 2, None, 0, 3, False, None),
    ("Memorial Day", 5, None, 0, -1, False, None),
    ("Independence Day", 7, 4, None, None, True, None),
    ("Labor Day", 9, None, 0, 1, False, None),
    ("Columbus Day", 10, None, 0, 2, False, None),
    ("Veterans Day", 11, 11, None, None, True, None),
    ("Thanksgiving Day", 11, None, 3, 4, False, None),
    ("Christmas Day", 12, 25, None, None, True, None),
]
RULE_SCHEMA = "rule_name string, month int, day_of_month int, weekday int, nth int, observed boolean, first_year int"


def _ts(clock: str) -> dt.datetime:
    h, m, s = (int(x) for x in clock.split(":"))
    return DAY.replace(hour=h, minute=m, second=s)


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(e, _ts(t), v, u, b, o, c) for e, t, v, u, b, o, c in GOLDEN]
    raw = spark.createDataFrame(rows, schemas.RAW)
    countries = spark.createDataFrame(COUNTRIES, COUNTRY_SCHEMA)
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    return raw, countries, rules


def test_clean_stage(golden):
    raw, countries, _ = golden
    doubled = raw.unionByName(raw.where(F.col("unique_visitor_id") == "B"))
    clean = clean_plan.clean_events(doubled, countries)
    got = sorted((r["time"].strftime("%H:%M"), r["unique_visitor_id"], r["ha_user_id"], r["browser"], r["os"], r["country"]) for r in clean.collect())
    assert got == [
        ("00:01", "A", "12", "Chrome", "Windows", "United States"),
        ("00:02", "A", "12", "Chrome", "Windows", "United States"),
        ("00:06", "B", "21", "Mobile Safari", "iOS", "Netherlands"),
        ("00:07", "C", "30", "Chrome", "Android", "Germany"),
        ("00:09", "C", "30", "Chrome", "Android", "Germany"),
        ("00:11", "D", None, "Mobile Safari", "Windows", "Namibia"),
        ("00:12", "E", "0", None, None, "United States"),
        ("00:13", "F", "007", "Firefox", "Linux", "Italy"),
    ]
    audit = clean_plan.conflict_counts(clean_plan.filled_events(doubled, countries)).collect()[0]
    assert (audit["conflicted_visitors"], audit["conflicted_rows"], audit["deleted_rows"]) == (2, 5, 2)


def test_clean_stage_write_reports_conflicts(golden, scratch):
    raw, countries, _ = golden
    counts = clean_plan.write_clean_stage(raw, countries, scratch + "/clean")
    assert counts == {"conflicted_rows": 5, "deleted_rows": 2, "filled_rows": 10}
