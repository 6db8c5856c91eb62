"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickstar.functions import (
    blank_to_null,
    device_type,
    extract_user_id,
    format_event_time,
    is_valid_period_bound,
    parse_event_time,
    window_id,
)
from clickstar.operators.geo import normalize_country
from clickstar.operators.holidays import flag_holidays
from tests.test_golden import COUNTRIES, COUNTRY_SCHEMA, RULE_SCHEMA, RULES


# Every id, device, time text and country value below is made up for the tests.


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_blank_to_null_keeps_other_values(spark):
    values = ["", "   ", "\t\n", "  ", " x ", "Chrome", None]
    assert _one(spark, blank_to_null, values) == [None, None, None, None, " x ", "Chrome", None]


def test_extract_user_id(spark):
    values = ["u12x9", "-5", "12.0", "abc", "", "0042", " 42", "١٢", "1" * 30, None]
    assert _one(spark, extract_user_id, values) == ["12", "5", "12", None, None, "0042", "42", "١٢", "1" * 30, None]


@pytest.mark.parametrize(
    "browser,os,expected",
    [
        ("Mobile Safari", "Windows Phone", "unknown"),
        ("Mobile Safari", None, "mobile"),
        (None, "  ANDROID\t", "mobile"),
        ("Chrome", "Android 10", "desktop"),
        ("Safari", "iOS", "desktop"),
        ("Chrome", "", "unknown"),
        (None, None, "unknown"),
        ("CHROME MOBILE", " android ", "mobile"),
    ],
)
def test_device_type(spark, browser, os, expected):
    df = spark.createDataFrame([(browser, os)], "browser string, os string")
    assert df.select(device_type("browser", "os")).first()[0] == expected


def test_parse_event_time(spark):
    values = [
        "2025-12-20 00:01:05",
        "2025-12-20T00:01:05",
        "2025-12-20 7:01:05",
        "2025-12-20 00:01:05.5",
        "2025-12-20 00:01:05.123456",
        "2025-12-20",
        "2025-02-30 00:00:00",
        "2025-12-20 24:00:00",
        "2025-12-20 00:00:60",
        "1766188800",
        "24/12/2025 10:00",
        "",
        "2025-12-20 00:01:05\n",
        None,
    ]
    got = _one(spark, parse_event_time, values)
    assert got == [
        dt.datetime(2025, 12, 20, 0, 1, 5),
        dt.datetime(2025, 12, 20, 0, 1, 5),
        dt.datetime(2025, 12, 20, 7, 1, 5),
        dt.datetime(2025, 12, 20, 0, 1, 5, 500000),
        dt.datetime(2025, 12, 20, 0, 1, 5, 123456),
        dt.datetime(2025, 12, 20),
        None, None, None, None, None, None, None, None,
    ]


def test_format_event_time_round_trip(spark):
    values = [dt.datetime(2025, 12, 20, 1, 2, 3), dt.datetime(2025, 12, 20, 1, 2, 3, 500000)]
    assert _one(spark, format_event_time, values, "timestamp_ntz") == ["2025-12-20 01:02:03", "2025-12-20 01:02:03.500000"]
    back = _one(spark, lambda c: parse_event_time(format_event_time(c)), values, "timestamp_ntz")
    assert back == values


def test_period_bounds(spark):
    values = ["2020-1-2 3:4:5", "2020-02-30 00:00:00", "2020-10-22", "2020-10-22 00:00:00.5", " 2020-10-22 00:00:00", "2020-10-22 00:00:00", None]
    assert _one(spark, is_valid_period_bound, values) == [True, False, False, False, False, True, None]


def test_window_id(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 10, 22), dt.datetime(2020, 10, 22, 0, 5))], "s timestamp_ntz, e timestamp_ntz")
    assert df.select(window_id("s", "e")).first()[0] == "20201022T000000_20201022T000500"


def test_normalize_country(spark):
    countries = spark.createDataFrame(COUNTRIES, COUNTRY_SCHEMA)
    values = ["CA", "ca", "Canada", "usa", "840", "Kingdom of the Netherlands", " US", "XX", None]
    df = spark.createDataFrame([(v,) for v in values], "country_code string").withColumn("orig", F.col("country_code"))
    got = {r["orig"]: r["country"] for r in normalize_country(df, countries).collect()}
    assert got == {
        "CA": "Canada", "ca": "Canada", "Canada": "Canada", "usa": "United States", "840": "United States",
        "Kingdom of the Netherlands": "Netherlands", " US": "Unknown", "XX": "Unknown", None: "Unknown",
    }
    with pytest.raises(Exception):
        normalize_country(df.where(F.col("orig") == "XX"), countries, on_unknown="raise").collect()


def test_holidays(spark):
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    true_days = ["2020-07-03", "2020-10-12", "2020-11-26", "2021-12-31", "2024-01-15"]
    false_days = ["2020-07-04", "2020-10-22", "2022-01-01", "2024-06-19"]
    dates = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in true_days + false_days], "date date")
    got = {r["date"].isoformat(): r["is_holiday"] for r in flag_holidays(dates, rules).collect()}
    assert got == {**{d: True for d in true_days}, **{d: False for d in false_days}}
