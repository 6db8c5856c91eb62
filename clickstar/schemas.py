"""Declared schemas for every shape an event takes, and for the star schema.

Schemas are always declared, never inferred, so a feed with reordered,
missing or extra keys still binds by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six properties an event carries, in feed order.
PROPERTY_FIELDS = ("time", "unique_visitor_id", "ha_user_id", "browser", "os", "country_code")

PROPERTIES = T.StructType([T.StructField(name, T.StringType()) for name in PROPERTY_FIELDS])

# One feed envelope: {"event": ..., "properties": {...}}.
ENVELOPE = T.StructType([
    T.StructField("event", T.StringType()),
    T.StructField("properties", PROPERTIES),
])

# The seven data columns of the raw stage, in stage order.
RAW_COLUMNS = ("event", "time", "unique_visitor_id", "ha_user_id", "browser", "os", "country_code")
RAW = T.StructType([
    T.StructField("event", T.StringType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("unique_visitor_id", T.StringType()),
    T.StructField("ha_user_id", T.StringType()),
    T.StructField("browser", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("country_code", T.StringType()),
])

# The raw stage as stored: the data columns plus the window a row was landed in.
RAW_STAGE = T.StructType(RAW.fields + [T.StructField("window_id", T.StringType())])

# The clean stage: the raw columns with the canonical `country` in place of `country_code`.
CLEAN_COLUMNS = ("event", "time", "unique_visitor_id", "ha_user_id", "browser", "os", "country")
CLEAN = T.StructType(RAW.fields[:-1] + [T.StructField("country", T.StringType())])

# Key of an event in the keyed event store.
EVENT_KEY = ("event", "time", "unique_visitor_id")

# Star schema: one fact table and four dimensions.
FACT = T.StructType([
    T.StructField("event", T.StringType()),
    T.StructField("event_date_key", T.LongType()),
    T.StructField("unique_visitor_id", T.StringType()),
    T.StructField("ha_user_key", T.LongType()),
    T.StructField("location_key", T.LongType()),
    T.StructField("device_key", T.LongType()),
])
DEVICE_DETAILS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("browser", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("device_type", T.StringType()),
])
LOCATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("official_country_name", T.StringType()),
])
USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ha_user_id", T.StringType()),
])
EVENT_DATE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("date", T.DateType()),
    T.StructField("month", T.StringType()),
    T.StructField("is_holiday", T.BooleanType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.StringType()),
    T.StructField("day", T.StringType()),
])

STAR_TABLES = {
    "events": FACT,
    "device_details": DEVICE_DETAILS,
    "locations": LOCATIONS,
    "users": USERS,
    "event_date": EVENT_DATE,
}

# A report: a label and its event count.
REPORT = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("nevents", T.LongType()),
])

# Counts of fact rows and visitors by day, country, device type and user type, with subtotals.
EVENT_CUBE = T.StructType([
    T.StructField("grouped_by", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("user_type", T.StringType()),
    T.StructField("nevents", T.LongType()),
    T.StructField("nvisitors", T.LongType()),
])
