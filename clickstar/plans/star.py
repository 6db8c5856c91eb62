"""The star schema: four dimensions with dense keys and one fact row per clean event.

Dimensions are distinct members numbered densely from 1 in natural-key order
(binary order for text). ``event_date`` has one member per distinct
timestamp, so it is about as large as the fact; keys come from a
range-partitioned numbering rather than a global sort. Dimensions are stored
before the fact is joined to them, so Spark knows their bytes: it broadcasts
the small ones and splits skewed partitions of the others. Sorted times take few
bytes on disk but many in memory, so ``event_date`` is never broadcast (the
``merge`` hints here and where the stored star is read).
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar import schemas
from clickstar.functions.calendar import calendar_columns
from clickstar.functions.devices import device_type
from clickstar.operators.geo import country_attributes
from clickstar.operators.holidays import flag_holidays
from clickstar.operators.keys import new_member_keys


def dim_device(clean: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Distinct complete (browser, os) pairs, compared exactly, with their device type.

    Here and in the other dimensions, only the members that ``known`` lacks are
    returned, with the ids that follow its greatest.
    """
    pairs = clean.select("browser", "os").where(F.col("browser").isNotNull() & F.col("os").isNotNull()).distinct()
    keyed = new_member_keys(pairs, ["browser", "os"], known)
    return keyed.select("id", "browser", "os", device_type("browser", "os").alias("device_type"))


def dim_user(clean: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Distinct non-null user ids as exact text ('007' and '7' differ)."""
    users = clean.select("ha_user_id").where(F.col("ha_user_id").isNotNull()).distinct()
    return new_member_keys(users, ["ha_user_id"], known).select("id", "ha_user_id")


def dim_location(clean: DataFrame, country_codes: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Distinct countries with continent and official name ('Unknown' maps to itself)."""
    countries = clean.select("country").distinct()
    enriched = countries.join(country_attributes(country_codes), "country", "left")
    keyed = new_member_keys(enriched, ["country"], known)
    return keyed.select(
        "id",
        "country",
        F.coalesce(F.col("continent"), F.lit("Unknown")).alias("continent"),
        F.coalesce(F.col("official_country_name"), F.col("country")).alias("official_country_name"),
    )


def calendar_attributes(times: DataFrame) -> DataFrame:
    """``time`` with its date, month name, year, quarter and weekday name."""
    cal = calendar_columns("time")
    return times.select("time", *[cal[c].alias(c) for c in ("date", "month", "year", "quarter", "day")])


def dim_event_date(clean: DataFrame, holiday_rules: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One member per distinct timestamp, with calendar parts and the holiday flag."""
    times = calendar_attributes(clean.select("time").distinct())
    days = flag_holidays(times.select("date").distinct(), holiday_rules).select("date", "is_holiday")
    flagged = times.join(days, "date", "left")
    keyed = new_member_keys(flagged, ["time"], known)
    return keyed.select(*[f.name for f in schemas.EVENT_DATE.fields])


# Per dimension: the clean columns that name a member, and the fact's key column.
LOOKUPS = {
    "locations": (["country"], "location_key"),
    "device_details": (["browser", "os"], "device_key"),
    "users": (["ha_user_id"], "ha_user_key"),
    "event_date": (["time"], "event_date_key"),
}


def fact_rows(clean: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One fact row per clean row, each attribute replaced by its dimension key.

    A NULL user id, or a browser or os that is NULL, gives a NULL key. The keys
    of dimensions that ``dims`` lacks are left out.
    """
    rows = clean
    for name, dim in dims.items():
        members, key = LOOKUPS[name]
        lookup = dim.select(*members, F.col("id").alias(key))
        rows = rows.join(lookup.hint("merge") if name == "event_date" else lookup, members, "left")
    return rows.select(*[f.name for f in schemas.FACT.fields if f.name in rows.columns])


def build_star(
    clean: DataFrame, country_codes: DataFrame, holiday_rules: DataFrame, dimensions: Collection[str] = tuple(LOOKUPS)
) -> dict[str, DataFrame]:
    """The star tables: ``events`` plus the named ``dimensions``, by default all four."""
    build = {
        "locations": lambda: dim_location(clean, country_codes),
        "device_details": lambda: dim_device(clean),
        "users": lambda: dim_user(clean),
        "event_date": lambda: dim_event_date(clean, holiday_rules),
    }
    dims = {name: build[name]() for name in dimensions}
    return {"events": fact_rows(clean, dims), **dims}
