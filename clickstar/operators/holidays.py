"""National holidays from a table of calendar rules.

A rule table has columns ``rule_name, month, day_of_month, weekday, nth,
observed, first_year``. A fixed rule names a day of the month, moved to the
Friday before when it falls on a Saturday and the Monday after on a Sunday if
``observed``; a floating rule names the ``nth`` ``weekday`` (0 = Monday) of the
month, ``-1`` meaning the last. The calendar spans whole years, so its size
depends on the rules and the period covered, never on the event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _weekday(d: Column) -> Column:
    """0 = Monday ... 6 = Sunday (``dayofweek`` is 1 = Sunday ... 7 = Saturday)."""
    return F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7))


def holiday_dates(rules: DataFrame, first_year: Column, last_year: Column) -> DataFrame:
    """``(date, rule_name)`` for every rule and year from ``first_year`` to ``last_year``; dates a year lacks are left out."""
    years = rules.withColumn("year", F.explode(F.sequence(first_year, last_year)))
    years = years.where(F.col("first_year").isNull() | (F.col("year") >= F.col("first_year")))
    month_start = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    exists = F.col("day_of_month") <= F.dayofmonth(F.last_day(month_start))
    fixed = F.when(exists, F.make_date(F.col("year"), F.col("month"), F.col("day_of_month")))
    observed = (
        F.when(~F.col("observed"), fixed)
        .when(F.dayofweek(fixed) == F.lit(7), F.date_sub(fixed, 1))
        .when(F.dayofweek(fixed) == F.lit(1), F.date_add(fixed, 1))
        .otherwise(fixed)
    )
    first_match = F.date_add(month_start, F.pmod(F.col("weekday") - _weekday(month_start) + F.lit(7), F.lit(7)))
    nth = F.date_add(first_match, (F.col("nth") - F.lit(1)) * F.lit(7))
    month_end = F.last_day(month_start)
    last = F.date_sub(month_end, F.pmod(_weekday(month_end) - F.col("weekday") + F.lit(7), F.lit(7)))
    floating = F.when(F.col("nth") == F.lit(-1), last).otherwise(nth)
    date = F.when(F.col("day_of_month").isNotNull(), observed).otherwise(floating)
    return years.select(date.alias("date"), F.col("rule_name")).where(F.col("date").isNotNull())


def flag_holidays(dates: DataFrame, rules: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``is_holiday`` and ``rule_name`` to each distinct date of ``dates``.

    The calendar runs from the earliest date's year to one year past the latest,
    since a New Year's Day on a Saturday is observed on 31 December before it.
    """
    bounds = dates.select(F.year(F.min(date_col)).alias("lo"), F.year(F.max(date_col)).alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select(F.col("hi") + F.lit(1)).scalar()
    calendar = holiday_dates(rules, lo, hi).groupBy("date").agg(F.min("rule_name").alias("rule_name"))
    flagged = dates.join(calendar.withColumnRenamed("date", date_col), date_col, "left")
    return flagged.withColumn("is_holiday", F.col("rule_name").isNotNull())


def event_date_bounds(events: DataFrame, time_col: str = "time") -> DataFrame:
    """One row: ``min_date`` and ``max_date``, the dates of the least and greatest time."""
    return events.agg(
        F.to_date(F.min(time_col)).alias("min_date"), F.to_date(F.max(time_col)).alias("max_date")
    )
