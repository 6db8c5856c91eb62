"""Event-time parsing and formatting, window labels and request-period checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event time text as the feed sends it: a date, optionally followed by ' ' or 'T', a
# one- or two-digit hour, ':mm:ss' and an optional fraction of one to six digits.
EVENT_TIME_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{1,2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?)?\z"

# A request-period bound: year four digits, the other fields one or two digits.
PERIOD_BOUND_TEXT = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"

# Output formats: event time as text, and the compact form used in window ids.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
WINDOW_ID_FORMAT = "yyyyMMdd'T'HHmmss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _group(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx)


def parse_event_time(text: Column | str) -> Column:
    """Parse feed time text to ``timestamp_ntz``; NULL for anything not accepted.

    Accepted: ``yyyy-MM-dd``, then ' ' or 'T', a one- or two-digit hour,
    ``:mm:ss``, then optionally '.' and one to six fraction digits; or the date
    alone, meaning midnight. The date and time must exist.
    """
    t = _col(text)
    ok = t.rlike(EVENT_TIME_TEXT)
    year = _group(t, EVENT_TIME_TEXT, 1).cast("int")
    month = _group(t, EVENT_TIME_TEXT, 2).cast("int")
    day = _group(t, EVENT_TIME_TEXT, 3).cast("int")
    hour_text = _group(t, EVENT_TIME_TEXT, 4)
    has_clock = hour_text != F.lit("")
    hour = F.when(has_clock, hour_text.cast("int")).otherwise(F.lit(0))
    minute = F.when(has_clock, _group(t, EVENT_TIME_TEXT, 5).cast("int")).otherwise(F.lit(0))
    whole = F.when(has_clock, _group(t, EVENT_TIME_TEXT, 6)).otherwise(F.lit("0"))
    seconds = F.concat(whole, _group(t, EVENT_TIME_TEXT, 7)).cast("decimal(16,6)")
    # make_timestamp reads second 60 as the next minute; such a time does not exist here.
    ok = ok & (whole.cast("int") < F.lit(60))
    return F.when(ok, F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds))


def format_event_time(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, plus '.' and six digits only when the fraction is not zero."""
    full = F.date_format(_col(ts), EVENT_TIME_FORMAT + ".SSSSSS")
    return F.regexp_replace(full, r"\.000000$", "")


def window_id(start: Column | str, end: Column | str) -> Column:
    """Window id such as ``20251220T000000_20251220T000500``."""
    return F.concat(
        F.date_format(_col(start), WINDOW_ID_FORMAT),
        F.lit("_"),
        F.date_format(_col(end), WINDOW_ID_FORMAT),
    )


def request_period(start: Column | str, end: Column | str) -> Column:
    """The ``start::end`` text a window is requested with."""
    return F.concat(
        F.date_format(_col(start), EVENT_TIME_FORMAT),
        F.lit("::"),
        F.date_format(_col(end), EVENT_TIME_FORMAT),
    )


def parse_period_bound(text: Column | str) -> Column:
    """A request-period bound as ``timestamp_ntz``; NULL unless it is valid."""
    t = _col(text)
    parts = [_group(t, PERIOD_BOUND_TEXT, i).cast("int") for i in range(1, 7)]
    ok = t.rlike(PERIOD_BOUND_TEXT) & (parts[5] < F.lit(60))
    return F.when(ok, F.try_make_timestamp_ntz(*parts))


def is_valid_period_bound(text: Column | str) -> Column:
    """True when the whole text is an existing date and time, year-month-day hour:minute:second.

    The year has four digits and the other fields one or two; no fraction,
    zone, padding or other text is allowed. NULL input gives NULL.
    """
    t = _col(text)
    return F.when(t.isNotNull(), parse_period_bound(t).isNotNull())
