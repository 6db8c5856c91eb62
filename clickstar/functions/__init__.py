"""Column expressions: JVM-side building blocks that stay inside whole-stage codegen."""

from clickstar.functions.calendar import calendar_columns
from clickstar.functions.devices import device_type
from clickstar.functions.text import blank_to_null, extract_user_id, is_blank, strip_unicode
from clickstar.functions.times import (
    format_event_time,
    is_valid_period_bound,
    parse_event_time,
    request_period,
    window_id,
)

__all__ = [
    "blank_to_null",
    "calendar_columns",
    "device_type",
    "extract_user_id",
    "format_event_time",
    "is_blank",
    "is_valid_period_bound",
    "parse_event_time",
    "request_period",
    "strip_unicode",
    "window_id",
]
