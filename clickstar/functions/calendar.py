"""Calendar attributes of an event timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(time: Column | str = "time") -> dict[str, Column]:
    """date, English month name, year, quarter like '2025Q4' and English weekday name."""
    t = F.col(time) if isinstance(time, str) else time
    return {
        "date": F.to_date(t),
        "month": F.date_format(t, "MMMM"),
        "year": F.year(t).cast("int"),
        "quarter": F.concat(F.year(t).cast("string"), F.lit("Q"), F.quarter(t).cast("string")),
        "day": F.date_format(t, "EEEE"),
    }
