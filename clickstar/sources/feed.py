"""The event feed: fetch responses unwrapped into envelope rows.

A feed response is one fetch of one five-minute window from one feed source;
its body is ``{"data": [envelope, ...]}``. Bodies are parsed on the executors
with a declared schema, so properties bind by name: absent keys and JSON null
give NULL, extra keys are ignored, escaped characters are decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar import schemas
from clickstar.functions.times import parse_event_time, window_id

OK_STATUS = 200


def is_json_object(body: Column | str) -> Column:
    """True when the whole text is one JSON object (not an error page, cut short or followed by more text)."""
    c = F.col(body) if isinstance(body, str) else body
    alone = F.size(F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>")) == F.lit(1)
    return F.coalesce(F.json_object_keys(c).isNotNull() & alone, F.lit(False))


def usable(feed: DataFrame) -> Column:
    """A fetch is usable when it returned 200 with a JSON object body."""
    return (F.col("status") == F.lit(OK_STATUS)) & is_json_object("body")


def extract_windows(feed: DataFrame) -> DataFrame:
    """One row per envelope of every usable fetch, repeated fetches included.

    Columns: fetch_id, source, window_start, window_end, event and the six
    properties as text. A body without ``data`` or with an empty array gives no rows.
    Each element is parsed on its own: one that is no envelope gives a row of
    nulls and leaves its neighbours alone.
    """
    element = F.explode(F.from_json("body", "data array<string>").getField("data"))
    parsed = feed.where(usable(feed)).select(
        "fetch_id",
        "source",
        F.col("window_start").cast("timestamp_ntz").alias("window_start"),
        F.col("window_end").cast("timestamp_ntz").alias("window_end"),
        element.alias("e"),
    ).withColumn("e", F.from_json("e", schemas.ENVELOPE))
    return parsed.select(
        "fetch_id",
        "source",
        "window_start",
        "window_end",
        F.col("e.event").alias("event"),
        *[F.col("e.properties").getField(p).alias(p) for p in schemas.PROPERTY_FIELDS],
    )


def failed_fetches(feed: DataFrame) -> DataFrame:
    """Fetches that landed nothing usable, and whether a later usable fetch exists.

    ``reason`` is 'status' for a non-200 status, else 'bad_body'. ``refetched``
    is true when the same source and window were fetched again later (greater
    ``fetched_at``) with a usable response.
    """
    ok = usable(feed)
    latest_ok = feed.where(ok).groupBy("source", "window_start").agg(F.max("fetched_at").alias("_latest_ok"))
    failed = feed.where(~ok).withColumn(
        "reason", F.when(F.col("status") != F.lit(OK_STATUS), F.lit("status")).otherwise(F.lit("bad_body"))
    )
    joined = failed.join(latest_ok, ["source", "window_start"], "left")
    return joined.select(
        "fetch_id",
        "source",
        F.col("window_start").cast("timestamp_ntz").alias("window_start"),
        F.col("status").cast("int").alias("status"),
        "reason",
        F.coalesce(F.col("_latest_ok") > F.col("fetched_at"), F.lit(False)).alias("refetched"),
    )


def landed_rows(feed: DataFrame) -> DataFrame:
    """Raw-stage rows of the usable fetches in ``feed``, typed.

    Each envelope gives ``source``, ``window_id``, the event and its typed
    properties; an event on a window edge stays in both windows.
    """
    envelopes = extract_windows(feed)
    return envelopes.select(
        "source",
        window_id("window_start", "window_end").alias("window_id"),
        "event",
        parse_event_time("time").alias("time"),
        *[c for c in schemas.RAW_COLUMNS if c not in ("event", "time")],
    )
