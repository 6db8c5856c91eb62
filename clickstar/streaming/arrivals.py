"""Accepted envelope rows and how late they arrived (batch form of the stream jobs).

An envelope is accepted when it has properties, an event, a visitor and a
parseable time; copies of one typed row count once, at their earliest arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar import schemas
from clickstar.operators.cleaning import typed_columns
from clickstar.operators.filters import ntz_literal
from clickstar.sources.feed import usable

WINDOW = "5 minutes"
GRACE = "5 minutes"


def typed_with_arrival(envelopes: DataFrame) -> DataFrame:
    """Flattened, typed envelope rows with ``received_at`` (as ``timestamp_ntz``)."""
    flat = envelopes.select(
        "event",
        *[F.col("properties")[f].alias(f) for f in schemas.PROPERTY_FIELDS],
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
    )
    return flat.select(*typed_columns(), "received_at")


def is_accepted() -> Column:
    """A typed row can become an event: event, visitor and time are all present."""
    return F.col("event").isNotNull() & F.col("unique_visitor_id").isNotNull() & F.col("time").isNotNull()


def first_arrivals(envelopes: DataFrame) -> DataFrame:
    """Distinct accepted rows, each with the earliest ``received_at`` among its copies."""
    typed = typed_with_arrival(envelopes).where(is_accepted())
    return typed.groupBy(*schemas.RAW_COLUMNS).agg(F.min("received_at").alias("received_at"))


def event_window_start(time: str = "time") -> Column:
    """Start of the five-minute event-time window, aligned to midnight."""
    return F.window(time, WINDOW).start.cast("timestamp_ntz")


def is_late(grace: str = GRACE) -> Column:
    """True for a row first received more than ``grace`` after its window closed: it missed the window's fetch."""
    return F.col("received_at") > F.col("window_start") + F.expr(f"INTERVAL {WINDOW}") + F.expr(f"INTERVAL {grace}")


def late_arrivals_by_window(envelopes: DataFrame, grace: str = GRACE) -> DataFrame:
    """Per five-minute event-time window: accepted events, and the late ones among them."""
    rows = first_arrivals(envelopes).withColumn("window_start", event_window_start())
    return rows.groupBy("window_start").agg(
        F.count(F.lit(1)).cast("long").alias("nevents"),
        F.count_if(is_late(grace)).cast("long").alias("nlate"),
    )


def window_counts(envelopes: DataFrame) -> DataFrame:
    """Per five-minute event-time window, the distinct accepted rows falling in it."""
    rows = first_arrivals(envelopes).withColumn("window_start", event_window_start())
    counts = rows.groupBy("window_start").agg(F.count(F.lit(1)).cast("long").alias("nevents"))
    return counts.select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {WINDOW}")).alias("window_end"), "nevents")


def _slot(time: str) -> Column:
    """Number of the five-minute slot that holds ``time``."""
    return F.floor(F.timestamp_diff("SECOND", ntz_literal("1970-01-01 00:00:00"), F.date_trunc("minute", time)) / 300)


def stale_window_refetch(feed: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Fetch windows with events first received after the window's latest usable fetch.

    Both ends belong to a window. ``nmissed`` counts the late events. They are
    counted per window and arrival first, and only then compared with the fetches
    of each source.
    """
    window = ["window_start", "window_end"]
    usable_fetches = feed.where(usable(feed)).select(
        "source", *[F.col(c).cast("timestamp_ntz").alias(c) for c in (*window, "fetched_at")]
    )
    fetches = usable_fetches.groupBy("source", *window).agg(F.max("fetched_at").alias("last_fetched_at"))
    slots = F.explode(F.sequence(_slot("window_start"), _slot("window_end")))
    windows = fetches.groupBy(*window).agg(F.min("last_fetched_at").alias("_fetched")).withColumn("_slot", slots)
    arrivals = first_arrivals(envelopes).groupBy("time", "received_at").agg(F.count(F.lit(1)).alias("_n"))
    late = (
        arrivals.withColumn("_slot", _slot("time"))
        .join(windows, "_slot")
        .where("time BETWEEN window_start AND window_end AND received_at > _fetched")
        .groupBy(*window, "received_at")
        .agg(F.sum("_n").alias("_n"))
    )
    missed = fetches.join(late, window).where("received_at > last_fetched_at")
    return missed.groupBy("source", *window, "last_fetched_at").agg(F.sum("_n").cast("long").alias("nmissed"))
