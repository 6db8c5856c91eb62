"""A queryable event store kept current from the feed, one day of deliveries at a time.

The store holds one row per event, as last delivered, in folders by event day. A merge
rewrites only the days that its deliveries have events of, each into a new folder, and
then switches to them all at once. Envelopes that cannot become events are set aside
with the reason. The days may be merged in any order, and again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar import schemas
from clickstar.operators.filters import filter_time_range, ntz_literal
from clickstar.operators.quality import quarantine_feed_rows
from clickstar.session import materialize_at, remove_scratch
from clickstar.sources.versions import Parts
from clickstar.streaming.arrivals import is_accepted, typed_with_arrival

STORED = T.StructType([*schemas.RAW.fields, T.StructField("received_at", T.TimestampNTZType())])
_STORED_DAYS = T.StructType([*STORED.fields, T.StructField("event_day", T.DateType())])
# Which merge wrote the current rows of each event day.
_DAYS = T.StructType([T.StructField("event_day", T.DateType()), T.StructField("held_by", T.IntegerType())])


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """One row per event key: the one received last.

    Of several received at once, the greatest user id, then browser, os and
    country code wins, NULL being the least.
    """
    attributes = [c for c in schemas.RAW_COLUMNS if c not in schemas.EVENT_KEY]
    latest = F.max(F.struct("received_at", *attributes)).alias("_latest")
    return rows.groupBy(*schemas.EVENT_KEY).agg(latest).select(*schemas.EVENT_KEY, "_latest.*").select(*STORED.names)


def delivery_days(envelopes: DataFrame) -> list[dt.date]:
    """The calendar dates on which envelopes arrived, in order."""
    days = envelopes.select(F.to_date(F.col("received_at").cast("timestamp_ntz")).alias("day")).distinct()
    return sorted(row.day for row in days.dropna().collect())


class DeliveryStore:
    """The events under ``root``. One merge runs at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.parts = Parts(spark, root, "merge")

    def _held_by(self) -> dict[dt.date, int]:
        """One entry per event day."""
        return dict(map(tuple, self.parts.read("days", _DAYS, self.parts.done()[-1:]).drop("merge").collect()))

    def _days(self, days: dict[dt.date, int]) -> DataFrame:
        """The rows of some event days, each from the merge that wrote it last."""
        paths = [f"{self.parts.path('events', merge)}/event_day={day}" for day, merge in sorted(days.items())]
        if not paths:
            return self.parts.spark.createDataFrame([], STORED)
        return self.parts.spark.read.schema(STORED).parquet(*paths)

    def merge(self, envelopes: DataFrame, day: dt.date) -> None:
        """Merge the envelopes received on ``day``, which are looked for once."""
        spark, start = self.parts.spark, ntz_literal(f"{day} 00:00:00")
        received = F.col("received_at").cast("timestamp_ntz")
        batch = envelopes.where((received >= start) & (received < start + F.expr("INTERVAL 1 DAY")))
        batch, batch_path = materialize_at(batch, "deliveries")
        quarantine_feed_rows(batch).write.mode("overwrite").parquet(f"{self.parts.root}/quarantine/received_day={day}")
        events, events_path = materialize_at(latest_deliveries(typed_with_arrival(batch).where(is_accepted())), "delivered-events")
        remove_scratch(spark, batch_path)
        days, held = [r[0] for r in events.select(F.to_date("time")).distinct().collect()], self._held_by()
        if not days:
            remove_scratch(spark, events_path)
            return
        stored = self._days({d: held[d] for d in days if d in held})
        merged = latest_deliveries(events.unionByName(stored)).withColumn("event_day", F.to_date("time"))
        number = self.parts.next("events")
        by_day = merged.hint("rebalance", "event_day").sortWithinPartitions("event_day", "event", "time")
        self.parts.write("events", _STORED_DAYS, number, by_day, "event_day")
        remove_scratch(spark, events_path)
        listed = sorted((held | dict.fromkeys(days, number)).items())
        self.parts.write("days", _DAYS, number, spark.createDataFrame(listed, _DAYS).coalesce(1))
        self.parts.finish(number)

    def read(self, start: str | None = None, end: str | None = None) -> DataFrame:
        """The stored events; with a period, both ends included, only its event days are read."""
        if (start is None) != (end is None):
            raise ValueError("a period needs both a start and an end")
        held = self._held_by()
        if start is None:
            return self._days(held)
        first, last = (dt.date.fromisoformat(bound[:10]) for bound in (start, end))
        return filter_time_range(self._days({d: n for d, n in held.items() if first <= d <= last}), start, end)
