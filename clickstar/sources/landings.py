"""The raw stage as landed from the feed, with a list of what it holds for every fetch window.

Each landing writes one chunk per source and window that has a newer usable fetch,
and a new version of the list. The chunks of a day lie side by side in the same files,
so the number of files follows the size of the data and not the number of windows. The list names the landing that holds a window's
chunk, so a later fetch replaces the chunk as soon as the list is stored, even if
it brought no events. Windows that are known, empty ones included, are not landed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar import schemas
from clickstar.functions.times import window_id
from clickstar.session import materialize
from clickstar.sources.feed import landed_rows, usable
from clickstar.sources.versions import Parts

LANDED_COLUMNS = ["source", "window_id", *schemas.RAW_COLUMNS]
DAY = "window_day"
CHUNKS = T.StructType([T.StructField("source", T.StringType()), *schemas.RAW_STAGE.fields, T.StructField(DAY, T.StringType())])
WINDOW = ["source", "window_start", "window_end"]
WINDOWS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("nevents", T.LongType()),
    T.StructField("held_by", T.IntegerType()),
])


class LandedFeed:
    """The landed windows under ``root``. One landing runs at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.parts = Parts(spark, root, "landing")

    def _list(self) -> DataFrame:
        return self.parts.read("windows", WINDOWS, self.parts.done()[-1:]).drop("landing")

    def windows(self) -> DataFrame:
        """Per window the latest usable ``fetch_id``, its ``nevents`` and the ``state``: landed, empty or failed."""
        state = F.when(F.col("fetch_id").isNull(), "failed").when(F.col("nevents") == 0, "empty").otherwise("landed")
        return self._list().select(*WINDOW, "fetch_id", "nevents", state.alias("state"))

    def rows(self) -> DataFrame:
        """The events of all windows, each from its latest usable fetch."""
        chunks = self.parts.read("chunks", CHUNKS, self.parts.done())
        held = self._list().where("nevents > 0")
        held = held.select("source", window_id("window_start", "window_end").alias("window_id"), F.col("held_by").alias("landing"))
        return chunks.join(held, ["source", "window_id", "landing"], "left_semi").select(*LANDED_COLUMNS)

    def clear(self) -> None:
        """Forget all windows, so that they are landed anew."""
        number = self.parts.next("windows")
        self.parts.write("windows", WINDOWS, number, self._list().limit(0))
        self.parts.finish(number)

    def land(self, responses: DataFrame) -> int | None:
        """Land the latest usable fetch of every window unless it is landed already.

        An unusable fetch changes nothing, except that a window without any usable
        one is listed as failed. Returns the number of the landing, or None if all
        was known.
        """
        fetch = F.struct(F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "fetch_id")
        window = [F.col(c).cast("timestamp_ntz").alias(c) if c != "source" else F.col(c) for c in WINDOW]
        latest = responses.groupBy(*window).agg(F.max(F.when(usable(responses), fetch)).alias("_new"))
        old = F.when(F.col("fetch_id").isNotNull(), F.struct("fetched_at", "fetch_id"))
        known = self._list().withColumns({"_old": old, "_listed": F.lit(True)})
        newer = F.col("_new").isNotNull() & (F.col("_old").isNull() | (F.col("_new") > F.col("_old")))
        listed = materialize(known.join(latest, WINDOW, "full").withColumn("_lands", newer), "fetch-windows")
        if listed.where("_lands OR _listed IS NULL").isEmpty():
            return None
        number = max(self.parts.next("chunks"), self.parts.next("windows"))
        lands = listed.where("_lands").select(F.col("_new.fetch_id").alias("fetch_id"))
        rows = landed_rows(responses.join(lands, "fetch_id", "left_semi")).withColumn(DAY, F.substring("window_id", 1, 8))
        by_window = rows.hint("rebalance", "source", DAY).sortWithinPartitions(DAY, "source", "window_id", "time")
        chunks = self.parts.write("chunks", CHUNKS, number, by_window, DAY)
        held = chunks.groupBy("source", "window_id").agg(F.count(F.lit(1)).alias("_n"))
        counted = listed.withColumn("window_id", window_id("window_start", "window_end")).join(held, ["source", "window_id"], "left")
        values = {
            "fetch_id": F.col("_new.fetch_id"),
            "fetched_at": F.col("_new.fetched_at"),
            "nevents": F.coalesce("_n", F.lit(0)),
            "held_by": F.lit(number),
        }
        updated = counted.withColumns({c: F.when(F.col("_lands"), new).otherwise(F.col(c)) for c, new in values.items()})
        self.parts.write("windows", WINDOWS, number, updated)
        self.parts.finish(number)
        return number


def land_by_day(stage: LandedFeed, responses: DataFrame) -> None:
    """Land ``responses`` in the order in which they came back, one landing for each day; a stopped run goes on where it was."""
    day = F.to_date(F.col("fetched_at").cast("timestamp_ntz"))
    for date in sorted(row[0] for row in responses.select(day).distinct().collect()):
        stage.land(responses.where(day == F.lit(date)))
