"""A list of fetch windows to fetch again, kept while the feed is read.

An event that arrives after its window was fetched is missing there. The first such
event puts the window on the list; those of the next 24 hours belong to the same
listing, and the first one after that lists the window anew. Each micro-batch stores
what it adds to the listings in a folder of its own, so a restart neither loses nor
repeats any.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickstar import schemas
from clickstar.session import materialize_at, remove_scratch
from clickstar.streaming.arrivals import event_window_start, first_arrivals, is_late
from clickstar.streaming.ingest import StreamPaths, land_new_rows, read_envelope_stream, start_batches

LISTINGS = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("listed_at", T.TimestampNTZType()),
    T.StructField("nlate", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])
LISTED_FOR = "24 hours"


def list_late_windows(late: DataFrame, listed: DataFrame) -> DataFrame:
    """What late events add to the listings: ``window_start``, ``listed_at`` and ``nlate``.

    ``late`` has ``window_start``, ``received_at`` and the number ``n`` of events;
    ``listed`` has each window's last ``listed_at``. Each turn settles one listing of
    every window, so there are as many turns as a window has listings in ``late``.
    """
    added = late.sparkSession.createDataFrame([], T.StructType(LISTINGS.fields[:3]))
    old, open_until = None, F.col("listed_at") + F.expr(f"INTERVAL {LISTED_FOR}")
    while True:
        joined, path = materialize_at(late.join(listed, "window_start", "left"), "late-events")
        belongs = F.coalesce(F.col("received_at") <= open_until, F.lit(False))
        counts = joined.where(belongs).groupBy("window_start", "listed_at").agg(F.sum("n").cast("long").alias("nlate"))
        added = materialize_at(added.unionByName(counts), "listings")[0]
        if old:
            remove_scratch(late.sparkSession, old)
        late, old = joined.where(~belongs).drop("listed_at"), path
        if late.isEmpty():
            return added
        listed = late.groupBy("window_start").agg(F.min("received_at").alias("listed_at"))


def update_listings(batch: DataFrame, batch_id: int, paths: StreamPaths) -> None:
    """Store what the envelopes of a micro-batch add; copies of events that came before add nothing."""
    spark, keys = batch.sparkSession, list(schemas.RAW_COLUMNS)
    arrived = first_arrivals(batch)
    new = land_new_rows(arrived.select(*keys), batch_id, paths.seen).alias("new")
    late = arrived.withColumn("window_start", event_window_start()).where(is_late()).alias("late")
    same = reduce(and_, [F.col(f"new.{c}").eqNullSafe(F.col(f"late.{c}")) for c in keys])
    counts = late.join(new, same, "left_semi").groupBy("window_start", "received_at").agg(F.count(F.lit(1)).alias("n"))
    spark.createDataFrame([], LISTINGS).write.mode("ignore").partitionBy("batch_id").parquet(paths.refetches)
    before = spark.read.schema(LISTINGS).parquet(paths.refetches).where(F.col("batch_id") < batch_id)
    last = before.groupBy("window_start").agg(F.max("listed_at").alias("listed_at"))
    added = list_late_windows(counts, last).withColumn("batch_id", F.lit(batch_id).cast("long"))
    writer = added.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("batch_id").parquet(paths.refetches)


def start_refetch_list(
    spark: SparkSession,
    paths: StreamPaths,
    *,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start listing windows from the envelope files under ``paths.source``, which must arrive in order."""
    source = read_envelope_stream(spark, paths.source, max_files_per_trigger)
    return start_batches(source, paths, "refetches", update_listings, available_now, processing_time)


def read_refetch_list(spark: SparkSession, path: str) -> DataFrame:
    """One row per listing with the late events that belong to it so far."""
    updates = spark.read.schema(LISTINGS).parquet(path)
    return updates.groupBy("window_start", "listed_at").agg(F.sum("nlate").alias("nlate"))
