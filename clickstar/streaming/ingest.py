"""Continuous landing of feed envelopes with Structured Streaming.

Envelope files (Parquet, columns ``event, properties, received_at``) arriving
in a folder are read as a stream, flattened and typed. Rejected envelopes go
to a quarantine sink with their reason. Of the accepted rows each micro-batch
lands those that are not stored yet, so a copy lands once and a late row lands
too, however long after the first or after the event it arrives. A state store on
disk remembers the rows of the last days; for older ones the stored rows serve as the
memory. Batches write to folders of their own, so a restart neither loses nor repeats
rows. The checkpoints hold the state, so they belong to the landed rows: keep both or neither.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickstar import schemas
from clickstar.operators.quality import envelope_reason
from clickstar.streaming.arrivals import event_window_start, is_accepted, typed_with_arrival

ENVELOPE_FILE = T.StructType(schemas.ENVELOPE.fields + [T.StructField("received_at", T.TimestampNTZType())])
QUARANTINE = T.StructType([
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("event", T.StringType()),
    T.StructField("time_text", T.StringType()),
    T.StructField("unique_visitor_id", T.StringType()),
    T.StructField("reason", T.StringType()),
])
WINDOW_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("nevents", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


LANDED = T.StructType([
    *schemas.RAW.fields,
    T.StructField("event_date", T.DateType()),
    T.StructField("batch_id", T.LongType()),
])


# How long the state store remembers a landed row, and by how much the clocks of machines may differ.
REMEMBERED = "2 days"
CLOCK_SLACK = "1 hour"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one ingest: the source, the two sinks and their checkpoints."""

    source: str
    root: str

    @property
    def events(self) -> str:
        return f"{self.root.rstrip('/')}/events"

    @property
    def quarantine(self) -> str:
        return f"{self.root.rstrip('/')}/quarantine"

    @property
    def window_counts(self) -> str:
        return f"{self.root.rstrip('/')}/window_counts"

    @property
    def counted(self) -> str:
        return f"{self.root.rstrip('/')}/counted"

    @property
    def seen(self) -> str:
        return f"{self.root.rstrip('/')}/seen"

    @property
    def refetches(self) -> str:
        return f"{self.root.rstrip('/')}/refetches"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name}"


def read_envelope_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The envelope files under ``source`` as a stream, with a declared schema."""
    reader = spark.readStream.schema(ENVELOPE_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def accepted_stream(envelopes: DataFrame) -> DataFrame:
    """Typed, accepted rows, each with the time ``seen_at`` of its batch, without copies of rows that came lately.

    Rows are remembered for ``REMEMBERED`` in a state store on disk. The watermark follows
    the clock and not the events, so no late event is dropped.
    """
    rows = typed_with_arrival(envelopes).where(is_accepted()).select(*schemas.RAW_COLUMNS)
    seen = rows.withColumn("seen_at", F.current_timestamp()).withWatermark("seen_at", REMEMBERED)
    return seen.dropDuplicatesWithinWatermark(list(schemas.RAW_COLUMNS))


def land_new_rows(batch: DataFrame, batch_id: int, path: str, remembered: str = REMEMBERED) -> DataFrame:
    """Store the rows of a micro-batch that ``path`` does not hold yet, and return them.

    Copies count as landed however much later they arrive. Only the event days of the
    batch are read. Of an :func:`accepted_stream`, only rows that are no longer remembered
    can have been landed before; they lie in files older than ``remembered``, so no others
    are read, and for events of the day there are none. A replayed batch ignores what it
    wrote before and writes the same rows in the same place.
    """
    spark, keys = batch.sparkSession, list(schemas.RAW_COLUMNS)
    spark.createDataFrame([], LANDED).write.mode("ignore").partitionBy("event_date", "batch_id").parquet(path)
    seen_at = F.col("seen_at") if "seen_at" in batch.columns else F.lit(None).cast("timestamp")
    rows = batch.groupBy(*keys).agg(F.min(seen_at).alias("seen_at")).withColumn("event_date", F.to_date("time")).persist()
    days = rows.groupBy("event_date").agg(F.min("seen_at").alias("seen_at")).collect()
    of_days = F.col("event_date").isin([row["event_date"] for row in days])
    old = spark.read.schema(LANDED).parquet(path).where(of_days & (F.col("batch_id") != F.lit(batch_id)))
    if clock := [row["seen_at"] for row in days if row["seen_at"]]:
        forgotten = F.lit(min(clock)) - F.expr(f"INTERVAL {remembered}") + F.expr(f"INTERVAL {CLOCK_SLACK}")
        old = old.where(F.col("_metadata.file_modification_time") < forgotten)
    same = reduce(and_, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in keys])
    new = rows.drop("seen_at").alias("new").join(old.alias("old"), same, "left_anti")
    writer = new.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "batch_id").parquet(path)
    rows.unpersist()
    stored = spark.read.schema(LANDED).parquet(path)
    return stored.where(of_days & (F.col("batch_id") == F.lit(batch_id))).select(*keys)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB and run no batches without data."""
    before = {name: spark.conf.get(name) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _start(writer, trigger_once: bool, processing_time: str) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_batches(
    stream: DataFrame,
    paths: StreamPaths,
    name: str,
    handle: Callable[[DataFrame, int, StreamPaths], None],
    available_now: bool,
    processing_time: str,
) -> StreamingQuery:
    """Start a query that hands every micro-batch and its number to ``handle``."""
    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint(name))
    writer = writer.foreachBatch(lambda batch, batch_id: handle(batch, batch_id, paths))
    return _start(writer, available_now, processing_time)


def start_ingest(
    spark: SparkSession,
    paths: StreamPaths,
    *,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the landing query and the quarantine query; returns both handles.

    With ``available_now`` each query processes what has arrived and stops, so
    the job can run on a schedule; otherwise it polls every ``processing_time``.
    """
    source = read_envelope_stream(spark, paths.source, max_files_per_trigger)
    with _state_on_disk(spark):
        land = _start(
            accepted_stream(source)
            .writeStream.option("checkpointLocation", paths.checkpoint("events"))
            .foreachBatch(lambda batch, batch_id: land_new_rows(batch, batch_id, paths.events)),
            available_now,
            processing_time,
        )
    reasons = envelope_reason(read_envelope_stream(spark, paths.source, max_files_per_trigger))
    rejected = reasons.where(F.col("reason").isNotNull()).select(
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        "event",
        F.col("_p_time").alias("time_text"),
        F.col("_p_unique_visitor_id").alias("unique_visitor_id"),
        "reason",
    )
    quarantine = _start(
        rejected.writeStream.format("parquet")
        .outputMode("append")
        .option("path", paths.quarantine)
        .option("checkpointLocation", paths.checkpoint("quarantine")),
        available_now,
        processing_time,
    )
    return land, quarantine


def _write_counts(paths: StreamPaths) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        # One folder per micro-batch, overwritten on replay, keeps the counts exactly-once.
        new = land_new_rows(batch, batch_id, paths.counted)
        counts = new.groupBy(F.window("time", "5 minutes").alias("w")).agg(F.count(F.lit(1)).alias("nevents"))
        rows = counts.select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "nevents",
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch_id").parquet(paths.window_counts)

    return write


def start_window_counts(
    spark: SparkSession,
    paths: StreamPaths,
    *,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the streaming count of distinct accepted rows per five-minute event-time window.

    Each micro-batch adds the number of rows it brings that were not counted
    before, late arrivals included.
    """
    source = read_envelope_stream(spark, paths.source, max_files_per_trigger)
    writer = (
        accepted_stream(source)
        .writeStream.option("checkpointLocation", paths.checkpoint("window_counts"))
        .foreachBatch(_write_counts(paths))
    )
    with _state_on_disk(spark):
        return _start(writer, available_now, processing_time)


def read_window_counts(spark: SparkSession, path: str) -> DataFrame:
    """Current count per window: the sum over all micro-batches."""
    updates = spark.read.schema(WINDOW_COUNTS).parquet(path)
    return updates.groupBy("window_start", "window_end").agg(F.sum("nevents").alias("nevents"))


def read_landed_events(spark: SparkSession, path: str) -> DataFrame:
    """The events the landing query has appended so far."""
    return spark.read.schema(LANDED).parquet(path).select(*schemas.RAW_COLUMNS)


__all__ = [
    "StreamPaths",
    "event_window_start",
    "read_landed_events",
    "read_window_counts",
    "start_ingest",
    "start_window_counts",
]
