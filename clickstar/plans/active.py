"""Active visitors by country and period, from stored daily partial results.

A day and country is stored as its number of events and a HyperLogLog sketch of its
visitors. Sketches merge, so the visitors of any period come from those of its days
and nobody is counted twice; the events are not read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SKETCH_BITS = 14  # standard error below 1 %
PERIODS = (1, 7, 28)
DAILY = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("nevents", T.LongType()),
    T.StructField("visitors", T.BinaryType()),
    T.StructField("date", T.DateType()),
])


def store_daily_visitors(clean: DataFrame, path: str) -> None:
    """Store the partial results of the days in ``clean``, replacing those days only."""
    daily = clean.groupBy("country", F.to_date("time").alias("date")).agg(
        F.count(F.lit(1)).alias("nevents"),
        F.hll_sketch_agg("unique_visitor_id", F.lit(SKETCH_BITS)).alias("visitors"),
    )
    writer = daily.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("date").parquet(path)


def visitors_in_period(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """``country``, ``nevents`` and ``approx_visitors`` of the days from ``start`` to ``end``; only these are read."""
    days = spark.read.schema(DAILY).parquet(path).where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return _merged(days, "country")


def _merged(daily: DataFrame, *keys: str) -> DataFrame:
    visitors = F.hll_sketch_estimate(F.hll_union_agg("visitors")).cast("double")
    return daily.groupBy(*keys).agg(F.sum("nevents").alias("nevents"), visitors.alias("approx_visitors"))


def active_visitors(spark: SparkSession, path: str, periods: Sequence[int] = PERIODS) -> DataFrame:
    """For every day and each of ``periods``, the events and visitors of the so many ``days`` that end with ``last_date``.

    The days run from the first to the last one stored, those without events
    included. Countries without events in a period are absent.
    """
    daily = spark.read.schema(DAILY).parquet(path)
    last = daily.agg(F.max("date")).first()[0]
    # A day counts for itself and for those that follow it within the period.
    until = F.least(F.date_add("date", F.col("days") - 1), F.lit(last).cast("date"))
    spread = daily.withColumn("days", F.explode(F.lit(list(periods)))).withColumn("last_date", F.explode(F.sequence("date", until)))
    return _merged(spread, "country", "last_date", "days")
