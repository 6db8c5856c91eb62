"""How visitors use the site: visits, the way to a booking, and who comes back.

All three reports take the clean events. None gathers a visitor's events in one
task: they are first reduced to one row per visitor and time slot, or spread
over several tasks, so a bot that holds a third of all events does no harm.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.operators.skew import join_per_key, spread_by_key

VISITOR = "unique_visitor_id"
INACTIVITY = "30 minutes"
FUNNEL = ("search", "listing_view", "booking_request", "booking")


def sessionize_visits(clean: DataFrame, inactivity: str = INACTIVITY) -> DataFrame:
    """One row per visit: a visitor's events with no gap longer than ``inactivity``.

    Events in one time slot as long as ``inactivity`` always belong to one visit,
    so slots are summed up first and only their summaries are put in order.
    ``entry_event`` is the least event name at the start, ``exit_event`` the
    greatest at the end. Rows without a time belong to no visit.
    """
    moment = F.struct("time", "event")
    slots = clean.groupBy(VISITOR, F.window("time", inactivity).alias("_slot")).agg(
        F.min(moment).alias("_first"), F.max(moment).alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    in_order = Window.partitionBy(VISITOR).orderBy("_first.time")
    last_seen = F.lag("_last.time").over(in_order)
    is_new = last_seen.isNull() | (F.col("_first.time") > last_seen + F.expr(f"INTERVAL {inactivity}"))
    visits = slots.withColumn("_new", is_new.cast("int")).withColumn("_visit", F.sum("_new").over(in_order))
    ends = visits.groupBy(VISITOR, "_visit").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").cast("long").alias("nevents")
    )
    return ends.select(
        VISITOR,
        F.col("_first.time").alias("session_start"),
        F.col("_last.time").alias("session_end"),
        "nevents",
        F.col("_first.event").alias("entry_event"),
        F.col("_last.event").alias("exit_event"),
    )


def _seconds(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1e6)


def booking_funnel(clean: DataFrame, steps: Sequence[str] = FUNNEL) -> DataFrame:
    """One row per step: the visitors that reach it and their mean time since the step before.

    A visitor reaches the first step at its earliest event of that name, and each
    later step at its earliest one not before the time it reached the previous step.
    """
    rows = clean.where(F.col("event").isin(*steps)).select(VISITOR, "event", "time").distinct()
    spread, hot = spread_by_key(rows, [VISITOR], ["event", "time"])
    first = spread.where(F.col("event") == steps[0]).groupBy(VISITOR).agg(F.min("time").alias("_reached"))
    reached = [first.withColumn("_waited", F.lit(None).cast("double"))]
    for step in steps[1:]:
        before = reached[-1].select(VISITOR, F.col("_reached").alias("_before"))
        later = join_per_key(spread.where(F.col("event") == step), before, [VISITOR], hot, "inner")
        arrived = later.where("time >= _before").groupBy(VISITOR).agg(
            F.min("time").alias("_reached"), F.min("_before").alias("_before")
        )
        reached.append(arrived.select(VISITOR, "_reached", _seconds(F.col("_before"), F.col("_reached")).alias("_waited")))
    counts = [
        visitors.agg(F.count(F.lit(1)).alias("nvisitors"), F.avg("_waited").alias("avg_seconds")).select(
            F.lit(number).alias("step_no"), F.lit(step).alias("step"), "nvisitors", "avg_seconds"
        )
        for number, (step, visitors) in enumerate(zip(steps, reached, strict=True), start=1)
    ]
    return reduce(DataFrame.unionByName, counts)


def visitor_retention(clean: DataFrame) -> DataFrame:
    """Per day of first visit and days since: how many of that day's new visitors were active."""
    days = clean.select(VISITOR, F.to_date("time").alias("_day")).distinct()
    cohorts = days.withColumn("cohort_date", F.min("_day").over(Window.partitionBy(VISITOR)))
    active = cohorts.groupBy("cohort_date", F.date_diff("_day", "cohort_date").alias("days_since")).agg(
        F.count(F.lit(1)).alias("nvisitors")
    )
    # Every visitor is active on its first day, so that count is the cohort's size and the largest.
    sized = active.withColumn("cohort_size", F.max("nvisitors").over(Window.partitionBy("cohort_date")))
    return sized.select(
        "cohort_date", "days_since", "cohort_size", "nvisitors", (F.col("nvisitors") / F.col("cohort_size")).alias("retention")
    )
