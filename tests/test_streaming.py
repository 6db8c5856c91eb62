"""Streaming ingest and window counts over envelope files arriving in order, with a restart."""

from __future__ import annotations

import datetime as dt
import os

from clickstar import schemas
from clickstar.streaming import arrivals, ingest

T0 = dt.datetime(2025, 12, 20)
ENVELOPES = "event string, properties struct<time:string,unique_visitor_id:string,ha_user_id:string,browser:string,os:string,country_code:string>, received_at timestamp_ntz"


def _batches():
    """Invented deliveries: duplicates minutes apart, a late event, rejects of every kind."""

    def p(t, v="v1"):
        return (t, v, None, "Chrome", "Linux", "US")

    first = [
        ("view", p("2025-12-20 00:01:00"), T0 + dt.timedelta(minutes=1)),
        ("view", p("2025-12-20 00:01:00"), T0 + dt.timedelta(minutes=4)),
        ("search", p("2025-12-20 00:03:00"), T0 + dt.timedelta(minutes=3)),
        (None, p("2025-12-20 00:03:00"), T0 + dt.timedelta(minutes=3)),
        ("view", None, T0 + dt.timedelta(minutes=3)),
    ]
    second = [
        ("search", p("2025-12-20 00:03:00"), T0 + dt.timedelta(minutes=9)),
        ("late", p("2025-12-20 00:02:00"), T0 + dt.timedelta(hours=5)),
        ("view", p("2025-12-20 00:06:00", None), T0 + dt.timedelta(hours=5)),
        ("view", p("bad"), T0 + dt.timedelta(hours=5)),
        ("view", p("2025-12-20 00:07:00"), T0 + dt.timedelta(hours=5, minutes=1)),
        ("view", p("2025-12-20 00:01:00"), T0 + dt.timedelta(hours=11)),
        ("old file", p("2025-12-20 00:08:00"), T0 - dt.timedelta(days=2)),
    ]
    return first, second


def _run(spark, scratch, start):
    paths = ingest.StreamPaths(source=os.path.join(scratch, "source"), root=os.path.join(scratch, "out"))
    first, second = _batches()
    spark.createDataFrame(first, ENVELOPES).coalesce(1).write.mode("append").parquet(paths.source)
    for q in start(spark, paths):
        q.awaitTermination()
    spark.createDataFrame(second, ENVELOPES).coalesce(1).write.mode("append").parquet(paths.source)
    for q in start(spark, paths):
        q.awaitTermination()
    for q in start(spark, paths):
        q.awaitTermination()
    return paths, spark.createDataFrame(first + second, ENVELOPES)


def test_ingest_lands_each_distinct_row_once_across_restarts(spark, scratch):
    paths, everything = _run(spark, scratch, lambda s, p: ingest.start_ingest(s, p, max_files_per_trigger=1))
    landed = sorted(tuple(r) for r in ingest.read_landed_events(spark, paths.events).collect())
    expected = sorted(tuple(r) for r in arrivals.first_arrivals(everything).select(*schemas.RAW_COLUMNS).collect())
    assert landed == expected
    assert len(landed) == 5
    reasons = sorted(r["reason"] for r in spark.read.parquet(paths.quarantine).collect())
    assert reasons == ["bad_time", "no_event", "no_properties", "no_visitor"]


def test_only_files_that_may_hold_forgotten_rows_are_compared(spark, scratch):
    path, now = os.path.join(scratch, "landed"), dt.datetime.now()
    schema = ingest.T.StructType([*schemas.RAW.fields, ingest.T.StructField("seen_at", ingest.T.TimestampType())])

    def land(batch_id, *events):
        rows = [(e, T0, "v", None, "Chrome", "Linux", "US", now + dt.timedelta(minutes=1)) for e in events]
        return sorted(r["event"] for r in ingest.land_new_rows(spark.createDataFrame(rows, schema), batch_id, path).collect())

    assert land(0, "view", "search") == ["search", "view"]
    # The stream remembers rows landed just now, so their file is not read and a copy given here passes.
    assert land(1, "view") == ["view"]
    for folder, _, names in os.walk(path):
        for name in names:
            os.utime(os.path.join(folder, name), (now.timestamp() - 3 * 86_400,) * 2)
    assert land(2, "view", "booking") == ["booking"]
    assert land(2, "view", "booking") == ["booking"]
    assert land(3) == []


def test_window_counts_fold_in_late_rows_once(spark, scratch):
    paths, everything = _run(spark, scratch, lambda s, p: (ingest.start_window_counts(s, p, max_files_per_trigger=1),))
    got = sorted(tuple(r) for r in ingest.read_window_counts(spark, paths.window_counts).collect())
    expected = sorted(tuple(r) for r in arrivals.window_counts(everything).collect())
    assert got == expected
    assert [r[2] for r in got] == [3, 2]


def test_late_arrivals_by_window(spark):
    first, second = _batches()
    late = sorted(tuple(r) for r in arrivals.late_arrivals_by_window(spark.createDataFrame(first + second, ENVELOPES)).collect())
    assert late == [(T0, 3, 1), (T0 + dt.timedelta(minutes=5), 2, 1)]
