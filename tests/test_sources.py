"""Sources and sinks: stage chunks, the warehouse, exports, the event store, JSON files and the feed."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from clickstar import schemas
from clickstar.sources.landings import WINDOWS, LandedFeed
from clickstar.sources import  feed, json_files

# Every event, envelope, feed response and request below is made up for the tests.
T0 = dt.datetime(2025, 12, 20)


def _raw(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_STAGE)


def _row(event, minute, window, visitor="v1"):
    return (event, T0 + dt.timedelta(minutes=minute), visitor, None, "Chrome", "Linux", "US", window)


W1, W2, W3 = "20251220T000000_20251220T000500", "20251220T000500_20251220T001000", "20251220T001000_20251220T001500"


def _envelopes(spark, rows):
    return spark.createDataFrame(rows, "event string, properties struct<time:string,unique_visitor_id:string,ha_user_id:string,browser:string,os:string,country_code:string>, received_at timestamp_ntz")


def test_json_arrays_and_lines_read_alike(spark, scratch):
    # Invented envelopes: reordered, missing, extra and null properties, escaped text.
    envelopes = [
        {"event": "view", "properties": {"time": "2025-12-20 00:00:01", "unique_visitor_id": "a", "ha_user_id": "7",
                                         "browser": "Chrome", "os": "Linux", "country_code": "Côte d'Ivoire"}},
        {"properties": {"country_code": "US", "os": "iOS", "unique_visitor_id": "b", "time": "2025-12-20 00:00:02"}, "event": "search"},
        {"event": "click", "properties": {"time": "x", "unique_visitor_id": " c ", "ha_user_id": None, "referrer_path": "/a"}},
        {"event": None, "properties": None},
        {"event": "view", "properties": {"time": "2025-12-20 00:00:01", "unique_visitor_id": "a", "ha_user_id": "7",
                                         "browser": "Chrome", "os": "Linux", "country_code": "Côte d'Ivoire"}},
    ]
    os.makedirs(os.path.join(scratch, "arr"))
    os.makedirs(os.path.join(scratch, "lines"))
    with open(os.path.join(scratch, "arr", "a.json"), "w") as f:
        json.dump(envelopes[:3], f, indent=2)
    with open(os.path.join(scratch, "arr", "b.json"), "w") as f:
        json.dump(envelopes[3:], f)
    with open(os.path.join(scratch, "lines", "a.jsonl"), "w") as f:
        f.write("\n".join(json.dumps(e) for e in envelopes))
    arrays = json_files.read_json_envelopes(spark, os.path.join(scratch, "arr"))
    lines = json_files.read_json_envelopes(spark, os.path.join(scratch, "lines"), lines=True)
    a = sorted((tuple(r) for r in arrays.collect()), key=repr)
    assert a == sorted((tuple(r) for r in lines.collect()), key=repr)
    assert len(a) == 5
    assert ("click", ("x", " c ", None, None, None, None)) in [(r[0], tuple(r[1]) if r[1] else None) for r in a]
    assert any(r[1] is not None and r[1][5] == "Côte d'Ivoire" for r in a)


def _feed(spark, rows):
    return spark.createDataFrame(rows, "fetch_id bigint, source string, window_start timestamp_ntz, window_end timestamp_ntz, fetched_at timestamp_ntz, status int, body string")


def _body(*events):
    return json.dumps({"data": [{"event": e, "properties": {"time": t, "unique_visitor_id": v}} for e, t, v in events]})


def test_feed_extraction_and_landing(spark, scratch):
    w0, w1, w2 = T0, T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=10)
    def at(m):
        return T0 + dt.timedelta(minutes=m)

    rows = [
        (1, "s", w0, w1, at(6), 200, _body(("view", "2025-12-20 00:01:00", "a"), ("edge", "2025-12-20 00:05:00", "b"))),
        (2, "s", w1, w2, at(11), 503, "Service Unavailable"),
        (3, "s", w1, w2, at(12), 200, _body(("edge", "2025-12-20 00:05:00", "b"))),
        (4, "s", w1, w2, at(90), 200, _body(("edge", "2025-12-20 00:05:00", "b"), ("late", "2025-12-20 00:07:00.250", "c"))),
        (5, "s", w2, w2 + dt.timedelta(minutes=5), at(16), 200, '{"data": [{"event": "cut'),
        (6, "s", w2, w2 + dt.timedelta(minutes=5), at(17), 200, "{}"),
        (7, "t", w0, w1, at(6), 200, '{"data": []}'),
    ]
    responses = _feed(spark, rows)
    extracted = feed.extract_windows(responses)
    assert sorted(r["fetch_id"] for r in extracted.collect()) == [1, 1, 3, 4, 4]
    failed = sorted(tuple(r) for r in feed.failed_fetches(responses).select("fetch_id", "reason", "refetched").collect())
    assert failed == [(2, "status", True), (5, "bad_body", True)]
    stage = LandedFeed(spark, os.path.join(scratch, "raw"))
    stage.land(responses)
    landed = stage.rows()
    got = sorted((r["window_id"][:15], r["event"], r["time"]) for r in landed.collect())
    assert got == [
        ("20251220T000000", "edge", at(5)), ("20251220T000000", "view", at(1)),
        ("20251220T000500", "edge", at(5)), ("20251220T000500", "late", at(7) + dt.timedelta(milliseconds=250)),
    ]
    resumed = LandedFeed(spark, os.path.join(scratch, "raw2"))
    first = resumed.land(responses.where(F.col("window_start") == w0))
    resumed.land(responses)
    assert sorted(tuple(r) for r in resumed.rows().collect()) == sorted(tuple(r) for r in landed.collect())
    assert resumed.parts.read("windows", WINDOWS, resumed.parts.done()[-1:]).where(F.col("window_start") == w0).select("held_by").distinct().collect() == [(first,)]


def test_list_of_landed_windows(spark, scratch):
    w0, w1, w2, w3 = (T0 + dt.timedelta(minutes=5 * i) for i in range(4))
    event, later = _body(("view", "2025-12-20 00:01:00", "a")), T0 + dt.timedelta(hours=3)
    stage = LandedFeed(spark, os.path.join(scratch, "raw"))
    morning = _feed(spark, [(1, "s", w0, w1, w1, 200, event), (2, "s", w1, w2, w2, 200, "{}"), (3, "s", w2, w3, w3, 503, "busy")])
    stage.land(morning)
    listed = {r["window_start"]: tuple(r)[3:] for r in stage.windows().collect()}
    assert listed == {w0: (1, 1, "landed"), w1: (2, 0, "empty"), w2: (None, None, "failed")}
    assert stage.land(morning) is None
    # A later unusable fetch changes nothing; a later empty one removes the chunk.
    assert stage.land(_feed(spark, [(4, "s", w0, w1, later, 500, "{}")])) is None
    assert stage.rows().count() == 1
    stage.land(_feed(spark, [(5, "s", w0, w1, later, 200, '{"data": []}'), (6, "s", w2, w3, later, 200, event)]))
    listed = {r["window_start"]: tuple(r)[3:] for r in stage.windows().collect()}
    assert listed == {w0: (5, 0, "empty"), w1: (2, 0, "empty"), w2: (6, 1, "landed")}
    assert [r["window_id"][:15] for r in stage.rows().collect()] == ["20251220T001000"]
    stage.clear()
    assert stage.windows().count() == stage.rows().count() == 0


def test_chunks_of_a_day_share_files(spark, scratch):
    rows = []
    for i in range(60):  # invented: one event in each window of five hours, from two sources
        start = T0 + dt.timedelta(minutes=5 * i)
        for number, source in enumerate(("s", "t")):
            body = _body(("view", str(start), f"v{i}"))
            rows.append((2 * i + number, source, start, start + dt.timedelta(minutes=5), start, 200, body))
    stage = LandedFeed(spark, os.path.join(scratch, "raw"))
    stage.land(_feed(spark, rows))
    assert stage.rows().select("source", "window_id").distinct().count() == 120
    files = [f for _, _, names in os.walk(stage.parts.path("chunks", 1)) for f in names if f.endswith(".parquet")]
    assert len(files) <= 8


def test_only_own_scratch_folders_are_removed(spark, scratch):
    from clickstar.session import materialize_at, remove_scratch

    df, path = materialize_at(spark.range(3), "probe")
    assert df.count() == 3
    remove_scratch(spark, path)
    assert not os.path.exists(path.replace("file:", ""))
    with pytest.raises(ValueError):
        remove_scratch(spark, scratch)
    assert os.path.exists(scratch)
