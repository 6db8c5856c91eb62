"""Fetching windows of the feed, landing them, and fetching again only what is missing."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
from urllib.error import HTTPError, URLError
from clickstar.session import read_table
from clickstar.sources import fetching
from clickstar.sources.landings import LANDED_COLUMNS, LandedFeed

T0 = dt.datetime(2025, 12, 20)


def _file_name(source, start):
    return f"{source}-{start:%Y%m%dT%H%M}"


def test_fetched_windows_land_like_recorded_ones(spark, data_dir, scratch):
    feed = read_table(spark, os.path.join(data_dir, "sf0.001"), "feed_responses").where("window_start < '2025-12-20 02:00:00'")
    recorded = LandedFeed(spark, os.path.join(scratch, "recorded"))
    recorded.land(feed)
    used = feed.join(recorded.windows().select("fetch_id"), "fetch_id", "left_semi")
    answers = {_file_name(row["source"], row["window_start"]): (row["status"], row["body"]) for row in used.collect()}

    def fetch(source, start, end):
        return answers[_file_name(source, start)]

    fetched = LandedFeed(spark, os.path.join(scratch, "fetched"))
    fetched.land(fetching.fetch_windows(used, fetch, os.path.join(scratch, "responses")))
    rows = [sorted(map(str, stage.rows().select(*LANDED_COLUMNS).collect())) for stage in (recorded, fetched)]
    assert rows[0] == rows[1] != []


def test_http_answers_errors_and_silence(monkeypatch):
    asked = []

    def answer(url, timeout):
        asked.append(url)
        if "busy" in url:
            raise HTTPError(url, 503, "busy", None, io.BytesIO(b"try later"))
        if "dead" in url:
            raise URLError("no route")
        return io.BytesIO(b'{"data": []}')

    monkeypatch.setattr(fetching, "urlopen", answer)
    http = fetching.HttpFeed({name: f"http://{name}.example/events" for name in ("web", "busy", "dead")})
    end = T0 + dt.timedelta(minutes=5)
    assert http("web", T0, end) == (200, '{"data": []}')
    assert http("busy", T0, end) == (503, "try later")
    assert http("dead", T0, end)[0] == fetching.NO_ANSWER
    assert asked[0].endswith("/events?timeperiod=2025-12-20+00%3A00%3A00%3A%3A2025-12-20+00%3A05%3A00")
