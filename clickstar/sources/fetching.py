"""Fetching the event feed: each window of each source in a Spark task of its own.

How a window is asked for is up to a function ``fetch(source, start, end)`` that
returns a status and a body, such as :class:`HttpFeed`. The responses are stored before
anything reads them, so no window is fetched again because its events are read twice.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from clickstar.sources.feed import OK_STATUS
from clickstar.sources.landings import WINDOW, LandedFeed

FORMAT = "clickstar_feed"
RESPONSES = (
    "fetch_id long, source string, window_start timestamp_ntz, window_end timestamp_ntz, "
    "fetched_at timestamp_ntz, status int, body string"
)
NO_ANSWER = 0

Fetch = Callable[[str, dt.datetime, dt.datetime], tuple[int, str]]


@dataclass(frozen=True)
class HttpFeed:
    """Asks the address of a source for a window, as ``?timeperiod=start::end``.

    An error page keeps its status. Without any answer the status is ``NO_ANSWER`` and
    the body the reason, so that one dead source does not fail the fetches of the others.
    """

    addresses: Mapping[str, str]
    timeout_seconds: float = 60

    def __call__(self, source: str, start: dt.datetime, end: dt.datetime) -> tuple[int, str]:
        period = "::".join(bound.isoformat(" ", "seconds") for bound in (start, end))
        try:
            with urlopen(f"{self.addresses[source]}?{urlencode({'timeperiod': period})}", timeout=self.timeout_seconds) as answer:
                return OK_STATUS, answer.read().decode("utf-8", "replace")
        except HTTPError as error:
            return error.code, error.read().decode("utf-8", "replace")
        except OSError as error:
            return NO_ANSWER, str(error)


@dataclass
class Window(InputPartition):
    """One fetch: its number, and the source and window to ask for."""

    fetch_id: int
    source: str
    start: dt.datetime
    end: dt.datetime


class WindowReader(DataSourceReader):
    """Reads one response per window. A task that is lost fetches its own window again and no other."""

    def __init__(self, windows: list[Window], fetch: Fetch):
        self.windows = windows
        self.fetch = fetch

    def partitions(self) -> list[Window]:
        return self.windows

    def read(self, window: Window) -> Iterator[tuple]:
        status, body = self.fetch(window.source, window.start, window.end)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        yield window.fetch_id, window.source, window.start, window.end, now, status, body


def due_windows(windows: DataFrame, stage: LandedFeed) -> DataFrame:
    """Those of ``windows`` (``source, window_start, window_end``) that ``stage`` holds no usable fetch of."""
    return windows.select(*WINDOW).join(stage.windows().where("state != 'failed'"), WINDOW, "left_anti")


def fetch_windows(windows: DataFrame, fetch: Fetch, path: str) -> DataFrame:
    """Fetch ``windows``, add the responses to the table at ``path`` and return the new ones.

    The list of windows passes the driver, as every list of tasks does: it grows with
    the period, not with the events. Fetch numbers grow from run to run.
    """
    spark = windows.sparkSession
    first = time.time_ns() // 1000  # a run takes longer than one microsecond a window, so numbers never meet
    wanted = windows.select(*WINDOW).distinct().orderBy("window_start", "source").collect()
    if not wanted:
        return spark.createDataFrame([], RESPONSES)
    reader = WindowReader([Window(first + i, *window) for i, window in enumerate(wanted)], fetch)

    class Feed(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self) -> str:
            return RESPONSES

        def reader(self, schema) -> WindowReader:
            return reader

    spark.dataSource.register(Feed)
    spark.read.format(FORMAT).load().write.mode("append").parquet(path)
    return spark.read.schema(RESPONSES).parquet(path).where(F.col("fetch_id").between(first, first + len(wanted) - 1))
