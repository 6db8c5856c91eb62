"""Windows are listed for another fetch once in 24 hours, however the late events arrive."""

from __future__ import annotations

import datetime as dt

from clickstar.streaming.refetches import list_late_windows

T0 = dt.datetime(2025, 12, 20)
LATE = "window_start timestamp_ntz, received_at timestamp_ntz, n long"


def _after(hours, seconds=0):
    return T0 + dt.timedelta(hours=hours, seconds=seconds)


def test_windows_are_listed_anew_after_a_day(spark):
    # Made-up arrivals, in hours after T0; the window at T0 has a listing already.
    other = _after(1)
    rows = [(T0, _after(30), 2), (T0, _after(34), 1), (T0, _after(34, 1), 5), (T0, _after(58, 1), 1), (T0, _after(58, 2), 1)]
    rows += [(other, _after(9), 4), (other, _after(100), 1)]
    listed = spark.createDataFrame([(T0, _after(10))], "window_start timestamp_ntz, listed_at timestamp_ntz")
    found = list_late_windows(spark.createDataFrame(rows, LATE), listed).collect()
    assert sorted(map(tuple, found)) == [
        (T0, _after(10), 3), (T0, _after(34, 1), 6), (T0, _after(58, 2), 1), (other, _after(9), 4), (other, _after(100), 1)
    ]
    assert list_late_windows(spark.createDataFrame([], LATE), listed).count() == 0
