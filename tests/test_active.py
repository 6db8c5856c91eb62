"""Active visitors from stored sketches against exact counts."""

from __future__ import annotations

import datetime as dt

from clickstar import schemas
from clickstar.plans import active


def test_periods_match_exact_counts(spark, scratch):
    # Made-up events: visitors come back on some days, one day has none, and one country appears once.
    first = dt.datetime(2025, 12, 1, 8)
    rows = [(d, f"v{v}", "Spain" if v % 3 else "Italy") for d in range(12) if d != 5 for v in range(300) if (v * 7 + d) % 5 < 2]
    rows += [(3, "v1", "Malta"), (3, "v1", "Malta")]
    clean = spark.createDataFrame([("view", first + dt.timedelta(days=d), v, None, None, None, c) for d, v, c in rows], schemas.CLEAN)
    path = f"{scratch}/daily"
    active.store_daily_visitors(clean, path)
    active.store_daily_visitors(clean.where("time < '2025-12-03'"), path)  # replaces two days only
    found = {(r["country"], (r["last_date"] - first.date()).days, r["days"]): r for r in active.active_visitors(spark, path).collect()}
    expected = {}
    for last in range(12):
        for days in active.PERIODS:
            for d, v, c in rows:
                if last - days < d <= last:
                    expected.setdefault((c, last, days), []).append(v)
    assert found.keys() == expected.keys()
    for key, visitors in expected.items():
        assert found[key]["nevents"] == len(visitors)
        assert abs(found[key]["approx_visitors"] - len(set(visitors))) <= 0.05 * len(set(visitors))
    week = {r["country"]: r["nevents"] for r in active.visitors_in_period(spark, path, "2025-12-02", "2025-12-04").collect()}
    assert week == {c: sum(1 for d, _, k in rows if k == c and 1 <= d <= 3) for c in ("Spain", "Italy", "Malta")}
