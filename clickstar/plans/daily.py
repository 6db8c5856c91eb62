"""The star schema kept current from daily batches of raw events, without reloading earlier days.

What a batch can change is limited: its own rows are new, and a visitor's earlier
rows change only when the batch alters what the cleaning steps fill in for that
visitor (its first device or id, or the id that wins a conflict). So the store keeps

- the deduplicated raw rows, split by event day,
- per visitor the few facts that cleaning needs, which merge by minimum and maximum,
- the star tables, to which a batch adds new dimension members and fact rows,
- the visitors whose facts of earlier batches a batch replaced.

Every batch adds a part to each table; they all become visible at once, after the
checks. Nothing is rewritten, so keys never change.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar import schemas
from clickstar.operators.cleaning import blank_to_null
from clickstar.operators.identity import (
    VISITOR,
    keep_consistent,
    merge_visitor_facts,
    repair_values,
    summarize_visitors,
    visitor_facts,
)
from clickstar.operators.quality import check_constraints, require_clean
from clickstar.operators.skew import join_per_key, spread_by_key
from clickstar.plans import star
from clickstar.plans.clean import extract_ids, fill_events
from clickstar.session import materialize
from clickstar.sources.versions import Parts

log = logging.getLogger(__name__)

def _at(*texts: str) -> T.StructType:
    """A time and what was known then."""
    return T.StructType([T.StructField("time", T.TimestampNTZType()), *[T.StructField(t, T.StringType()) for t in texts]])


_VISITOR_FACTS = {
    VISITOR: T.StringType(),
    "_first_device": _at("event", "browser", "os"),
    "_first_id": _at("event", "id"),
    "_min_id": T.StringType(),
    "_max_id": T.StringType(),
    "_latest_known": _at("event", "id"),
    "_latest_blank": _at("event"),
}
_TABLES = {
    **schemas.STAR_TABLES,
    "rows": T.StructType([*schemas.RAW.fields, T.StructField("event_day", T.DateType())]),
    "visitors": T.StructType([T.StructField(name, kind) for name, kind in _VISITOR_FACTS.items()]),
    "replaced": T.StructType([T.StructField(VISITOR, T.StringType())]),
}
BATCH = "batch"


class DailyStar:
    """Star tables under ``root`` that grow batch by batch. One load runs at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.parts = Parts(spark, root, BATCH)

    def _read(self, name: str, batches: Iterable[int]) -> DataFrame:
        return self.parts.read(name, _TABLES[name], batches)

    def _write(self, name: str, batch: int, rows: DataFrame, *split: str) -> DataFrame:
        return self.parts.write(name, _TABLES[name], batch, rows, *split)

    def star(self) -> dict[str, DataFrame]:
        """The five star tables as of the last loaded batch."""
        batches = self.parts.done()
        tables = {name: self._read(name, batches).drop(BATCH) for name in star.LOOKUPS}
        replaced = self._read("replaced", batches).groupBy(VISITOR).agg(F.max(BATCH).alias("_since"))
        facts = self._read("events", batches).join(replaced, VISITOR, "left")
        current = facts.where(F.col("_since").isNull() | (F.col(BATCH) >= F.col("_since")))
        return {"events": current.select(*schemas.FACT.names), **tables}

    def _unseen(self, raw: DataFrame, batches: list[int]) -> DataFrame:
        """The distinct rows of ``raw`` that no batch has brought yet; only their event days are read."""
        rows = blank_to_null(raw.select(*schemas.RAW_COLUMNS)).distinct().withColumn("event_day", F.to_date("time"))
        if batches:
            days = [row[0] for row in raw.select(F.to_date("time")).distinct().collect()]
            stored = self._read("rows", batches).drop(BATCH)
            rows = rows.subtract(stored.where(F.col("event_day").isin(days) | F.col("event_day").isNull()))
        return rows

    def _touched(self, visitors: DataFrame, batches: list[int]) -> DataFrame:
        """The new summary of the batch's ``visitors``, and whether it ``_changes`` their earlier rows."""
        earlier = self._read("visitors", batches).drop(BATCH).join(visitors.select(VISITOR), VISITOR, "left_semi")
        before = summarize_visitors(merge_visitor_facts(earlier)).select(VISITOR, repair_values().alias("_before"))
        now = summarize_visitors(merge_visitor_facts(earlier.unionByName(visitors)))
        changes = F.col("_before").isNotNull() & ~F.col("_before").eqNullSafe(repair_values())
        return materialize(now.join(before, VISITOR, "left").withColumn("_changes", changes).drop("_before"), "touched-visitors")

    def load(self, raw: DataFrame, country_codes: DataFrame, holiday_rules: DataFrame) -> int | None:
        """Add the rows of ``raw`` that are new; returns the number of the batch, or None if there are none.

        A batch may hold any rows, also late ones of earlier days. If its checks
        fail, :class:`~clickstar.operators.quality.ConstraintViolation` is raised and
        all tables stay as they were.
        """
        done = self.parts.done()
        batch = self.parts.next("rows")
        rows = self._write("rows", batch, self._unseen(raw, done).hint("rebalance", "event_day"), "event_day")
        if rows.isEmpty():
            return None
        rows = rows.select(*schemas.RAW_COLUMNS)
        visitors = self._write("visitors", batch, visitor_facts(extract_ids(rows)))
        touched = self._touched(visitors, done)
        replaced = self._write("replaced", batch, touched.where("_changes"))
        if done and not replaced.isEmpty():
            earlier = self._read("rows", done).select(*schemas.RAW_COLUMNS)
            rows = rows.unionByName(earlier.join(replaced, VISITOR, "left_semi"))
        spread, hot = spread_by_key(rows, [VISITOR], list(schemas.RAW_COLUMNS))
        joined = join_per_key(extract_ids(spread), touched.drop("_changes"), [VISITOR], hot)
        clean = fill_events(joined, country_codes).where(keep_consistent()).select(*schemas.CLEAN_COLUMNS)
        clean = materialize(clean, "clean-batch")

        known = {name: self._read(name, done).drop(BATCH) for name in star.LOOKUPS}
        new = {
            "locations": lambda known: star.dim_location(clean, country_codes, known),
            "device_details": lambda known: star.dim_device(clean, known),
            "users": lambda known: star.dim_user(clean, known),
            "event_date": lambda known: star.dim_event_date(clean, holiday_rules, known),
        }
        with ThreadPoolExecutor(len(new)) as pool:  # the dimensions don't depend on each other
            list(pool.map(lambda name: self._write(name, batch, new[name](known[name])), new))
        members = {name: self._read(name, [*done, batch]).drop(BATCH) for name in star.LOOKUPS}
        facts = self._write("events", batch, star.fact_rows(clean, members))
        require_clean(check_constraints({"events": facts, **members}))
        self.parts.finish(batch)
        log.info("batch %d loaded into %s", batch, self.parts.root)
        return batch


def load_days(store: DailyStar, raw: DataFrame, country_codes: DataFrame, holiday_rules: DataFrame) -> None:
    """Load ``raw`` in one batch per event day, oldest first."""
    day = F.to_date("time")
    for date in sorted(row[0] for row in raw.select(day).distinct().dropna().collect()):
        in_day = (F.col("time") >= F.lit(date)) & (F.col("time") < F.date_add(F.lit(date), 1))
        store.load(raw.where(in_day), country_codes, holiday_rules)
