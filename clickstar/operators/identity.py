"""Visitor identity repair: device and user-id backfill and conflict removal.

All per-visitor facts come from one map-side-combined aggregation into a
visitor summary (first complete device, first and latest user id, id range),
which is joined back to the rows. No step buffers a whole visitor in one
window partition, so a bot visitor holding a large share of events costs no
more than any other key; the join back spreads hot visitors over several tasks
(see :mod:`clickstar.operators.skew`).

Orderings are total per visitor: "first" is the least ``(time, event, ...)``,
"latest" the greatest, with text in binary order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.text import extract_user_id
from clickstar.functions.users import AUTHENTICATED, user_type
from clickstar.operators.components import connected_components
from clickstar.operators.skew import join_per_key, spread_by_key

VISITOR = "unique_visitor_id"
USER = "ha_user_id"


def _first_device(browser: str = "browser", os: str = "os") -> Column:
    complete = F.col(browser).isNotNull() & F.col(os).isNotNull()
    return F.min(
        F.when(complete, F.struct(F.col("time"), F.col("event"), F.col(browser).alias("browser"), F.col(os).alias("os")))
    )


def _first_id(user: str = USER) -> Column:
    return F.min(F.when(F.col(user).isNotNull(), F.struct(F.col("time"), F.col("event"), F.col(user).alias("id"))))


# Facts about a visitor that can be put together from those of parts of its rows, each by its minimum or maximum.
LEAST, GREATEST = ("_first_device", "_first_id", "_min_id"), ("_max_id", "_latest_known", "_latest_blank")


def visitor_facts(rows: DataFrame, user: str = USER) -> DataFrame:
    """One row per visitor with the facts of ``LEAST`` and ``GREATEST``."""
    has_id = F.col(user).isNotNull()
    return rows.groupBy(VISITOR).agg(
        _first_device().alias("_first_device"),
        _first_id(user).alias("_first_id"),
        F.min(user).alias("_min_id"),
        F.max(user).alias("_max_id"),
        F.max(F.when(has_id, F.struct(F.col("time"), F.col("event"), F.col(user).alias("id")))).alias("_latest_known"),
        F.max(F.when(~has_id, F.struct(F.col("time"), F.col("event")))).alias("_latest_blank"),
    )


def merge_visitor_facts(facts: DataFrame) -> DataFrame:
    """One row per visitor from facts gathered at different times; the order and repeats don't matter."""
    merged = [F.min(c).alias(c) for c in LEAST] + [F.max(c).alias(c) for c in GREATEST]
    return facts.groupBy(VISITOR).agg(*merged)


def summarize_visitors(facts: DataFrame) -> DataFrame:
    """What the repair steps need of each visitor.

    ``_first_device`` (first row with browser and os), ``_first_id`` (first
    non-null id), ``_min_id``/``_max_id`` (a visitor is conflicted when they
    differ) and ``_latest_id``: the id of the latest row once missing ids are
    filled with the first id.
    """
    # Rows without an id are filled with the first id, so the latest filled row is
    # the greater of the latest identified row and the latest blank row carrying it.
    blank_filled = F.when(
        F.col("_latest_blank").isNotNull() & F.col("_first_id").isNotNull(),
        F.struct(
            F.col("_latest_blank.time").alias("time"),
            F.col("_latest_blank.event").alias("event"),
            F.col("_first_id.id").alias("id"),
        ),
    )
    latest = F.greatest(F.col("_latest_known"), blank_filled)
    return facts.select(
        VISITOR,
        "_first_device",
        "_first_id",
        "_min_id",
        "_max_id",
        latest.getField("id").alias("_latest_id"),
    )


def visitor_summary(rows: DataFrame, user: str = USER) -> DataFrame:
    """:func:`summarize_visitors` of ``rows``. Every aggregate is mergeable, so Spark combines them map-side."""
    return summarize_visitors(visitor_facts(rows, user))


def repair_values() -> Column:
    """All that a visitor's summary puts into its rows; while it stays the same, so do they."""
    latest = F.when(_conflicted(), F.col("_latest_id"))
    return F.struct(F.col("_first_device.browser"), F.col("_first_device.os"), F.col("_first_id.id"), _conflicted(), latest)


def _conflicted() -> Column:
    return F.coalesce(F.col("_min_id") < F.col("_max_id"), F.lit(False))


def with_visitor_summary(
    rows: DataFrame,
    content: list[str] | tuple[str, ...],
    prepare=None,
    row_level=None,
    *,
    user: str = USER,
    buckets: int | None = None,
) -> DataFrame:
    """Rows joined with their visitor's summary, with one shuffle of the rows.

    The rows are hash-partitioned once by visitor plus a salt for hot visitors,
    and ``prepare`` (for example dedup and id extraction) runs on that
    partitioning. Every summary aggregate is a minimum or maximum, which
    duplicates cannot change, so the summary is aggregated straight from the
    input rows after the row-level steps ``row_level`` (combined map-side;
    only per-visitor partial results move) and joined back without moving the
    rows again.
    """
    spread, hot = spread_by_key(rows, [VISITOR], content, buckets=buckets)
    if prepare is not None:
        spread = prepare(spread)
    summary_input = row_level(rows) if row_level is not None else rows
    summary = visitor_summary(summary_input, user)
    return join_per_key(spread, summary, [VISITOR], hot)


def fill_device_column(col: str) -> Column:
    """A NULL browser or os takes the value of the visitor's first complete row."""
    return F.coalesce(F.col(col), F.col("_first_device").getField(col))


def fill_user_column(user: str = USER) -> Column:
    """A NULL id takes the visitor's first known id, earlier or later in time."""
    return F.coalesce(F.col(user), F.col("_first_id.id"))


def keep_consistent(user: str = USER) -> Column:
    """True unless the visitor is conflicted and the row's id is not its latest id."""
    return ~_conflicted() | (F.col(user) == F.col("_latest_id"))


def first_known_device(rows: DataFrame) -> DataFrame:
    """Per visitor with a complete row, ``browser`` and ``os`` of its first one."""
    per = rows.groupBy(VISITOR).agg(_first_device().alias("d")).where(F.col("d").isNotNull())
    return per.select(VISITOR, F.col("d.browser").alias("browser"), F.col("d.os").alias("os"))


def first_known_user(rows: DataFrame, user: str = USER) -> DataFrame:
    """Per visitor with an id, the id of its first row that has one."""
    per = rows.groupBy(VISITOR).agg(_first_id(user).alias("f")).where(F.col("f").isNotNull())
    return per.select(VISITOR, F.col("f.id").alias(user))


def backfill_device(rows: DataFrame, **spread) -> DataFrame:
    """Fill NULL browser or os from the visitor's first complete row; known values stay."""
    cols = rows.columns
    joined = with_visitor_summary(rows, cols, **spread)
    out = {c: fill_device_column(c) if c in ("browser", "os") else F.col(c) for c in cols}
    return joined.select(*[out[c].alias(c) for c in cols])


def backfill_user_id(rows: DataFrame, user: str = USER, **spread) -> DataFrame:
    """Fill NULL ids from the visitor's first known id; known ids never change."""
    cols = rows.columns
    joined = with_visitor_summary(rows, cols, user=user, **spread)
    out = {c: fill_user_column(user) if c == user else F.col(c) for c in cols}
    return joined.select(*[out[c].alias(c) for c in cols])


def conflicting_visitors(filled: DataFrame, user: str = USER) -> DataFrame:
    """Visitors whose rows carry more than one distinct non-null id (exact text)."""
    per = filled.groupBy(VISITOR).agg(
        F.count_distinct(user).alias("n_ids"), F.count(user).alias("n_rows")
    )
    return per.where(F.col("n_ids") > 1)


def latest_user_per_visitor(filled: DataFrame, user: str = USER) -> DataFrame:
    """For each conflicted visitor, the id on its latest row with an id (it wins)."""
    per = filled.where(F.col(user).isNotNull()).groupBy(VISITOR).agg(
        F.max(F.struct(F.col("time"), F.col("event"), F.col(user).alias("id"))).alias("latest"),
        F.min(user).alias("_lo"),
        F.max(user).alias("_hi"),
    )
    return per.where(F.col("_lo") < F.col("_hi")).select(VISITOR, F.col("latest.id").alias(user))


def rank_visitor_events(rows: DataFrame, bucket: str = "second") -> DataFrame:
    """``rank``: 1 plus the visitor's rows with a strictly greater ``(time, event)``.

    Rows equal in visitor, time and event share a rank. The rank is computed
    within time buckets of one visitor (so a hot visitor spreads over many
    tasks), then offset by the row count of the visitor's later buckets.
    ``bucket`` is a ``date_trunc`` unit such as 'hour', 'minute' or 'second'.
    """
    tagged = rows.withColumn("_bucket", F.date_trunc(bucket, F.col("time")).cast("timestamp_ntz"))
    within = Window.partitionBy(VISITOR, "_bucket").orderBy(F.desc("time"), F.desc("event"))
    local = tagged.withColumn("_local", F.rank().over(within))
    counts = tagged.groupBy(VISITOR, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    later = Window.partitionBy(VISITOR).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(later), F.lit(0))).drop("_n")
    ranked = local.join(offsets, [VISITOR, "_bucket"], "left")
    return ranked.select(*rows.columns, (F.col("_local") + F.col("_offset")).cast("int").alias("rank"))


def link_people(events: DataFrame) -> DataFrame:
    """``unique_visitor_id`` and ``person_id``, the least visitor that shared accounts lead to.

    Only accounts of authenticated users link, and they compare as exact text. A
    visitor without one is a person of its own.
    """
    account = extract_user_id("ha_user_id")
    rows = events.select("unique_visitor_id", F.when(user_type(account) == AUTHENTICATED, account).alias("account"))
    pairs = rows.where("account is not null").distinct()
    first = pairs.groupBy("account").agg(F.min("unique_visitor_id").alias("first"))
    edges = pairs.join(first, "account").select(F.col("unique_visitor_id").alias("a"), F.col("first").alias("b"))
    people = connected_components(edges)
    visitors = rows.select("unique_visitor_id").distinct()
    linked = visitors.join(people.withColumnRenamed("id", "unique_visitor_id"), "unique_visitor_id", "left")
    return linked.select("unique_visitor_id", F.coalesce("component", "unique_visitor_id").alias("person_id"))
