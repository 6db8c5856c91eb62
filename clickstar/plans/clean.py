"""The clean stage: raw events in, repaired events out.

Steps, in order: (1) blank browser, os and user id become NULL; (2) rows equal
in the seven data columns collapse to one; (3) ``country_code`` becomes the
canonical ``country``; (4) a missing browser or os comes from the visitor's
first complete row; (5) the user id is reduced to its first digit run; (6) a
missing id comes from the visitor's first id, earlier or later; (7) for a
visitor left with several ids, rows whose id differs from its latest row's id
are deleted.

Physical plan: the rows are shuffled once, by visitor plus a salt for hot
visitors; dedup and the join with the visitor summary run on that
partitioning. The summary (minima and maxima only) is aggregated map-side
from the scanned rows, so only per-visitor partial results move.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from clickstar import schemas
from clickstar.functions.text import extract_user_id
from clickstar.operators.cleaning import blank_to_null
from clickstar.operators.geo import normalize_country
from clickstar.operators.identity import (
    fill_device_column,
    fill_user_column,
    keep_consistent,
    with_visitor_summary,
)
from clickstar.operators.skew import SALT
from clickstar.sources.stages import write_stage

log = logging.getLogger(__name__)

# Internal columns the conflict reports read from the filled rows.
CONFLICT_COLUMNS = ("_min_id", "_max_id", "_latest_id")


def extract_ids(rows: DataFrame) -> DataFrame:
    """Step 5."""
    return rows.withColumn("ha_user_id", extract_user_id("ha_user_id"))


def _dedup_and_extract(spread: DataFrame) -> DataFrame:
    # The salt is a function of the row content, so it may join the dedup key:
    # the grouping then matches the partitioning and needs no further shuffle.
    return extract_ids(spread.dropDuplicates([*schemas.RAW_COLUMNS, SALT]))


def filled_events(
    raw: DataFrame,
    country_codes: DataFrame,
    *,
    on_unknown: str = "label",
    buckets: int | None = None,
) -> DataFrame:
    """Steps 1 to 6: the clean columns plus the visitor's conflict facts.

    Besides the seven clean columns the frame carries ``_min_id``, ``_max_id``
    (a visitor is conflicted when they differ) and ``_latest_id`` (the id that
    wins a conflict), so step 7 and the conflict reports are simple filters.
    """
    rows = blank_to_null(raw.select(*schemas.RAW_COLUMNS))
    joined = with_visitor_summary(rows, list(schemas.RAW_COLUMNS), _dedup_and_extract, extract_ids, buckets=buckets)
    return fill_events(joined, country_codes, on_unknown=on_unknown)


def fill_events(joined: DataFrame, country_codes: DataFrame, *, on_unknown: str = "label") -> DataFrame:
    """Steps 3, 4 and 6 for deduplicated rows that carry their visitor's summary."""
    filled = joined.select(
        "event",
        "time",
        "unique_visitor_id",
        fill_user_column().alias("ha_user_id"),
        fill_device_column("browser").alias("browser"),
        fill_device_column("os").alias("os"),
        "country_code",
        *CONFLICT_COLUMNS,
    )
    return normalize_country(filled, country_codes, on_unknown=on_unknown)


def clean_events(raw: DataFrame, country_codes: DataFrame, **options) -> DataFrame:
    """The clean stage: steps 1 to 7, one row per surviving row (no second dedup)."""
    filled = filled_events(raw, country_codes, **options)
    return filled.where(keep_consistent()).select(*schemas.CLEAN_COLUMNS)


def stale_rows(filled: DataFrame) -> DataFrame:
    """The filled rows step 7 deletes, repeats kept."""
    return filled.where(~keep_consistent()).select(*schemas.CLEAN_COLUMNS)


def latest_pair_rows(filled: DataFrame) -> DataFrame:
    """Filled rows of conflicted visitors that carry the winning (latest) id; these survive."""
    conflicted = F.coalesce(F.col("_min_id") < F.col("_max_id"), F.lit(False))
    return filled.where(conflicted & (F.col("ha_user_id") == F.col("_latest_id"))).select(*schemas.CLEAN_COLUMNS)


def conflict_counts(filled: DataFrame) -> DataFrame:
    """One row: conflicted visitors, their identified rows, and the rows step 7 deletes."""
    conflicted = F.coalesce(F.col("_min_id") < F.col("_max_id"), F.lit(False))
    return filled.agg(
        F.count_distinct(F.when(conflicted, F.col("unique_visitor_id"))).cast("long").alias("conflicted_visitors"),
        F.count_if(conflicted & F.col("ha_user_id").isNotNull()).cast("long").alias("conflicted_rows"),
        F.count_if(~keep_consistent()).cast("long").alias("deleted_rows"),
    )


def write_clean_stage(raw: DataFrame, country_codes: DataFrame, path: str, **options) -> dict[str, int]:
    """Clean ``raw`` and replace the clean stage at ``path``; returns and logs the conflict counts.

    ``conflicted_rows`` (identified rows of conflicted visitors) and
    ``deleted_rows`` are observed while the stage is written, so reporting them
    costs no extra pass over the data.
    """
    filled = filled_events(raw, country_codes, **options)
    conflicted = F.coalesce(F.col("_min_id") < F.col("_max_id"), F.lit(False))
    observation = Observation("clean_stage")
    observed = filled.observe(
        observation,
        F.count_if(conflicted & F.col("ha_user_id").isNotNull()).alias("conflicted_rows"),
        F.count_if(~keep_consistent()).alias("deleted_rows"),
        F.count(F.lit(1)).alias("filled_rows"),
    )
    write_stage(observed.where(keep_consistent()).select(*schemas.CLEAN_COLUMNS), path)
    counts = {k: int(v or 0) for k, v in observation.get.items()}
    log.info("clean stage written to %s: %s", path, counts)
    return counts
