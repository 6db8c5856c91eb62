"""Row-level cleaning: blanks, duplicates, typing and the envelope shape."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar import schemas
from clickstar.functions.text import blank_to_null as blank_to_null_col
from clickstar.functions.times import format_event_time, parse_event_time

# Attributes that the raw stage stores as '' when missing.
BLANKABLE = ("browser", "os", "ha_user_id")


def fill_blanks(df: DataFrame, cols: Sequence[str] = BLANKABLE) -> DataFrame:
    """NULL to '' in ``cols``; every other value, blank ones included, unchanged."""
    return df.fillna("", subset=list(cols))


def blank_to_null(df: DataFrame, cols: Sequence[str] = BLANKABLE) -> DataFrame:
    """Empty or white-space-only values of ``cols`` to NULL; no other value is trimmed."""
    return df.withColumns({c: blank_to_null_col(c) for c in cols})


def dedup_events(df: DataFrame, cols: Sequence[str] = schemas.RAW_COLUMNS) -> DataFrame:
    """Each distinct row over ``cols`` once (NULL equals NULL; values compared exactly).

    Columns outside ``cols``, such as ``window_id``, are dropped, so an event landed
    by two overlapping windows appears once. Spark aggregates map-side before
    the shuffle, so landed duplicates cost little network.
    """
    return df.select(*cols).dropDuplicates()


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where all ``cols`` are non-null."""
    return df.dropna(how="any", subset=list(cols))


def flatten_events(envelopes: DataFrame) -> DataFrame:
    """Lift ``properties`` to columns beside ``event``; a NULL struct gives six NULLs."""
    return envelopes.select("event", *[F.col("properties")[f].alias(f) for f in schemas.PROPERTY_FIELDS])


def typed_columns() -> list:
    """The seven raw columns typed from flattened feed text, in stage order."""
    cols = {c: F.col(c).cast("string") for c in schemas.RAW_COLUMNS if c != "time"}
    cols["time"] = parse_event_time(F.col("time").cast("string"))
    return [cols[c].alias(c) for c in schemas.RAW_COLUMNS]


def cast_raw_types(flat: DataFrame) -> DataFrame:
    """Type flattened feed rows: ``time`` parsed to ``timestamp_ntz``, attributes as text.

    Unparseable time gives NULL; the row is kept (see :func:`parse_event_time`).
    """
    return flat.select(*typed_columns())


def nest_events(df: DataFrame) -> DataFrame:
    """Flat events back to feed envelopes; NULL properties stay as NULL fields.

    ``time`` becomes text ``yyyy-MM-dd HH:mm:ss`` with a six-digit fraction only
    when it is not zero, so flattening and parsing gives the input back.
    """
    props = F.struct(
        format_event_time("time").alias("time"),
        *[F.col(f).alias(f) for f in schemas.PROPERTY_FIELDS if f != "time"],
    )
    return df.select("event", props.alias("properties"))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types; a missing column raises."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"frame lacks columns {missing}; expected {[f.name for f in schema.fields]}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
