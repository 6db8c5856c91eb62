"""Spreading hot keys over several tasks.

Visitor activity is skewed: one bot visitor may hold a third of all events. An
operator that needs all rows of a key in one place would then give one task a
third of the data. Instead, every key with more rows than an even share of one
partition is split: its rows are spread by a hash of the row content over as
many tasks as its size calls for, and the per-key attributes those rows need
are copied once per task. There are always fewer such keys than partitions, so
broadcasting them is safe at any data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
BUCKETS = "_buckets"


def default_buckets(df: DataFrame) -> int:
    """The partitions of a shuffle."""
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def hot_keys(df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Keys holding more than one ``buckets``-th of the rows, and the ``_buckets`` to split each into.

    Fewer than ``buckets`` rows, whatever the input size; rows are counted map-side first.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    shares = F.col("_n") * buckets / counts.select(F.sum("_n")).scalar()
    return counts.select(*keys, F.ceil(shares).cast("int").alias(BUCKETS)).where(F.col(BUCKETS) > 1)


def salt_rows(df: DataFrame, keys: Sequence[str], hot: DataFrame, buckets: int, content: Sequence[str]) -> DataFrame:
    """Add ``_salt``: a hash of ``content`` modulo the key's buckets, 0 for ordinary keys.

    Rows with a NULL key part match nothing in an equi-join, so they are spread
    over all ``buckets``. Rows equal in ``content`` always get the same salt, so
    duplicates stay together and a retried task assigns the same salt again.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    split = F.when(null_key, F.lit(buckets)).otherwise(F.coalesce(F.col(BUCKETS), F.lit(1)))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in content]), split).cast("int")
    return df.join(F.broadcast(hot), list(keys), "left").withColumn(SALT, salt).drop(BUCKETS)


def spread_by_key(
    df: DataFrame,
    keys: Sequence[str],
    content: Sequence[str],
    *,
    buckets: int | None = None,
    partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition ``df`` by ``keys`` plus a salt that splits the hot keys.

    Returns the partitioned frame (with ``_salt``) and the hot-key table, for
    :func:`join_per_key`. ``partitions`` fixes the partition count; by default
    adaptive execution sizes it.
    """
    buckets = buckets or default_buckets(df)
    hot = hot_keys(df, keys, buckets)
    salted = salt_rows(df, keys, hot, buckets, content)
    cols = [*[F.col(k) for k in keys], F.col(SALT)]
    spread = salted.repartition(partitions, *cols) if partitions else salted.repartition(*cols)
    return spread, hot


def join_per_key(
    spread: DataFrame, per_key: DataFrame, keys: Sequence[str], hot: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``per_key`` rows onto rows partitioned by :func:`spread_by_key`.

    Each hot key's ``per_key`` rows are copied once per bucket of the key, so
    every salted slice meets all of them. The row side keeps its partitioning;
    only the ``per_key`` side is shuffled.
    """
    salts = F.sequence(F.lit(0), F.coalesce(F.col(BUCKETS), F.lit(1)) - 1)
    copied = per_key.join(F.broadcast(hot), list(keys), "left").withColumn(SALT, F.explode(salts)).drop(BUCKETS)
    return spread.join(copied, [*keys, SALT], how)
