"""Dense surrogate keys in natural-key order, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.session import materialize

# monotonically_increasing_id holds the partition above this many bits and the row's position below.
_POSITION_BITS = 33


def new_member_keys(members: DataFrame, order: Sequence[str], known: DataFrame | None) -> DataFrame:
    """Number those ``members`` that ``known`` lacks, in ``order``, from the next free ``id`` on; all without ``known``."""
    if known is None:
        return dense_keys(members, order)
    last = known.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    fresh = dense_keys(members.join(known.select(*order), list(order), "left_anti"), order)
    return fresh.withColumn("id", F.col("id") + last)


def dense_keys(df: DataFrame, order: Sequence[str], key: str = "id", partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` 1, 2, 3, ... in ascending ``order`` (binary order for text).

    The rows are range-partitioned, sorted within partitions and written once
    under the shared checkpoint folder with their positions, so the counts and
    the numbering read the same layout even if tasks are retried. The driver
    receives one count per partition and turns these into offsets. ``order``
    must identify rows uniquely for the result to be fixed.
    """
    cols = [F.asc_nulls_first(c) for c in order]
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    tagged = ranged.sortWithinPartitions(*cols).withColumn("_pos", F.monotonically_increasing_id())
    tagged = materialize(tagged, "dense-keys")
    part = F.shiftright("_pos", _POSITION_BITS).cast("int")
    counts = dict(map(tuple, tagged.groupBy(part).count().collect()))
    sizes = [counts.get(i, 0) for i in range(max(counts, default=0) + 1)]
    offsets = np.cumsum([0, *sizes[:-1]], dtype=np.int64)
    position = F.col("_pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return tagged.withColumn(key, F.get(F.lit(offsets), part) + position + 1).drop("_pos")
