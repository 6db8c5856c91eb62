"""Feed files of JSON envelopes, read with the declared nested schema.

Two layouts are accepted: a JSON array of envelopes per file (read whole, one
task per file) and JSON Lines, one envelope per line (splittable, so large
files are read by many tasks). Properties bind by name; absent or null fields
and a null ``properties`` stay NULL; text is not altered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickstar import schemas


def read_json_envelopes(
    spark: SparkSession, paths: str | Sequence[str], lines: bool = False, skip_broken: bool = False
) -> DataFrame:
    """Envelopes from JSON array files (``lines=False``) or JSON Lines files.

    A file that is cut short or no JSON makes the read fail, since its events would
    be missing without notice; with ``skip_broken`` it (or the broken line) is left out.
    """
    reader = spark.read.schema(schemas.ENVELOPE).option("mode", "DROPMALFORMED" if skip_broken else "FAILFAST")
    if not lines:
        reader = reader.option("multiLine", True)
    return reader.json(list(paths) if not isinstance(paths, str) else paths)
