"""Tables that grow by numbered parts, which become visible one after the other.

A part may span several tables. Its folders are written first; an empty marker file
then makes it visible in all of them at once. A part that was stopped midway is never
read, and its number is not used again, so nothing has to be removed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickstar.operators.cleaning import conform
from clickstar.session import hadoop_path


class Parts:
    """The tables under ``root``; ``part`` names the column that tells a row's part. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str, part: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.part = part

    def _numbers(self, folder: str) -> list[int]:
        files, path = hadoop_path(self.spark, f"{self.root}/{folder}")
        names = [entry.getPath().getName() for entry in files.listStatus(path)] if files.exists(path) else []
        return sorted(int(name.removeprefix(f"{self.part}=")) for name in names if name.startswith(f"{self.part}="))

    def done(self) -> list[int]:
        """Numbers of the visible parts."""
        return self._numbers("done")

    def next(self, first_table: str) -> int:
        """A number that no part has; ``first_table`` is the one that each part writes first."""
        return max([*self._numbers(first_table), *self.done()], default=0) + 1

    def finish(self, number: int) -> None:
        """Make a part visible."""
        files, marker = hadoop_path(self.spark, f"{self.root}/done/{self.part}={number}")
        files.create(marker).close()

    def path(self, table: str, number: int) -> str:
        return f"{self.root}/{table}/{self.part}={number}"

    def read(self, table: str, schema: T.StructType, numbers: Iterable[int]) -> DataFrame:
        """What the parts ``numbers`` hold of a table, which they may lack, with the number of each row's part."""
        schema = T.StructType([*schema.fields, T.StructField(self.part, T.IntegerType())])
        paths = [self.path(table, n) for n in sorted(set(numbers) & set(self._numbers(table)))]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*paths)

    def write(self, table: str, schema: T.StructType, number: int, rows: DataFrame, *split: str) -> DataFrame:
        """Store ``rows`` as a part's share of a table, in folders by ``split``, and read them back."""
        conform(rows, schema).write.partitionBy(*split).parquet(self.path(table, number))
        return self.read(table, schema, [number]).drop(self.part)
