"""A record of finished steps, so that a job that was stopped goes on where it was.

Each step fills a folder of its own. A restarted job finds the folders of
the steps that finished for the same inputs and does only the others. A folder that
a stopped step left half full is never read, and its name is not used again.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.session import hadoop_path


def files_version(table: DataFrame) -> str:
    """Changes whenever a file of ``table``, which must be read straight from files, is added, rewritten or removed.

    Reads no column, only what Spark knows of each file.
    """
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    count, mix = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()
    return f"{count} files, {mix or 0}"


class Ledger:
    """Finished steps under ``root``. One run at a time; the owner of ``root`` removes old folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def finished(self) -> list[str]:
        """Folder names of all finished steps: the step's name, a digest of its inputs and a random part."""
        files, done = hadoop_path(self.spark, f"{self.root}/done")
        return sorted(entry.getPath().getName() for entry in files.listStatus(done)) if files.exists(done) else []

    def step(self, name: str, inputs: Sequence[str], work: Callable[[str], object]) -> str:
        """The folder that ``work`` filled for these ``inputs``; calls ``work`` with a new folder if it never finished.

        ``inputs`` are versions of source tables and folders of earlier steps, so a
        changed table redoes every step that depends on it and no other.
        """
        digest = hashlib.sha256("\n".join(inputs).encode()).hexdigest()[:16]
        for folder in self.finished():
            if folder.startswith(f"{name}-{digest}-"):
                return f"{self.root}/{folder}"
        folder = f"{name}-{digest}-{uuid.uuid4().hex[:8]}"
        work(f"{self.root}/{folder}")
        files, record = hadoop_path(self.spark, f"{self.root}/done/{folder}")
        stream = files.create(record)
        stream.write("\n".join(inputs).encode())
        stream.close()
        return f"{self.root}/{folder}"
