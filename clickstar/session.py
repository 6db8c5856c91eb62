"""Session helpers: shared scratch locations and table reads.

Lineage is cut with reliable checkpoints or written tables under the folder
the cluster names in ``spark.checkpoint.dir``; nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only where none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        spark.sparkContext.setCheckpointDir(fallback)
        spark.conf.set("spark.checkpoint.dir", fallback)
        root = fallback
    return root.rstrip("/")


# Folders this process made under names of its own; only these may be removed by :func:`remove_scratch`.
_MADE_HERE: set[str] = set()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/clickstar-{name}-{uuid.uuid4().hex[:12]}"
    claim_path(path)
    return path


def claim_path(path: str) -> None:
    """Note that this process makes the folder ``path``, whose name is fresh and unique."""
    _MADE_HERE.add(path)


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its terms."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process made; any other path raises."""
    if path not in _MADE_HERE:
        raise ValueError(f"{path} was not made by this run; refusing to remove it")
    files, hpath = hadoop_path(spark, path)
    files.delete(hpath, True)
    _MADE_HERE.discard(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def materialize_at(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Like :func:`materialize`, also returning the scratch folder holding the rows."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the input
    only once and stores it columnar, so later reads prune columns.
    """
    return materialize_at(df, name)[0]
