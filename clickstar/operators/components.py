"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is connected with, for every vertex of the edges ``a``, ``b``.

    In each round a vertex takes the smallest label among its neighbours, then
    the label of the vertex that its own label names; the second step halves the
    way still to go, so long chains take few rounds. Each round's labels are
    written to the shared folder, so a lost executor costs one round at most.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).toDF("id", "near").where("id != near")
    both = materialize(both.distinct(), "edges")
    labels = both.groupBy("id").agg(F.least(F.min("near"), F.first("id")).alias("component"))
    labels = materialize(labels, "labels")
    while True:
        lowest = (
            both.join(labels.select(F.col("id").alias("near"), F.col("component").alias("offered")), "near")
            .groupBy("id")
            .agg(F.min("offered").alias("offered"))
        )
        stepped = labels.join(lowest, "id").select("id", F.least("component", "offered").alias("next"), "component")
        above = labels.select(F.col("id").alias("next"), F.col("component").alias("jump"))
        moved = stepped.join(above, "next", "left").select(
            "id", F.least("next", "jump").alias("component"), (F.least("next", "jump") < F.col("component")).alias("moved")
        )
        moved = materialize(moved, "labels")
        labels = moved.select("id", "component")
        if moved.where("moved").isEmpty():
            return labels
