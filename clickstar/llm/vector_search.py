"""Nearest vectors by inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then put into its leaf.
A query walks the tree best-bin-first: a priority queue holds the branches not
taken yet, and the most promising one is opened next. How many leaves to visit
is widened on sample queries until they find enough of their true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstar.session import materialize, read_table

NEIGHBOURS = 20
SAMPLE_ROWS = 20_000  # most vectors that the tree is fitted on
SAMPLE_QUERIES = 200  # most queries that the number of leaves is calibrated on
LEAF_ROWS = 1000
RECALL = 0.97
BRANCHES = 8
BLOCK_ROWS = 16_384  # rows, and queries, that meet in one task at a time
_HITS = "query_id long, vec_id long, score double"


@dataclass
class Node:
    centre: np.ndarray
    leaf: int = -1
    children: list[Node] = field(default_factory=list)
    centres: np.ndarray | None = None  # those of the children, one a row


def _k_means(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Cluster number of each vector after a few rounds."""
    centres = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(8):
        nearest = np.argmax(vectors @ centres.T - 0.5 * (centres**2).sum(1), axis=1)
        for i in range(k):
            if (nearest == i).any():
                centres[i] = vectors[nearest == i].mean(0)
    return nearest


class Tree:
    """Leaves numbered from 0; ``leaf_rows`` is their largest size in the sample."""

    def __init__(self, sample: np.ndarray, leaf_rows: int) -> None:
        self.leaves = 0
        self.root = self._grow(sample, leaf_rows, np.random.default_rng(7))

    def _grow(self, vectors: np.ndarray, leaf_rows: int, rng: np.random.Generator) -> Node:
        node = Node(vectors.mean(0))
        parts = []
        if len(vectors) > leaf_rows:
            nearest = _k_means(vectors, min(BRANCHES, len(vectors)), rng)
            parts = [vectors[nearest == i] for i in np.unique(nearest)]
        if len(parts) > 1:
            node.children = [self._grow(part, leaf_rows, rng) for part in parts]
            node.centres = np.stack([child.centre for child in node.children])
        else:  # small enough, or equal vectors only
            node.leaf, self.leaves = self.leaves, self.leaves + 1
        return node

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: always on to the nearest centre."""
        out = np.zeros(len(vectors), np.int64)
        waiting = [(self.root, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if node.leaf >= 0:
                out[rows] = node.leaf
                continue
            nearest = np.argmax(vectors[rows] @ node.centres.T - 0.5 * (node.centres**2).sum(1), axis=1)
            waiting += [(child, rows[nearest == i]) for i, child in enumerate(node.children) if (nearest == i).any()]
        return out

    def best_leaves(self, query: np.ndarray, count: int, sizes: np.ndarray | None = None, rows: int = 0) -> list[int]:
        """The ``count`` most promising leaves, best first, and more until they hold ``rows`` rows by their ``sizes``."""
        queue, found, number, held = [(0.0, 0, self.root)], [], 1, 0
        while queue and (len(found) < count or held < rows):
            _, _, node = heapq.heappop(queue)
            if node.leaf >= 0:
                found.append(node.leaf)
                held += 0 if sizes is None else int(sizes[node.leaf])
                continue
            for child, nearness in zip(node.children, (node.centres @ query).tolist(), strict=True):
                heapq.heappush(queue, (-nearness, number, child))
                number += 1
        return found


class Blocks:
    """All rows in the order of their leaves, cut into blocks of about ``rows``.

    Small leaves that lie side by side in the tree share a block; a large leaf spans several.
    """

    def __init__(self, sizes: np.ndarray, rows: int) -> None:
        ends = np.cumsum(sizes)
        self.rows = rows
        self.starts = ends - sizes
        self.sizes = np.maximum(sizes, 1)
        self.first = self.starts // rows
        self.last = (self.starts + self.sizes - 1) // rows

    def reached(self, leaves: list[int]) -> np.ndarray:
        """The blocks that hold rows of ``leaves``, each once."""
        covered = np.zeros(self.last.max() + 2, np.int64)
        np.add.at(covered, self.first[leaves], 1)
        np.add.at(covered, self.last[leaves] + 1, -1)
        return np.flatnonzero(np.cumsum(covered))

    def holding(self, leaf: Column, row: Column) -> Column:
        """The block of a row; the hash ``row`` deals those of a large leaf over its blocks."""
        at = F.get(F.lit(self.starts), leaf) + F.pmod(row, F.get(F.lit(self.sizes), leaf))
        return F.floor(at / self.rows).cast("long")


def nearest_in(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best rows other than itself by exact inner product; ties go to smaller ids."""
    names, found, scored = [], [np.zeros(0, np.int64)], [np.zeros(0)]
    if len(queries) and len(rows):
        ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"]).astype(np.float64)
        for at in range(0, len(queries), 256):
            part = queries.iloc[at : at + 256]
            asked = np.stack(part["vector"]).astype(np.float64)
            rough = asked @ vectors.T
            keep = min(k + 1, len(ids))
            edges = np.partition(rough, -keep, axis=1)[:, -keep]
            for name, query, near, edge in zip(part["id"], asked, rough, edges, strict=True):
                # Rounding may part equal vectors, so near ties are scored again, one by one.
                best = np.flatnonzero((near >= edge - 1e-9 * max(1.0, abs(edge))) & (ids != name))
                scores = (vectors[best] * query).sum(axis=1)
                order = np.lexsort((ids[best], -scores))[:k]
                names += [name] * len(order)
                found.append(ids[best][order])
                scored.append(scores[order])
    hits = {"query_id": np.array(names, np.int64), "vec_id": np.concatenate(found), "score": np.concatenate(scored)}
    return pd.DataFrame(hits)


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _calibrate(tree: Tree, rows: DataFrame, queries: pd.DataFrame, k: int, recall: float) -> int:
    """Leaves to visit so that the sample queries find the wanted share of their true neighbours."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hits = nearest_in(queries, batch, k)
            yield hits.merge(batch[["id", "leaf"]], left_on="vec_id", right_on="id").drop(columns="id")

    truth = _best(rows.mapInPandas(search, f"{_HITS}, leaf long"), k).select("query_id", "leaf").toPandas()
    ranks = []
    for name, query in zip(queries["id"], queries["vector"], strict=True):
        order = np.empty(tree.leaves, np.int64)
        order[tree.best_leaves(np.asarray(query, np.float64), tree.leaves)] = np.arange(tree.leaves)
        ranks += order[truth.loc[truth["query_id"] == name, "leaf"]].tolist()
    return int(np.quantile(ranks, recall, method="higher")) + 1 if ranks else 1


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared.

    Left out are vectors that are null, empty, all zero, hold null or non-finite
    components, or have another length than most.
    """
    rows = table.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("id").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0))
    usual = rows.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    return rows.where(F.size("vector") == F.lit(usual))


def nearest_vectors(
    table: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = NEIGHBOURS,
    recall: float = RECALL,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the nearest ``k`` rows of each query row.

    ``is_query`` is a condition on ``key``. A query is no neighbour of itself;
    repeated vectors are neighbours like any other. No usable vector, no rows.
    """
    rows = usable_vectors(table, key, vector).withColumn("is_query", is_query)
    total = rows.count()
    order = F.xxhash64("id")
    # The sample's last row is found first, so that only the sample itself is sent to the driver.
    place_in_order = F.struct(order.alias("hash"), "id")
    last = rows.select(place_in_order.alias("at")).orderBy("at").limit(SAMPLE_ROWS).agg(F.max("at")).scalar()
    sample = rows.where(place_in_order <= last).orderBy(order, "id").toPandas()
    if sample.empty:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    leaf_rows = max(BRANCHES, LEAF_ROWS * len(sample) // total)
    tree = Tree(np.stack(sample["vector"]).astype(np.float64), leaf_rows)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.place(np.stack(batch["vector"]).astype(np.float64)))

    rows = materialize(rows.mapInPandas(place, "id long, vector array<double>, is_query boolean, leaf long"), "leaves")
    asked = rows.where("is_query").select("id", "vector")
    visits = _calibrate(tree, rows, asked.orderBy(order, "id").limit(SAMPLE_QUERIES).toPandas(), k, recall)

    held, n_queries = np.zeros(tree.leaves, np.int64), 0
    counts = rows.groupBy("leaf").agg(F.count(F.lit(1)), F.count_if("is_query"))
    for leaf, n, n_asked in counts.collect():  # one row per leaf, whose number the sample bounds
        held[leaf] = n
        n_queries += n_asked
    blocks = Blocks(held, BLOCK_ROWS)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # One row more than wanted, since a query is no neighbour of itself.
            leaves = [tree.best_leaves(np.asarray(q, np.float64), visits, held, k + 1) for q in batch["vector"]]
            yield batch.assign(blocks=[blocks.reached(found) for found in leaves])

    # A query goes once to each block, however many of the block's leaves it visits. Many queries
    # are dealt into parts, and the rows go to each of them, so that no task holds more than a block of either.
    parts = max(1, -(-n_queries // BLOCK_ROWS))
    wanted = asked.mapInPandas(visit, "id long, vector array<double>, blocks array<long>").select(
        F.explode("blocks").alias("block"), F.pmod(order, F.lit(parts)).cast("int").alias("part"), "id", "vector"
    )
    dealt = rows.select(
        blocks.holding(F.col("leaf"), order).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "id", "vector",
    )

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return nearest_in(queries, block, k)

    hits = wanted.groupBy("block", "part").cogroup(dealt.groupBy("block", "part")).applyInPandas(search, _HITS)
    return _best(hits, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, sf_dir, "embeddings"), F.col("id") % 20 == 0)
