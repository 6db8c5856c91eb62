"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

This is a set similarity join by T-occurrence search. Two sets that are similar
enough must share at least T shingles, so a document's partners are those that
turn up T times in the inverted lists of its shingles. As in DivideSkip, the
rare shingles' short lists are merged and counted first, and the frequent
shingles' long lists are only probed for the documents that are still possible.

Documents with equal sets are one class and searched for once. Of each set only
so many of its rarest shingles need lists that no partner can be missed. Lists
of up to ``SHORT_LIST`` documents are merged across the cluster; each longer one
comes from a large family of near copies and is searched as a block of its own,
which returns only as many links as it takes to connect the family.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstar.operators.components import connected_components
from clickstar.session import materialize, materialize_at, read_table, remove_scratch

WORDS = 4
PERCENT = 85
SHORT_LIST = 64
BLOCK_ROWS = 1024
# Frequent shingles are put last in each set. Which of them are known only changes the speed, never a result.
FREQUENT_SHINGLES = 500_000
FILTER_BITS = 1 << 23
_SEEN_TOGETHER = 3
_ROWS_AT_ONCE = 1000
_ROWS_COUNTED = 4000  # documents among which frequent shingles are looked for
_MIX = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words, A-Z in lower case.

    A shorter text is one run; a null text or one without words gives an empty set.
    """
    found = text.encode("utf-8", "replace").lower().split() if text else []
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    total = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        total = (total ^ hashes[i : i + len(total)]) * _MIX[0]
        total = (total ^ (total >> np.uint64(29))) * _MIX[1]
    return np.unique(total)


def _frequent(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several documents of one batch share, with their counts, sorted by shingle."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS_COUNTED):
                sets = [shingle_set(t, words) for t in batch["text"].iloc[at : at + _ROWS_COUNTED]]
                shingles, n = np.unique(np.concatenate(sets), return_counts=True)
                often = n >= _SEEN_TOGETHER
                yield pd.DataFrame({"shingle": shingles[often].view(np.int64), "n": n[often]})

    counts = docs.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).toArrow().to_pandas()
    shingles = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], top["n"].to_numpy(np.int64)[order]


def _rarest(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``id``, set size ``n``, a ``signature`` equal for equal sets, and the ``rare`` shingles to be listed."""
    frequent, counts = _frequent(docs, words)

    def rarest(shingles: np.ndarray) -> np.ndarray:
        listed = len(shingles) - -(-percent * len(shingles) // 100) + 1
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
            n = np.where(frequent[at] == shingles, counts[at], 0)
            shingles = shingles[np.argsort(n, kind="stable")]
        return shingles[:listed].view(np.int64)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS_AT_ONCE):
                part = batch.iloc[at : at + _ROWS_AT_ONCE]
                sets = [shingle_set(t, words) for t in part["text"]]
                yield pd.DataFrame(
                    {
                        "id": part["id"],
                        "n": [len(s) for s in sets],
                        "signature": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                        "rare": [rarest(s) if len(s) else s.view(np.int64) for s in sets],
                    }
                )

    return docs.mapInPandas(describe, "id long, n long, signature binary, rare array<long>")


def _id_filter(ids: DataFrame) -> np.ndarray:
    """A bit map of ``FILTER_BITS`` bits in which the hash of each ``id`` is set."""
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    words = ids.select((place / 64).cast("int").alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit"))
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    for word, value in words.collect():
        bits[word] = value
    return bits


def _whole_sets(docs: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """``id`` and ``shingles`` of the ``members``, and of a few others whose ids hash alike.

    The bit map has a fixed size, so the texts need not be shuffled to be joined
    with the members. Rows that it lets through in vain only cost time.
    """
    bits = _id_filter(members)

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            place = batch["place"].to_numpy()
            wanted = batch[(bits[place // 64] >> (place % 64)) & 1 == 1]
            for at in range(0, len(wanted), _ROWS_AT_ONCE):
                part = wanted.iloc[at : at + _ROWS_AT_ONCE]
                found = [shingle_set(t, words).view(np.int64) for t in part["text"]]
                yield pd.DataFrame({"id": part["id"], "shingles": found})

    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)).alias("place")
    return docs.select("id", "text", place).mapInPandas(sets, "id long, shingles array<long>")


def search_block(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all members of a block that similar pairs connect.

    For each set in turn, the short ones of its shingles' lists are merged by
    counting. Members that could still reach the overlap with the help of the
    long lists, and are not connected yet, are probed in these by binary search.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets = [np.sort(sets[i]) for i in order]
    sizes = np.array([len(s) for s in sets])
    shingles, places = np.unique(np.concatenate(sets), return_inverse=True)
    members = np.repeat(np.arange(len(sets)), sizes)
    by_shingle = np.argsort(places, kind="stable")
    lengths = np.bincount(places, minlength=len(shingles))
    starts = np.concatenate(([0], np.cumsum(lengths)))
    members, ends = members[by_shingle], np.cumsum(sizes)
    group = np.arange(len(sets))
    links = []
    for i, size in enumerate(sizes):
        own = places[ends[i] - size : ends[i]]
        own = own[np.argsort(lengths[own], kind="stable")]
        fewest = -(-percent * size // 100)
        n_long = int(fewest // 2)
        short, long = own[: size - n_long], own[size - n_long :]
        merged = np.concatenate([members[starts[s] : starts[s + 1]] for s in short])
        seen = np.bincount(merged[merged < i], minlength=i)[:i]
        needed = -(-percent * (size + sizes[:i]) // (100 + percent))
        possible = np.flatnonzero((seen + n_long >= needed) & (100 * sizes[:i] >= percent * size))
        for j in possible[np.argsort(-seen[possible], kind="stable")]:
            if group[j] == group[i]:
                continue
            other = np.sort(places[ends[j] - sizes[j] : ends[j]])
            at = np.minimum(np.searchsorted(other, long), len(other) - 1)
            if seen[j] + np.count_nonzero(other[at] == long) >= needed[j]:
                links.append((int(ids[order[i]]), int(ids[order[j]])))
                group[group == group[i]] = group[j]
    return links


def _possible_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents that meet in short lists often enough to be similar, with the overlap they need."""
    n_long = F.sum(F.col("long").cast("long")).over(Window.partitionBy("id"))
    listed = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    lists = lists.select("shingle", "id", "n", "long", (n_long + F.col("n") - listed).alias("unseen")).where("not long")
    a, b = (lists.select("shingle", *[F.col(c).alias(c + x) for c in ("id", "n", "unseen")]) for x in "ab")
    similar_size = (100 * F.col("na") >= percent * F.col("nb")) & (100 * F.col("nb") >= percent * F.col("na"))
    return (
        a.join(b, "shingle")
        .where((F.col("ida") < F.col("idb")) & similar_size)
        .groupBy("ida", "idb")
        .agg(
            F.count(F.lit(1)).alias("seen"),
            F.first(F.greatest("unseena", "unseenb")).alias("unseen"),
            F.first(F.ceil(percent * (F.col("na") + F.col("nb")) / (100 + percent))).alias("needed"),
        )
        .where("seen + unseen >= needed")
        .select("ida", "idb", "needed")
    )


def _similar_pairs(pairs: DataFrame, whole: DataFrame) -> DataFrame:
    return (
        pairs.join(whole.toDF("ida", "sa"), "ida")
        .join(whole.toDF("idb", "sb"), "idb")
        .where(F.size(F.array_intersect("sa", "sb")) >= F.col("needed"))
        .select("ida", "idb")
    )


def _links_from_long_lists(lists: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """Links that connect the similar documents of each long list; lists with the same members are searched once.

    A list of more than ``BLOCK_ROWS`` documents is dealt into parts, and each
    pair of parts is a block.
    """
    long = lists.where("long")
    distinct = (
        long.groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("length"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("members"))
        .groupBy("length", "members")
        .agg(F.min("shingle").alias("shingle"))
        .select("shingle", F.ceil(F.col("length") / BLOCK_ROWS).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    blocks = (
        long.join(distinct, "shingle")
        .select("shingle", "id", part.alias("part"), other.alias("other"))
        .select("shingle", "id", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))
        .join(whole, "id")
    )

    def search(block: pd.DataFrame) -> pd.DataFrame:
        links = search_block(block["id"].tolist(), list(block["shingles"]), percent)
        return pd.DataFrame(links, columns=["ida", "idb"], dtype="int64")

    return blocks.groupBy("shingle", "one", "two").applyInPandas(search, "ida long, idb long")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key that similar pairs lead to.

    Two documents are similar when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100. Documents without words are
    similar to none. ``key`` is a unique integer.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    spark, same = docs.sparkSession, ["n", "signature"]
    sets, sets_path = materialize_at(_rarest(docs, words, percent), "rare-shingles")
    known = materialize(sets.drop("rare"), "documents")
    first = F.min(F.struct("id", "rare")).alias("first")
    rare, rare_path = materialize_at(sets.where("n > 0").groupBy(*same).agg(first).select(*same, "first.*"), "classes")
    remove_scratch(spark, sets_path)
    classes = materialize(rare.drop("rare"), "shingle-classes")

    listed = rare.select("id", F.explode("rare").alias("shingle"))
    lengths = listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    lists = listed.join(materialize(lengths, "list-lengths"), "shingle")
    lists = lists.select("shingle", "id", (F.col("length") > SHORT_LIST).alias("long"))
    lists = materialize(lists.join(classes.select("id", "n"), "id"), "inverted-lists")
    remove_scratch(spark, rare_path)

    pairs = materialize(_possible_pairs(lists, percent), "possible-pairs")
    members = pairs.select("ida").union(pairs.select("idb")).union(lists.where("long").select("id")).toDF("id")
    whole = materialize(_whole_sets(docs, members, words), "whole-sets")
    links = _similar_pairs(pairs, whole).union(_links_from_long_lists(lists, whole, percent))
    components = connected_components(materialize(links.toDF("a", "b"), "links"))
    named = classes.select(*same, "id").join(components, "id", "left")
    named = named.select(*same, F.coalesce("component", "id").alias("component"))
    return known.join(named, same, "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of near copies that each document belongs to."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
