"""Choosing the documents that look most like a target corpus, by importance resampling.

Every text is a bag of hashed words and word pairs. What a feature speaks for is
the ratio of its share in the target to its share in the corpus, and a document's
weight is the mean over its features. Random noise of Gumbel's distribution on top
makes the highest scores a weighted draw without replacement.

Words are taken from the UTF-8 bytes: one table lower-cases A-Z and blanks all other
ASCII characters but digits and letters, so that splitting at blanks leaves the words.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.operators.keys import dense_keys
from clickstar.session import materialize, read_table

NGRAM = 2
BUCKETS = 10_000
PERCENT = 25
MIN_WORDS = 20
SEED = 7
_KEPT = (string.ascii_lowercase + string.digits).encode() + bytes(range(0x80, 0x100))
WORD_BYTES = bytes(b if b in _KEPT else 0x20 for b in bytes(range(0x100)).lower())
_ROWS_AT_ONCE = 500


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text."""
    return text.translate(WORD_BYTES).split()


def feature_hashes(words: list[bytes], ngram: int = NGRAM) -> Iterator[int]:
    """CRC-32 of every run of one to ``ngram`` words joined by a blank; a run continues the checksum of the shorter one."""
    runs = list(map(crc32, words))
    yield from runs
    for size in range(1, ngram):
        runs = list(map(crc32, words[size:], map(crc32, repeat(b" "), runs)))
        yield from runs


def _texts(table: DataFrame, text: str) -> Column:
    return F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")


def count_buckets(table: DataFrame, text: str = "text", ngram: int = NGRAM, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. A null text has none."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                hashes = np.fromiter(feature_hashes(words_of(text), ngram), np.int64)
                counts.update((hashes % buckets).tolist())
        yield pd.DataFrame({"bucket": list(counts.keys()), "n": list(counts.values())}, dtype="int64")

    found = table.select(_texts(table, text)).mapInPandas(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # one row per bucket
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how much a feature of each bucket is more likely in the target, as thousandths of a natural logarithm."""
    buckets = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + buckets) / ((corpus + 1.0) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh_documents(
    docs: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text", ngram: int = NGRAM
) -> DataFrame:
    """``key``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain of a document's features (0 without any)."""

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS_AT_ONCE):
                part, rows = batch.iloc[at : at + _ROWS_AT_ONCE], []
                for text in part["text"]:
                    words = words_of(text)
                    hashes = np.fromiter(feature_hashes(words, ngram), np.int64)
                    total = int(gains[hashes % len(gains)].sum())
                    rows.append((len(words), len(hashes), total // max(len(hashes), 1)))
                out = pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])
                yield out.assign(key=part["key"].to_numpy())

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), _texts(docs, text))
    weighed = rows.mapInPandas(weigh, f"key {kind}, n_words long, n_features long, weight long")
    return weighed.withColumnRenamed("key", key)


def resample_to_target(
    docs: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    ngram: int = NGRAM,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """``key``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    are drawn: those with the highest scores, ties going to smaller keys. They are
    ranked from 1 in that order; ``rank`` is null for all others. Null texts are
    empty. Rows with the same key get the same noise and are drawn each for itself;
    an empty target favours no document. Other columns are left out.
    """
    gains = bucket_gains(count_buckets(docs, text, ngram, buckets), count_buckets(target, text, ngram, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))
    short = F.col("n_words") < min_words
    scored = weigh_documents(docs, gains, key, text, ngram).withColumns(
        {"score": score.cast("long"), "_short": short, "_order": -score}
    )
    scored = materialize(scored, "importance")
    drawn = percent * scored.where("not _short").count() // 100
    # Numbering by ranges of the score needs no task that sees all documents.
    ranked = dense_keys(scored, ["_short", "_order", key], "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return ranked.withColumn("rank", rank).drop("_short", "_order")


def resample_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark's texts."""
    found = resample_to_target(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.drop("n_words")
