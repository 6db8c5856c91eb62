"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. A letter trigram is the
element-wise product of its three letter vectors, each rotated by its place in
the trigram, so the order of letters counts. A text is the sum of its trigram
vectors, a language the sum over its training texts, and a text gets the
language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.session import read_table

DIMENSIONS = 1024
UNDETERMINED = "und"
_BLOCK = 2048  # trigrams expanded to vectors at a time
_MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case letter of every code point, 0 for all that are not letters."""
    points = np.arange(0x110000, dtype=np.uint32)
    points[0xD800:0xE000] = 0
    chars = points.view("<U1")
    return np.where(np.char.isalpha(chars), np.char.lower(chars).astype("<U1").view(np.uint32), 0).astype(np.uint32)


def _letter_vectors(letters: np.ndarray) -> np.ndarray:
    """A +1/-1 vector per code point; the same on every machine."""
    x = letters.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS) + np.arange(DIMENSIONS // 64, dtype=np.uint64)
    for shift in (30, 27, 31):
        x = (x ^ (x >> np.uint64(shift))) * _MIX
    bits = np.unpackbits(x.astype("<u8").view(np.uint8), axis=1)
    return bits.astype(np.int8) * np.int8(2) - np.int8(1)


def trigrams(text: str) -> np.ndarray:
    """Letter trigrams packed into integers; runs of other characters count as one word boundary."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate(([0], codes, [0])).astype(np.uint64)
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
    return (codes[:-2] << np.uint64(42)) | (codes[1:-1] << np.uint64(21)) | codes[2:]


def bundle(grams: np.ndarray) -> np.ndarray:
    """The sum of the trigram vectors."""
    grams, counts = np.unique(grams, return_counts=True)
    total = np.zeros(DIMENSIONS)
    low = np.uint64(0x1FFFFF)
    for i in range(0, len(grams), _BLOCK):
        part = grams[i : i + _BLOCK]
        places = np.stack([part >> np.uint64(42), (part >> np.uint64(21)) & low, part & low])
        letters, at = np.unique(places, return_inverse=True)
        at, vectors = at.reshape(places.shape), _letter_vectors(letters)
        bound = np.roll(vectors, 2, axis=1)[at[0]]
        bound *= np.roll(vectors, 1, axis=1)[at[1]]
        bound *= vectors[at[2]]
        total += counts[i : i + _BLOCK].astype(np.float32) @ bound.astype(np.float32)
    return total


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Unit-length prototype per language, from all rows with a text and a language.

    Each task sums its own rows, so the driver gets one vector per language.
    Rows with a null text or language teach nothing; an empty table gives no prototypes.
    """

    def bundle_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                grams = np.concatenate([trigrams(t) for t in texts])
                totals[name] = totals.get(name, 0) + bundle(grams)
        for name, total in totals.items():
            yield pd.DataFrame({"lang": name, "place": np.arange(DIMENSIONS), "weight": total})

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sums = (
        rows.mapInPandas(bundle_partition, "lang string, place int, weight double")
        .groupBy("lang", "place")
        .agg(F.sum("weight").alias("weight"))
        .toPandas()
    )
    prototypes = {}
    for name, part in sums.groupby("lang"):
        vector = part.sort_values("place")["weight"].to_numpy()
        if norm := np.linalg.norm(vector):
            prototypes[name] = vector / norm
    return prototypes


def predict_language(
    docs: DataFrame, prototypes: dict[str, np.ndarray], keep: list[str], text: str = "text"
) -> DataFrame:
    """The ``keep`` columns with ``lang_pred`` and ``score``, the cosine cut to 0..1.

    A text that is null or has no letter gets ``und`` and 0, as does every text
    when there are no prototypes. Equal cosines go to the first name in order.
    """
    names = sorted(prototypes)
    matrix = np.stack([prototypes[n] for n in names]) if names else np.zeros((0, DIMENSIONS))

    def one(value: str | None) -> tuple[str, float]:
        grams = trigrams(value) if value else np.zeros(0, np.uint64)
        if not names or not grams.any():
            return UNDETERMINED, 0.0
        vector = bundle(grams)
        cosines = matrix @ vector / (np.linalg.norm(vector) or 1.0)
        best = int(np.argmax(cosines))
        return names[best], float(min(max(cosines[best], 0.0), 1.0))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [one(t) for t in batch.pop("_text")]
            batch["lang_pred"] = [f[0] for f in found]
            batch["score"] = [f[1] for f in found]
            yield batch

    rows = docs.select(*keep, F.col(text).alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "_text")
    return rows.mapInPandas(predict, f"{fields}, lang_pred string, score double")


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; the rest is held out."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    )
    prototypes = fit_languages(docs.where(~F.col("held_out")))
    return predict_language(docs, prototypes, ["doc_id", "held_out"])
