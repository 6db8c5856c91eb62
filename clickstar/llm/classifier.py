"""Features of documents for linear classifiers, and fitting such classifiers.

A document is a list of feature numbers. The text view numbers its distinct
words; the page view numbers what is known about the page: source, language,
length and layout. Fitting works on a bounded sample, scoring on all rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18
_MIN_SEEN = 40  # rarer features would only let the classifier learn its sample by heart
_STEPS = 60
_BLOCK = 500
_WORDS = re.compile(r"[^\W\d_]+")
_UPPER, _DIGIT, _MARK = re.compile(r"[A-ZÀ-ÖØ-Þ]"), re.compile(r"[0-9]"), re.compile(r"[^\w\s.,;:?!'\"()-]")


def _number(name: str) -> int:
    return 1 + xxhash.xxh3_64_intdigest(name) % (FEATURES - 1)


def text_view(text: str) -> list[int]:
    """The distinct words, in lower case."""
    return [_number(w) for w in set(_WORDS.findall(text.lower()))]


def page_view(text: str, source: str, lang: str) -> list[int]:
    """Source, language, and length, line length and kinds of characters in coarse steps."""
    size = len(text) or 1
    shares = {name: len(p.findall(text)) / size for name, p in (("up", _UPPER), ("digit", _DIGIT), ("mark", _MARK))}
    steps = {name: int(np.log2(1 + 500 * share)) for name, share in shares.items()}
    steps |= {"size": size.bit_length(), "line": (size // (1 + text.count("\n"))).bit_length()}
    return [_number(f"source={source}"), _number(f"lang={lang}"), *[_number(f"{k}:{v}") for k, v in steps.items()]]


def with_views(docs: DataFrame, keep: dict[str, Column], text: str = "text") -> DataFrame:
    """The ``keep`` columns by name, with ``words`` and ``page``, the feature numbers of both views, and ``n_words``.

    A null text is empty; ``source`` and ``lang`` may be missing or null.
    """
    parts = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) if c in docs.columns else F.lit("") for c in ("source", "lang")}
    rows = docs.select(
        *[c.alias(name) for name, c in keep.items()],
        F.coalesce(F.col(text), F.lit("")).alias("_text"),
        *[c.alias(f"_{name}") for name, c in parts.items()],
    )

    def view(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, sources, langs = (batch.pop(c) for c in ("_text", "_source", "_lang"))
            yield batch.assign(
                words=[text_view(t) for t in texts],
                page=[page_view(*row) for row in zip(texts, sources, langs, strict=True)],
                n_words=[len(t.split()) for t in texts],
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in keep]
    return rows.mapInPandas(view, ", ".join([*fields, "words array<int>", "page array<int>", "n_words long"]))


def fit(rows: list[np.ndarray], labels: np.ndarray, classes: int, start: np.ndarray | None = None) -> np.ndarray:
    """Weights ``(FEATURES, classes)`` of a softmax classifier. Feature 0 stands for the class sizes.

    With ``start``, weights known from elsewhere, only what these get wrong is learned.
    """
    known = np.zeros((len(rows), classes)) if start is None else scores(start, rows)
    first = np.zeros(1, np.int32)
    flat = np.concatenate([x for r in rows for x in (first, r)])
    owner = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r) + 1 for r in rows])
    often = np.bincount(flat, minlength=FEATURES) >= min(_MIN_SEEN, 2 + len(rows) // 50)
    often[0] = True
    kept = often[flat]
    owner, flat = owner[kept], (np.cumsum(often) - 1)[flat[kept]]
    used = np.flatnonzero(often)
    starts = np.searchsorted(owner, np.arange(len(rows) + 1, dtype=np.int32))
    truth = np.eye(classes)[labels]
    weights, seen = np.zeros((len(used), classes)), np.full((len(used), classes), 1e-6)
    error = np.empty_like(truth)
    for _ in range(_STEPS):
        for i in range(0, len(rows), _BLOCK):  # in blocks, as this runs on the driver and copies a weight for each word
            ends = starts[i : i + _BLOCK + 1]
            sums = np.add.reduceat(weights[flat[ends[0] : ends[-1]]], ends[:-1] - ends[0])
            error[i : i + _BLOCK] = softmax(sums + known[i : i + _BLOCK]) - truth[i : i + _BLOCK]
        slope = np.stack([np.bincount(flat, error[owner, c], len(used)) for c in range(classes)], 1) + weights
        seen += slope**2
        weights -= 0.3 * slope / np.sqrt(seen)
    out = np.zeros((FEATURES, classes), np.float32)
    out[used] = weights
    return out if start is None else out + start


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def scores(weights: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    """One row of class scores per document; :func:`softmax` turns them into probabilities."""
    return np.array([weights[0] + weights[r].sum(axis=0) for r in rows]).reshape(len(rows), weights.shape[1])


def bounded_sample(table: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, always the same ones, chosen by a hash of the key."""
    return table.orderBy(F.xxhash64(key), key).limit(rows)


Predict = Callable[[pd.DataFrame], dict[str, list]]


def predict(viewed: DataFrame, columns: str, score: Predict) -> DataFrame:
    """``viewed`` without the views, with the ``columns`` that ``score`` gives for each batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns=["words", "page"]).assign(**score(batch))

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in viewed.schema if f.name not in ("words", "page")]
    return viewed.mapInPandas(run, ", ".join([*fields, columns]))
