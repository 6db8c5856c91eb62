"""A quality classifier from few labels, by co-training.

Two classifiers look at different sides of a document: its words, and its page
data. In each round both label all unlabelled documents, and each learns from
those of which the other is most certain: from how many good and poor ones have
each feature. At the end each is calibrated on labelled documents set aside for
that, and the two scores are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.classifier import FEATURES, bounded_sample, fit, predict, scores, with_views
from clickstar.session import materialize, read_table

LABELLED_ROWS = 8000  # most labelled documents that the classifiers learn from
ROUNDS = 3
CERTAIN = 3.0  # log odds from which a label is passed on
RARE = 40  # documents that a feature needs before its counts say much
VIEWS = ("words", "page")


def _log_odds(weights: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    both = scores(weights, rows)
    return both[:, 1] - both[:, 0]


def _calibrate(odds: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn raw log odds into true ones (logistic regression by Newton's method)."""
    x = np.stack([odds, np.ones(len(odds))], 1)
    line = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        line -= np.linalg.solve(hessian, x.T @ (p - good) + 0.01 * line)
    return float(line[0]), float(line[1])


def count_features(pool: DataFrame, weights: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """For each view the poor and good documents with each feature, ``(FEATURES, 2)``, as far as the other view is certain.

    Feature 0 has the number of all these documents.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((len(VIEWS), 2, FEATURES), np.int64)
        for batch in batches:
            odds = {view: _log_odds(weights[view], list(batch[view])) for view in VIEWS}
            for i, (view, other) in enumerate((VIEWS, VIEWS[::-1])):
                for label, sure in enumerate((odds[other] <= -CERTAIN, odds[other] >= CERTAIN)):
                    features = np.concatenate([np.zeros(sure.sum(), np.int64), *batch[view][sure]]).astype(np.int64)
                    counts[i, label] += np.bincount(features, minlength=FEATURES)
        view, feature = np.nonzero(counts.any(axis=1))
        yield pd.DataFrame(
            {"view": view, "feature": feature, "poor": counts[view, 0, feature], "good": counts[view, 1, feature]}
        )

    found = pool.select(*VIEWS).mapInPandas(count, "view int, feature int, poor long, good long")
    found = found.groupBy("view", "feature").agg(F.sum("poor").alias("poor"), F.sum("good").alias("good")).toPandas()
    counts = np.zeros((len(VIEWS), FEATURES, 2))
    counts[found["view"], found["feature"]] = found[["poor", "good"]]
    return dict(zip(VIEWS, counts, strict=True))


def _weights_from_counts(counts: np.ndarray, rows: list[np.ndarray], good: np.ndarray) -> np.ndarray | None:
    """Weights by how much more often good documents have a feature, scaled to fit the labelled ``rows``."""
    if not counts[0].all():
        return None
    share = counts[0] / counts[0].sum()
    ratio = np.log((counts + RARE * share) / share)
    weights = np.zeros((FEATURES, 2), np.float32)
    weights[1:, 1] = (ratio[:, 1] - ratio[:, 0])[1:]
    odds = _log_odds(weights, rows)
    weights /= odds.std() or 1
    slope, offset = _calibrate(odds / (odds.std() or 1), good)
    weights *= max(slope, 0)
    weights[0, 1] = offset
    return weights


def train_views(labelled: pd.DataFrame, pool: DataFrame) -> tuple[dict[str, tuple[np.ndarray, float, float]], float]:
    """Weights, slope and offset per view, and the log odds of a good document.

    ``labelled`` has the views and ``good`` (0 or 1), ``pool`` only the views.
    """
    aside = np.arange(len(labelled)) % 4 == 3
    train, held = labelled[~aside], labelled[aside]
    good = train["good"].to_numpy()
    weights = {view: fit(list(train[view]), good, 2) for view in VIEWS}
    for _ in range(ROUNDS):
        counts = count_features(pool, weights)
        starts = {view: _weights_from_counts(counts[view], list(train[view]), good) for view in VIEWS}
        weights = {view: fit(list(train[view]), good, 2, starts[view]) for view in VIEWS}
    share = np.clip(labelled["good"].mean(), 0.01, 0.99)
    lines = {view: _calibrate(_log_odds(weights[view], list(held[view])), held["good"].to_numpy()) for view in VIEWS}
    return {view: (weights[view], *lines[view]) for view in VIEWS}, float(np.log(share / (1 - share)))


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``score`` (0 to 1, the chance that a document is good) and ``kept`` (at least 0.5) for every document.

    ``labels`` has ``key`` and ``good`` (0 or 1); rows with nulls are ignored, and of
    several labels for one key the smallest counts.
    With fewer than eight labels, or labels of one kind only, every score is
    their mean (0.5 without any). Null texts are scored as empty ones.
    """
    known = labels.select(key, "good").dropna().groupBy(key).agg(F.min("good").alias("good"))
    known = F.broadcast(bounded_sample(known, key, LABELLED_ROWS))  # bounded above
    viewed = materialize(with_views(docs, {key: F.col(key)}, text).drop("n_words"), "document-views")
    labelled = viewed.join(known, key).select(F.xxhash64(key).alias("order"), F.col("good").cast("long").alias("good"), *VIEWS)
    # Which rows are set aside must not depend on the order in which Spark returns them.
    labelled = labelled.orderBy("order", *VIEWS).drop("order").toPandas()
    if len(labelled) < 8 or labelled["good"].nunique() < 2:
        mean = float(labelled["good"].mean()) if len(labelled) else 0.5
        return docs.select(key, F.lit(mean).alias("score"), F.lit(mean >= 0.5).alias("kept"))
    views, prior = train_views(labelled, viewed.join(known, key, "left_anti"))

    def score(batch: pd.DataFrame) -> dict[str, list]:
        odds = sum(slope * _log_odds(w, list(batch[view])) + offset for view, (w, slope, offset) in views.items())
        return {"score": 1 / (1 + np.exp(-np.clip(odds - prior, -500, 500)))}

    scored = predict(viewed, "score double", score)
    return scored.select(key, "score", (F.col("score") >= 0.5).alias("kept"))


def good_labels(labels: DataFrame) -> DataFrame:
    """A document is good when it is labelled as of quality and not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good"))


def classify_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return score_quality(read_table(spark, sf_dir, "documents"), good_labels(read_table(spark, sf_dir, "labels")))
