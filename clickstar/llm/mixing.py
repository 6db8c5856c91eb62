"""Mixing documents to target weights when each belongs to its domain only with some probability.

A classifier learned from a labelled table gives every document its domain
posteriors. Projected gradient descent then fits a rate to each document, so
that the expected tokens of each domain come as close as possible to the
targets. A rate is the number of times a document is expected in the mix.

Each round is a single aggregation over the posteriors, which gives the driver one
number per domain.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.classifier import bounded_sample, fit, predict, scores, softmax, with_views
from clickstar.session import materialize, materialize_at, read_table, remove_scratch

LABELLED_ROWS = 8000  # most labelled documents that the classifier learns from
TARGETS = {"clean": 0.94, "poor": 0.05, "toxic": 0.01}
MAX_ROUNDS = 1000  # only against endless loops by rounding errors
STORED_ROUNDS = 8  # after so many rounds the rates are stored, which keeps the plans short
CLOSE_ENOUGH = 4e-4  # share of all tokens whose rate still moves


def domain_posteriors(
    docs: DataFrame, labelled: DataFrame, domains: list[str], key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``tokens`` (words) and ``posterior``, the probability of each of ``domains``, for every document.

    ``labelled`` has ``key`` and ``domain``. A domain without labelled documents
    gets no probability; without any labels all domains are equally likely.
    """
    known = labelled.where(F.col("domain").isin(domains)).select(key, "domain").dropna()
    known = F.broadcast(bounded_sample(known, key, LABELLED_ROWS))  # bounded above
    sample = with_views(docs.join(known, key), {"domain": F.col("domain")}, text).toArrow().to_pandas()
    weights = None
    if len(sample):
        number = sample["domain"].map({d: i for i, d in enumerate(domains)}).to_numpy()
        weights = fit([np.concatenate(r) for r in zip(sample["words"], sample["page"], strict=True)], number, len(domains))

    def score(batch: pd.DataFrame) -> dict[str, list]:
        if weights is None:
            return {"posterior": [[1 / len(domains)] * len(domains)] * len(batch)}
        rows = [np.concatenate(r).astype(np.int64) for r in zip(batch["words"], batch["page"], strict=True)]
        return {"posterior": list(softmax(scores(weights, rows).astype(np.float64)))}

    viewed = with_views(docs, {key: F.col(key)}, text)
    return predict(viewed, "posterior array<double>", score).withColumnRenamed("n_words", "tokens")


def fit_rates(posteriors: DataFrame, targets: dict[str, float], max_rate: float = 1.0) -> DataFrame:
    """Add ``rate``, from 0 to ``max_rate``, such that the expected domain tokens miss ``targets`` by the least squares.

    The order of ``targets`` is that of the posteriors. They are scaled so that
    the domain with the largest weight is used whole; one that holds less than
    its share is wanted whole too. Documents without tokens count for nothing and
    get the rate of their posteriors.

    Each round is one aggregation and a step down the gradient, kept between the
    bounds. The step of a document is divided by the tokens of its domains, which
    is always short enough, and carries on some of the last one. It ends when the
    rates hardly move any more. The result is stored: each round names the last
    rate several times, so a filter on the rates would repeat the first one
    hundreds of times in the plan.
    """
    k = range(len(targets))
    tokens, p = F.col("tokens"), F.col("posterior")
    held = np.array([x or 0.0 for x in posteriors.agg(*[F.sum(tokens * p[i]).alias(f"s{i}") for i in k]).first()])
    weights = np.array(list(targets.values()), float)
    main = int(np.argmax(weights))
    wanted = np.minimum(weights * held[main] / weights[main], held) * max_rate

    def of_domains(values: np.ndarray) -> Column:
        return sum((p[i] * float(x) for i, x in enumerate(values)), F.lit(0.0))

    start = F.lit(float(min(1.0, max_rate)))
    rated, stored = posteriors.withColumns({"rate": start, "_before": start}), None
    ahead, pace, missed_before = 0.0, 1.0, np.inf
    for i in range(1, MAX_ROUNDS + 1):
        point = F.col("rate") + (F.col("rate") - F.col("_before")) * ahead
        sums = [F.sum(tokens * p[i] * point).alias(f"s{i}") for i in k]
        *now, moved = rated.agg(*sums, F.sum(tokens * F.abs(F.col("rate") - F.col("_before"))).alias("moved")).first()
        missed = np.array([x or 0.0 for x in now]) - wanted
        if not missed.any() or (i > 2 and (moved or 0.0) <= CLOSE_ENOUGH * held.sum()):
            break
        if missed @ missed > missed_before:  # went too far: start again without a run-up
            pace = 1.0
        missed_before = missed @ missed
        step = F.coalesce(F.try_divide(of_domains(missed), of_domains(held)), F.lit(0.0))
        rate = F.least(F.greatest(point - step, F.lit(0.0)), F.lit(float(max_rate)))
        rated = rated.withColumns({"rate": rate, "_before": F.col("rate")})
        pace, last = (1 + np.sqrt(1 + 4 * pace**2)) / 2, pace
        ahead = float((last - 1) / pace)
        if i % STORED_ROUNDS == 0:
            old = stored
            rated, stored = materialize_at(rated, "rates")
            if old:
                remove_scratch(posteriors.sparkSession, old)
    rated = materialize(rated.drop("_before"), "rates")
    if stored:
        remove_scratch(posteriors.sparkSession, stored)
    return rated


def mix_to_targets(
    docs: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float],
    max_rate: float = 1.0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``key``, ``tokens``, ``posterior``, ``rate`` and ``copies``, the times each document is in the mix.

    ``copies`` is the rate rounded up or down by a hash of the key, so that it
    equals the rate on average and never changes between runs.
    """
    posteriors = materialize(domain_posteriors(docs, labelled, list(targets), key, text), "posteriors")
    chance = F.pmod(F.xxhash64(F.col(key), F.lit("mix")), F.lit(1_000_000)) / 1_000_000
    rated = fit_rates(posteriors, targets, max_rate)
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def quality_domains(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain``: toxic, clean or poor."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain"))


def mix_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rate and copies of every document in a mix of mostly clean text."""
    labelled = quality_domains(read_table(spark, sf_dir, "labels"))
    return mix_to_targets(read_table(spark, sf_dir, "documents"), labelled, TARGETS)
