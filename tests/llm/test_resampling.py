"""Importance resampling against a plain version, with odd rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from clickstar.llm import resampling

LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
LONG = " ".join(f"W{i * i % 977}" for i in range(40_000))
# Made-up texts: null, empty, blank, marks only, wide letters, very long, and repeated ones.
ODD = [None, "", " \n\t\x85", "## $$ --", "Ünï-Code É x İ 你好 " * 8, LONG, "a b " * 15, "a b " * 15]


def _features(text: str | None) -> list[int]:
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
    return [zlib.crc32(r.encode()) % 10_000 for r in runs]


def _expected(docs: list[tuple], target: list[str | None]) -> list[tuple]:
    corpus = Counter(b for _, text in docs for b in _features(text))
    wanted = Counter(b for text in target for b in _features(text))
    all_s, all_t = corpus.total() + 10_000, wanted.total() + 10_000
    rows = []
    for doc_id, text in docs:
        found = _features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * all_s / ((corpus[b] + 1) * all_t))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(found), weight, score))
    able = sorted((r for r in rows if r[1] >= 2 * 20 - 1), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[: 25 * len(able) // 100])}
    return sorted((*r, rank.get(r[0])) for r in rows)


def test_drawn_documents_match_a_plain_version(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    target = [r[0] for r in spark.read.parquet(f"{root}/benchmark.parquet").select("text").collect()]
    assert sorted(map(tuple, resampling.resample_corpus(spark, root).collect())) == _expected(docs, target)


def test_odd_texts_and_clashing_columns(spark):
    docs = list(enumerate(ODD * 4))
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, rank int")
    target = spark.createDataFrame([(None,), ("a b c",), ("",)], "text string")
    found = resampling.resample_to_target(table, target).drop("n_words")
    assert sorted(map(tuple, found.collect())) == _expected(docs, [None, "a b c", ""])


def test_null_and_repeated_keys_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b " * 20), *[(3, "c d " * 20)] * 7], "doc_id long, text string")
    found = resampling.resample_to_target(docs, docs.limit(0)).collect()
    assert len(found) == 8 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2]
    assert len({(r["weight"], r["score"]) for r in found if r["doc_id"] == 3}) == 1
    assert resampling.resample_to_target(docs.limit(0), docs).count() == 0
