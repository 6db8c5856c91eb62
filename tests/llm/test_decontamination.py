"""Benchmark passages in documents against a plain search, with odd rows."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from clickstar.llm import decontamination

LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
ITEM = "The quick brown fox jumps over the lazy dog, and É runs away from İstanbul at 7!"


def _words(text: str | None) -> list[str]:
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))


def _expected(docs: list[tuple], items: list[tuple], window: int = 10) -> list[tuple]:
    runs: dict[tuple, set] = {}
    for item_id, text in items:
        words = _words(text)
        for i in range(max(len(words) - window, 0) + 1 if words else 0):
            runs.setdefault(tuple(words[i : i + window]), set()).add(item_id)
    sizes, rows = {len(r) for r in runs}, []
    for doc_id, text in docs:
        words, hit, found = _words(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                held = runs.get(tuple(words[i : i + size]))
                if held:
                    hit.update(range(i, i + size))
                    found |= held
        names = ",".join(sorted(str(i) for i in found if i is not None))
        rows.append((doc_id, len(words), len(hit), len(found - {None}), hashlib.sha256(names.encode()).hexdigest(), bool(hit)))
    return sorted(rows, key=repr)


def _check(spark, scratch, docs, items):
    spark.createDataFrame(docs, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = decontamination.check_contamination(spark, scratch)
    assert sorted(map(tuple, found.collect()), key=repr) == _expected(docs, items)


def test_passages_match_a_plain_search(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs, items = (
        [tuple(r) for r in spark.read.parquet(f"{root}/{t}.parquet").select(k, "text").collect()]
        for t, k in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected = _expected(docs, items)
    assert sorted(map(tuple, decontamination.check_contamination(spark, root).collect()), key=repr) == expected
    assert any(r[-1] for r in expected)


def test_odd_texts(spark, scratch):
    # Made-up texts: passages whole, cut, repeated, overlapping, in other case and spacing, and one word over and over.
    texts = [
        None, "", " .,\n", ITEM, ITEM.upper(), ITEM.replace("É", "é"), "x " + ITEM[:44], f"{ITEM} {ITEM}\n\n{ITEM}",
        "quick brown fox jumps over the lazy dog and É", "a " * 500, "short item", "a SHORT\x00item.", "item short", "solo",
        "w " * 30_000 + ITEM, "the quick brown fox jumps over the lazy cat and É runs",
    ]
    docs = [*enumerate(texts), (None, ITEM), (None, ITEM), (3, "other text"), (3, ITEM)]
    items = [(1, ITEM), (2, "Short item"), (10, ITEM + " again"), (3, None), (4, "--"), (5, "a " * 12), (6, "Solo"), (None, "w " * 11)]
    _check(spark, scratch, docs, items)


@pytest.mark.parametrize(("docs", "items"), [([], [(1, ITEM)]), ([(1, ITEM), (2, None)], []), ([(1, "a b c")], [(1, ITEM)])])
def test_empty_tables_and_no_match(spark, scratch, docs, items):
    _check(spark, scratch, docs, items)


def test_spans_count_words_and_names_may_clash(spark):
    docs = spark.createDataFrame([(1, f"so {ITEM} end", 5, "x")], "doc_id long, text string, row int, words string")
    items = spark.createDataFrame([("b", ITEM), ("a", ITEM)], "item_id string, text string")
    found = decontamination.find_passages(docs, items).first()
    assert [tuple(s) for s in found["spans"]] == [(1, 18)] and found["items"] == ["a", "b"]


def test_no_python_workers(spark, data_dir, capsys):
    decontamination.check_contamination(spark, f"{data_dir}/sf0.001").select(F.count("*")).explain("formatted")
    assert "Python" not in capsys.readouterr().out
