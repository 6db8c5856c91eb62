"""Fill-in-the-middle texts against a line-by-line version, with odd rows."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from clickstar.llm import fill_in_middle as fim

# Made-up texts: null, empty, blank lines only, without a last newline, with a marker, with wide letters, and very long.
TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "one\ntwo", "one\ntwo\n", "has <M> in it\nand more", "< P>\n<\n<S\n>", "a\r\nb\rc\n",
    "".join(f"Zeile {i} 你好 😀 é\n" * (i % 3) + "\n" for i in range(3000)), "é" * 9000, ("x" * 4095 + "\n") * 3,
]


def _expected(doc_id: int, text: str | None, fim_percent: int, spm_percent: int) -> tuple:
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    one, two = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= fim_percent:
        return doc_id, len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:one]), "".join(units[one:two]), "".join(units[two:])
    if h[3] % 100 < spm_percent:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("fim_percent", "spm_percent"), [(100, 50), (40, 0)])
def test_rearranged_texts_match_a_plain_version(spark, fim_percent, spm_percent):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(5 * len(TEXTS))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fim.fill_in_middle(docs, fim_percent=fim_percent, spm_percent=spm_percent)
    found = found.withColumn("restored", fim.restore_text("output", "form")).orderBy("doc_id").collect()
    assert [tuple(r)[:-1] for r in found] == [_expected(i, t, fim_percent, spm_percent) for i, t, _ in rows]
    assert [r["restored"] for r in found] == [t or "" for _, t, _ in rows]
    assert {r["form"] for r in found} == {"plain", "psm"} | ({"spm"} if spm_percent else set())


def test_ends_of_lines_in_small_blocks():
    text = "".join("é" * (i % 5) + "\n" * (i % 2) + "ab" for i in range(60))
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    for block_bytes in (1, 2, 7, 64):
        index = fim.LineIndex(text.encode(), block_bytes)
        assert index.lines == len(lines)
        for k in range(len(lines) + 1):
            head = "".join(lines[:k])
            assert index.end_of(k) == (len(head.encode()), len(head))


def test_null_and_repeated_keys_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (5, "a\nb\n"), (5, "a\nb\n")], "doc_id long, text string")
    found = fim.fill_in_middle(docs)
    assert found.where("doc_id = 5").distinct().count() == 1 and found.count() == 3
    assert found.where(fim.restore_text("output", "form").isin("a\nb", "a\nb\n")).count() == 3
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_every_document_is_restored(spark, data_dir):
    rows = fim.rearrange_corpus(spark, f"{data_dir}/sf0.001")
    texts = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    sums = texts.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("restored_sha256"))
    assert rows.join(sums, ["doc_id", "restored_sha256"]).count() == texts.count()
