"""Fill-in-the-middle training texts: a document is cut twice, at line ends, and its middle moves to the end.

A text is seen as fixed blocks of UTF-8 bytes. A Fenwick tree over the blocks
keeps how many lines end, and how many code points begin, in each of them. Going
down the tree in steps of powers of two finds the block that holds a cut, and only
this block is then searched for the exact place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.session import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 4096
NEWLINE = 0x0A
SEED = 7
FIM_PERCENT = 100  # documents that are rearranged at all
SPM_PERCENT = 50  # of these, the ones whose suffix comes first
_ROWS_AT_ONCE = 500


def _code_points(data: np.ndarray) -> np.ndarray:
    """True where a code point begins."""
    return (data & 0xC0) != 0x80


class LineIndex:
    """Finds where the first so many lines of a UTF-8 text end, in bytes and in code points.

    A line ends after its newline, the last one at the end of the text.
    """

    def __init__(self, text: bytes, block_bytes: int = BLOCK_BYTES) -> None:
        self._data, self._block = np.frombuffer(text, np.uint8), block_bytes
        starts = np.arange(0, len(text), block_bytes)
        counts = np.zeros((len(starts) + 1, 2), np.int64)
        if len(text):
            counts[1:, 0] = np.add.reduceat(self._data == NEWLINE, starts, dtype=np.int64)
            counts[1:, 1] = np.add.reduceat(_code_points(self._data), starts, dtype=np.int64)
            counts[-1, 0] += self._data[-1] != NEWLINE
        self.lines = int(counts[:, 0].sum())
        # Node i of the tree holds the sum over the blocks after i - (i & -i), up to i.
        node = np.arange(len(counts))
        before = counts.cumsum(axis=0)
        self._tree = before - before[node - (node & -node)]

    def end_of(self, lines: int) -> tuple[int, int]:
        """Bytes and code points in the first ``lines`` lines, which must be there."""
        if not lines:
            return 0, 0
        blocks, points = 0, 0
        step = 1 << (len(self._tree) - 1).bit_length()
        while step := step >> 1:
            if blocks + step < len(self._tree) and self._tree[blocks + step, 0] < lines:
                blocks += step
                lines -= int(self._tree[blocks, 0])
                points += int(self._tree[blocks, 1])
        start = blocks * self._block
        block = self._data[start : start + self._block]
        newlines = np.flatnonzero(block == NEWLINE)
        size = int(newlines[lines - 1]) + 1 if lines <= len(newlines) else len(block)
        return start + size, points + int(_code_points(block[:size]).sum())


def _draws(key: str, seed: int) -> Column:
    """Four numbers from 0 to 2^32 - 1 that depend on the key and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: int = SEED,
    fim_percent: int = FIM_PERCENT,
    spm_percent: int = SPM_PERCENT,
) -> DataFrame:
    """``key``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every document.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle)
    or ``plain``, the text as it is. Plain are empty and null texts, those that
    contain a marker already, and those that ``fim_percent`` leaves out; their
    lengths of prefix and middle are null. Cuts follow from the key, so rows with
    the same key are cut after the same share of draws and a null key is drawn
    like an empty one. Other columns are left out, whatever their names.
    """
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearrange(text: bytes, draws: np.ndarray) -> tuple:
        index = LineIndex(text)
        n = index.lines
        if not text or any(m in text for m in marks) or draws[2] % 100 >= fim_percent:
            return n, "plain", None, None, text
        (one, one_chars), (two, two_chars) = (index.end_of(k) for k in sorted(int(d) % (n + 1) for d in draws[:2]))
        prefix, middle, suffix = marks[0] + text[:one], marks[2] + text[one:two], marks[1] + text[two:]
        form = "spm" if draws[3] % 100 < spm_percent else "psm"
        parts = (suffix, prefix, middle) if form == "spm" else (prefix, suffix, middle)
        return n, form, one_chars, two_chars - one_chars, b"".join(parts)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS_AT_ONCE):
                part = batch.iloc[at : at + _ROWS_AT_ONCE]
                rows = [rearrange(*row) for row in zip(part["text"], part["draws"], strict=True)]
                out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
                lengths = {c: out[c].astype("Int64") for c in ("prefix_chars", "middle_chars")}
                yield out.assign(key=part["key"].to_numpy(), **lengths)

    body = F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")
    rows = docs.select(F.col(key).alias("key"), body, _draws(key, seed).alias("draws"))
    kind = docs.schema[key].dataType.simpleString()
    fields = f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output binary"
    return rows.mapInPandas(run, fields).select(
        F.col("key").alias(key), "n", "form", "prefix_chars", "middle_chars", F.col("output").cast("string").alias("output")
    )


def restore_text(output: str, form: str) -> Column:
    """The text that a rearranged ``output`` was made from."""
    parts = F.split(output, "|".join(re.escape(m) for m in (PREFIX, SUFFIX, MIDDLE)), -1)
    return (
        F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.col(output))
    )


def rearrange_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How every document was rearranged, with checksums of the result and of the text restored from it."""
    docs = fill_in_middle(read_table(spark, sf_dir, "documents"))
    sums = {"output_sha256": F.col("output"), "restored_sha256": restore_text("output", "form")}
    return docs.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", *[F.sha2(c.cast("binary"), 256).alias(n) for n, c in sums.items()]
    )
