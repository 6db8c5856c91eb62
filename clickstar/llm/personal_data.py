"""Finding personal data, and the terms that give it away.

Patterns find e-mail addresses, network addresses, card numbers and phone
numbers. A term can disclose them too, such as a nickname used wherever one
address occurs, be it at the other end of the text. The corpus tells which:
from how many documents hold a term, and how many of these an entity too,
follows how much information about the entity the term leaves open. Terms that
leave next to none are treated like the data they reveal.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.session import materialize, read_table

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    # A match can only begin where digits do, which spares long runs of digits being searched from each of them.
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
_WORD = re.compile(r"[^\W\d_]{2,}")

MIN_CONTEXTS = 3
MIN_VARIETY = 0.5
MAX_BITS_LEFT = 1.0  # what may be unknown of an entity, given a term that discloses it

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def _valid(kind: str, match: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.split("."))
    digits = "".join(c for c in match if c.isdigit())
    if kind == "card":
        return 16 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the e-mail pattern, looked for only around each ``@``."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        found = PATTERNS["email"].match(text, start) if start < at else None
        if found:
            yield found.span()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def find_personal_data(text: str | None) -> list[Span]:
    """``(kind, start, end)`` of personal data, by kind and place; leftmost matches of a kind do not overlap.

    A null text is empty. Matches with impossible numbers are left out.
    """
    if not text:
        return []
    spans = [("email", *span) for span in _emails(text)]
    for kind in KINDS[1:]:
        if kind == "phone" and "+" not in text:
            continue
        spans += [(kind, *m.span()) for m in PATTERNS[kind].finditer(text) if _valid(kind, m[0])]
    return spans


def _contexts(text: str) -> dict[str, str]:
    """The words of a text outside its personal data, in lower case, each with its neighbours where it stands first."""
    parts, done = [], 0
    for _, start, end in sorted(find_personal_data(text), key=lambda span: span[1]):
        parts.append(text[done : max(start, done)])
        done = max(end, done)
    words = [m[0].lower() for m in _WORD.finditer(" ".join([*parts, text[done:]]))]
    around = ["", *words, ""]
    return {w: f"{around[i]} {around[i + 2]}" for i, w in reversed(list(enumerate(words)))}


def _recurring_entities(texts: DataFrame) -> DataFrame:
    """``same`` and ``entity`` for the entities that occur in at least ``MIN_CONTEXTS`` different texts."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = zip(batch["same"], batch["text"], strict=True)
            found = {(same, value[start:end]) for same, value in rows for _, start, end in find_personal_data(value)}
            yield pd.DataFrame(list(found), columns=["same", "entity"])

    held = materialize(texts.mapInPandas(find, "same long, entity string").distinct(), "entities")
    often = held.groupBy("entity").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_CONTEXTS)
    return materialize(held.join(often.select("entity"), "entity", "left_semi"), "recurring-entities")


def _terms_beside(texts: DataFrame, entities: DataFrame) -> DataFrame:
    """``entity``, ``term``, and in how many texts they occur ``together``, in how many ``contexts`` of the term."""

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for same, value in zip(batch["same"], batch["text"], strict=True):
                found = _contexts(value)
                if found:  # pandas gives empty lists a number type, which Spark does not take for text
                    yield pd.DataFrame({"same": same, "term": list(found.keys()), "context": list(found.values())})

    holding = texts.join(entities.select("same").distinct(), "same", "left_semi")
    terms = holding.mapInPandas(words, "same long, term string, context string")
    return terms.join(entities, "same").groupBy("entity", "term").agg(
        F.count_distinct("same").alias("together"), F.count_distinct("context").alias("contexts")
    )


def disclosing_terms(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``terms``: for each document the words in it that disclose an entity somewhere in the corpus.

    A term discloses an entity when knowing that a text holds it leaves at most
    ``MAX_BITS_LEFT`` bits unknown about the entity being there too. The two must
    occur together in at least ``MIN_CONTEXTS`` different surroundings of the term
    that are not mostly repeats of one passage. Documents with the same text count
    once, so copies neither make a term suspect nor clear it. Documents without such
    terms have no row.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("same"), "text")
    near = _terms_beside(texts, _recurring_entities(texts))
    near = near.where((F.col("contexts") >= MIN_CONTEXTS) & (F.col("contexts") >= MIN_VARIETY * F.col("together")))
    suspects = materialize(near.groupBy("term").agg(F.max("together").alias("together")), "suspect-terms")
    if suspects.isEmpty():
        return docs.select(F.col("id").alias(key), F.array().cast("array<string>").alias("terms")).limit(0)
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("term")
    held = docs.select("id", words)
    # Only the texts that have copies are looked up, so that the others need not be shuffled.
    same = F.xxhash64("text").alias("same")
    copied = docs.select("id", same).groupBy("same").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    copied = materialize(copied.where("n > 1").select("same", "first"), "copied-texts")
    held_once = docs.select("id", "text", same).join(copied, "same", "left").where("first is null or first = id").select(words)
    # Counted before the suspects are looked up: frequent words, which disclose nothing, never meet their documents.
    holders = held_once.groupBy("term").agg(F.count(F.lit(1)).alias("holders")).join(suspects, "term")
    disclosing = holders.where(F.log2(F.col("holders") / F.col("together")) <= MAX_BITS_LEFT).select("term")
    found = held.join(materialize(disclosing, "disclosing-words"), "term", "left_semi")
    found = found.groupBy("id").agg(F.sort_array(F.collect_set("term")).alias("terms"))
    return found.withColumnRenamed("id", key)


def _term_spans(text: str, terms: list[str], taken: list[Span]) -> list[Span]:
    wanted = set(terms)
    found = [(TERM, *m.span()) for m in _WORD.finditer(text) if m[0].lower() in wanted]
    return [t for t in found if not any(t[1] < end and start < t[2] for _, start, end in taken)]


def mark_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` with ``spans``, an array of kind, start and end (code points, end exclusive).

    Patterns come first, by kind and place, then disclosing terms outside them.
    Null and empty texts have no spans. ``key`` must be unique.
    """
    terms = materialize(disclosing_terms(docs, key, text), "disclosing-terms").withColumnRenamed("terms", "_terms")

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def find(texts: pd.Series, terms: pd.Series) -> pd.Series:
        rows = []
        for value, words in zip(texts, terms, strict=True):
            found = find_personal_data(value)
            if words is not None and len(words):
                found = found + _term_spans(value, list(words), found)
            rows.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
        return pd.Series(rows, dtype=object)

    joined = docs.join(terms, key, "left")
    return joined.select(*[F.col(c) for c in docs.columns], find(F.col(text), "_terms").alias(spans))


def redact(marked: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Replace every span of ``text`` by its kind in brackets, such as ``[EMAIL]``, and drop ``spans``.

    Overlapping spans are replaced together, under the kind that starts first.
    """
    parts = F.expr(
        f"""aggregate(
            array_sort(transform(`{spans}`, s -> struct(s.start as start, -s.end as minus_end, s.kind as kind))),
            struct('' as done, 0 as at),
            (x, s) -> struct(
                if(s.start < x.at, x.done,
                   concat(x.done, substring(`{text}`, x.at + 1, s.start - x.at), '[', upper(s.kind), ']')) as done,
                greatest(x.at, -s.minus_end) as at),
            x -> concat(x.done, substring(`{text}`, x.at + 1)))"""
    )
    return marked.withColumn(text, F.when(F.size(spans) > 0, parts).otherwise(F.col(text))).drop(spans)


def list_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a checksum of the pattern matches and all places."""
    marked = mark_personal_data(read_table(spark, sf_dir, "documents").select("doc_id", "text"))

    def places(marks: str) -> Column:
        return F.expr(f"array_join(transform({marks}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    counts = {f"n_{kind}": F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as bigint)") for kind in KINDS}
    return marked.select(
        "doc_id",
        *[c.alias(name) for name, c in counts.items()],
        F.sha2(places(f"filter(spans, s -> s.kind != '{TERM}')"), 256).alias("base_sha256"),
        places("spans").alias("spans"),
    )
