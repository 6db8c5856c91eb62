"""Quality rules for documents, in Spark's own expressions only.

Two plain rules (too few words, too much repeated text) come first. Then each
document's distributions of character classes and of common words are compared
with those of the corpus languages: a text far from every language by
Jensen-Shannon distance is not running prose. Short texts have no stable
distribution, so the comparison starts at a minimum length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.session import materialize, read_table

WORD_GAP = r"[ \t-\r]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that for it with was on be by as are this from or "
    "der die und den von zu das mit sich des ist ein nicht auf "
    "de la le et les en un du une que est pour dans qui "
    "el y los se del las por con para no su al lo"
).split()
MIN_PROFILE_WORDS = 50
# Clean prose of n words stays below DISTANCE + STRAY / n; short texts stray further by chance.
DISTANCE = 0.30
STRAY = 6.0


def _windows(words: str) -> Column:
    """A hash for each run of ``WINDOW`` words; empty for shorter texts."""
    run = ", ".join(["x", *[f"get(h, i + {k})" for k in range(1, WINDOW)]])
    return F.expr(
        f"slice(transform(array(transform({words}, w -> xxhash64(w))), h -> transform(h, (x, i) -> xxhash64({run})))[0],"
        f" 1, greatest(size({words}) - {WINDOW - 1}, 0))"
    )


def _repeated_words(windows: str) -> Column:
    """How many words lie in windows that occur more than once.

    Only texts with equal windows are looked at closer: sorted by hash, equal
    ones are neighbours; then the stretches that they cover are added up
    without counting a word twice.
    """
    return F.expr(
        f"""if(size(array_distinct({windows})) = size({windows}), 0L, aggregate(
            array_sort(transform(array(array_sort(transform({windows}, (x, i) -> struct(x, i)))), s ->
                transform(
                    filter(sequence(0, size(s) - 1), k -> s[k].x = get(s, k - 1).x or s[k].x = get(s, k + 1).x),
                    k -> s[k].i))[0]),
            struct(0 as end, 0L as total),
            (seen, i) -> struct(i + {WINDOW} as end, seen.total + {WINDOW} - greatest(0, seen.end - i) as total),
            seen -> seen.total))"""
    )


def _length_without(column: Column | str, pattern: str) -> Column:
    return F.length(F.regexp_replace(column, pattern, ""))


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use, and the distributions ``_classes`` and ``_common``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words``. A null text has no words and gives zeros.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_GAP))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    code = {w: chr(0x100 + i) for i, w in enumerate(dict.fromkeys(COMMON_WORDS))}
    codes = F.create_map(*[F.lit(x) for pair in code.items() for x in pair])
    common = F.transform(F.filter("_words", lambda w: w.isin(*code)), lambda w: codes[w])
    frame = docs.withColumns(
        {
            "_words": words,
            "_lines": lines,
            "_rest": F.regexp_replace(body, r"[\p{L}\s]+", ""),
            "_upper": _length_without(body, r"[^\p{Lu}]+"),
        }
    ).withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": _length_without("_rest", r"[^#*$%&|<>]+").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": _windows("_words"),
            "_digits": _length_without("_rest", r"\P{N}+"),
            "_marks": _length_without("_rest", r"""[^.,;:?!'"()-]+"""),
            "_codes": F.array_join(common, ""),
        }
    )
    rest = F.length("_rest")
    letters = F.col("word_chars") - rest - F.col("_upper")
    classes = [F.col("_upper"), letters, F.col("_digits"), F.col("_marks"), rest - F.col("_digits") - F.col("_marks")]
    counts = [F.length("_codes") - F.length(F.replace("_codes", F.lit(c), F.lit(""))) for c in code.values()]
    counts.append(F.size("_words") - F.length("_codes"))
    return frame.withColumns(
        {"n_repeat_words": _repeated_words("_windows"), "_classes": _share(classes), "_common": _share(counts)}
    ).drop("_words", "_lines", "_windows", "_rest", "_upper", "_digits", "_marks", "_codes")


def _share(counts: list[Column]) -> Column:
    """Counts as shares of their sum, each count raised a little so that none is zero."""
    total = sum(counts[1:], counts[0]) + F.lit(0.5 * len(counts))
    return F.array(*[(c + F.lit(0.5)) / total for c in counts])


def language_references(measured: DataFrame, lang: str = "lang") -> dict[str, tuple[list[float], list[float]]]:
    """Per language the mean shares over all its documents of at least ``MIN_PROFILE_WORDS`` words."""
    sizes = {"_classes": 5, "_common": len(dict.fromkeys(COMMON_WORDS)) + 1}
    means = [F.avg(F.col(c)[i]).alias(f"{c}{i}") for c, n in sizes.items() for i in range(n)]
    rows = measured.where((F.col("n_words") >= MIN_PROFILE_WORDS) & F.col(lang).isNotNull()).groupBy(lang).agg(*means)
    return {r[0]: (list(r[1 : 1 + sizes["_classes"]]), list(r[1 + sizes["_classes"] :])) for r in rows.collect()}


def jensen_shannon(shares: str, reference: list[float]) -> Column:
    """Jensen-Shannon distance, 0 for equal distributions and 1 for disjoint ones."""
    other = F.array(*[F.lit(x) for x in reference])
    terms = F.zip_with(shares, other, lambda a, b: a * F.log(2 * a / (a + b)) + b * F.log(2 * b / (a + b)))
    total = F.aggregate(terms, F.lit(0.0), lambda x, y: x + y)
    return F.sqrt(F.greatest(total, F.lit(0.0)) / (2 * math.log(2)))


def judge_quality(
    docs: DataFrame, text: str = "text", lang: str = "lang", keep: list[str] | None = None
) -> DataFrame:
    """The columns ``keep`` (default: all) with the counts of :func:`measure_text` and the verdict.

    ``distance`` adds up the distances of character classes and of common words
    to the nearest language; it is 0 where no document is long enough to give a
    reference. ``kept`` is false for texts that fail a plain rule
    (``base_failed``) or lie too far off. Null and empty texts fail.
    """
    keep = docs.columns if keep is None else keep
    measured = measure_text(docs.select(*keep, F.col(text).alias("_text"), F.col(lang).alias("_lang")), "_text")
    measured = materialize(measured.drop("_text"), "quality")
    references = language_references(measured, "_lang")
    distances = [
        jensen_shannon("_classes", classes) + jensen_shannon("_common", common)
        for _, (classes, common) in sorted(references.items())
    ]
    far = (F.col("n_words") >= MIN_PROFILE_WORDS) & (F.col("distance") > DISTANCE + STRAY / F.col("n_words"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        measured.withColumn("distance", F.array_min(F.array(*distances)) if distances else F.lit(0.0))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & ~far)
        .drop("_lang", "_classes", "_common")
    )


def apply_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_quality(read_table(spark, sf_dir, "documents"), keep=["doc_id"])
