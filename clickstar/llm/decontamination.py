"""Finding benchmark passages in documents, in Spark's own expressions only.

Every run of ``window`` words of a benchmark item is a set of overlapping shingles
of a few words. A document holds the whole run only if it holds all of its shingles,
so it is enough to look the rarest one up: shingles are ordered by how often the
corpus has them, and this prefix of one is joined with the documents. Where it is
found, the run can only begin in one place; it must fit into the document there, and
its words are compared one by one.

A bit map of the benchmark's shingles, whose size is bounded, keeps all other places
of the documents out of the join.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstar.session import materialize, read_table

WINDOW = 10
SHINGLE = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NO_WORD = "".join(chr(c) for c in range(0x80) if not chr(c).isalnum())
# Size of the bit map. It only decides how many places are looked up in vain.
BITS_PER_SHINGLE = 512
MIN_BITS, MAX_BITS = 1 << 22, 1 << 27
_PROBES = 2


def _lower(word: Column) -> Column:
    """A-Z in lower case; other letters keep their case."""
    ascii_only = F.octet_length(word) == F.length(word)
    return F.when(ascii_only, F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def split_words(text: str) -> Column:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, in lower case; a null text has none."""
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(NO_WORD))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_GAP))
    return F.transform(words, _lower)


def _shingle(hashes: str, at: Column, size: int) -> Column:
    """A hash of the ``size`` words from place ``at`` on, null if there are fewer."""
    parts = [F.get(hashes, at + i) for i in range(size)]
    return F.when(parts[-1].isNotNull(), F.xxhash64(F.lit(size), *parts))


def _runs(items: DataFrame, key: str, text: str, window: int) -> tuple[DataFrame, DataFrame]:
    """``run_id`` and ``run`` of the distinct runs of words, and ``run_id`` and ``item`` for those who hold them."""
    last = F.greatest(F.size("words") - window, F.lit(0))
    held = (
        items.select(F.col(key).cast("string").alias("item"), split_words(text).alias("words"))
        .where(F.size("words") > 0)
        .select("item", "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
        .select("item", F.slice("words", F.col("at") + 1, F.lit(window)).alias("run"))
        .distinct()
    )
    runs = materialize(held.select("run").distinct().withColumn("run_id", F.monotonically_increasing_id()), "runs")
    return runs, materialize(held.join(runs, "run").select("run_id", "item"), "run-items")


def _run_shingles(runs: DataFrame) -> DataFrame:
    """``run_id``, ``run`` and every shingle of the run with its ``offset`` in it."""
    size = F.least(F.size("run"), F.lit(SHINGLE))
    placed = runs.withColumn("hashes", F.transform("run", lambda w: F.xxhash64(w))).select(
        "run_id", "run", "hashes", size.alias("size"), F.explode(F.sequence(F.lit(0), F.size("run") - size)).alias("offset")
    )
    shingle = F.coalesce(*[F.when(F.col("size") == n, _shingle("hashes", F.col("offset"), n)) for n in range(1, SHINGLE + 1)])
    return placed.select("run_id", "run", "size", "offset", shingle.alias("shingle"))


def _places_in_map(shingle: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(shingle, F.lit(i)), F.lit(bits)) for i in range(_PROBES)]


def _bit_map(shingles: DataFrame, bits: int) -> Column:
    """An array of ``bits`` bits, 64 in each element, with those of all shingles set."""
    places = shingles.select(F.explode(F.array(*_places_in_map(F.col("shingle"), bits))).alias("bit"))
    value = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))
    words = places.groupBy(F.floor(F.col("bit") / 64).alias("id")).agg(F.bit_or(value).alias("value"))
    every = shingles.sparkSession.range(bits // 64).join(words, "id", "left")
    whole = every.agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("value", F.lit(0)).alias("value")))).alias("m"))
    return materialize(whole.select(F.col("m.value").alias("m")), "shingle-map").scalar()


def _in_map(shingle: Column, bit_map: Column, bits: int) -> Column:
    def is_set(bit: Column) -> Column:
        word = F.get(bit_map, F.floor(bit / 64).cast("int"))
        return F.getbit(word, (bit % 64).cast("int")) == 1

    return F.coalesce(reduce(and_, [is_set(bit) for bit in _places_in_map(shingle, bits)]), F.lit(False))


def _look_up(docs: DataFrame, text: str, shingles: DataFrame, window: int) -> DataFrame:
    """The places of ``docs`` whose shingle the benchmark may have, and one row for the end of each document.

    Columns: ``key``, ``row`` (a number for each document), ``n_words``, the place
    ``at`` counted in words, its ``shingles``, and the words ``near`` it, from
    ``window`` - 1 before it on. At a document's end ``near`` is null.
    """
    known = shingles.agg(F.count(F.lit(1)).alias("n"), F.collect_set("size").alias("sizes")).first()
    bits = min(max(MIN_BITS, 1 << (BITS_PER_SHINGLE * known["n"]).bit_length()), MAX_BITS)
    at, end = F.col("at"), F.col("at") == F.col("n_words")
    own = [_shingle("hashes", at, size) for size in sorted(known["sizes"])]
    wanted = end
    if own:
        bit_map = _bit_map(shingles, bits)
        wanted = reduce(or_, [_in_map(s, bit_map, bits) for s in own], end)
    near = F.slice("words", F.greatest(at - (window - 1), F.lit(0)) + 1, F.lit(2 * window - 1))
    return (
        docs.select("key", F.monotonically_increasing_id().alias("row"), split_words(text).alias("words"))
        .withColumns({"n_words": F.size("words"), "hashes": F.transform("words", lambda w: F.xxhash64(w))})
        .select("*", F.explode(F.sequence(F.lit(0), F.col("n_words"))).alias("at"))
        .where(wanted)
        .select("key", "row", "n_words", "at", F.array(*own).cast("array<long>").alias("shingles"), F.when(~end, near).alias("near"))
    )


def _verified(places: DataFrame, shingles: DataFrame, window: int) -> DataFrame:
    """``row``, ``start``, ``length`` and ``run_id`` of every run that a document holds whole."""
    often = places.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    ordered = shingles.join(often, "shingle", "left").groupBy("run_id", "run")
    # All of a run's shingles must be there, so its prefix in the order of rarity is a single one.
    prefix = ordered.agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("p"))
    prefix = materialize(prefix.where("p.n > 0").select("run_id", "run", "p.offset", "p.shingle"), "rarest-shingles")
    start, length = F.col("at") - F.col("offset"), F.size("run")
    first_near = F.greatest(F.col("at") - (window - 1), F.lit(0))
    fits = (start >= 0) & (start + length <= F.col("n_words"))
    found = places.join(prefix, "shingle").where(fits)
    same = F.slice("near", start - first_near + 1, length) == F.col("run")
    return found.where(same).select("row", start.alias("start"), length.alias("length"), "run_id")


def _merged(hits: DataFrame) -> DataFrame:
    """``row`` and ``spans``: the stretches of words that its runs cover, none overlapping another."""
    longest = hits.groupBy("row", "start").agg(F.max(F.col("start") + F.col("length")).alias("end"))
    order = Window.partitionBy("row").orderBy("start")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = longest.withColumn("apart", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
    spans = apart.withColumn("span", F.sum("apart").over(order)).groupBy("row", "span")
    spans = spans.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """``key``, ``n_words``, ``spans`` and ``items`` of every document.

    ``spans`` are the stretches of words (``start`` and ``end``, exclusive) that
    occur in an item as part of ``window`` consecutive words; an item of fewer words
    must occur whole. ``items`` are the keys of the items found, as sorted text. Both
    are empty for clean documents and null texts. Each row of ``docs`` is judged for
    itself, also with a null or repeated key. An item without a key marks words, but
    is not listed. Other columns are left out, whatever their names.
    """
    runs, held_by = _runs(items, item_key, item_text, window)
    shingles = _run_shingles(runs)
    found = _look_up(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", shingles, window)
    found = materialize(found, "shingle-places")
    places = found.where("near is not null").withColumn("shingle", F.explode("shingles")).drop("shingles", "key")
    hits = materialize(_verified(places, shingles, window), "passages")
    named = hits.select("row", "run_id").distinct().join(held_by, "run_id").groupBy("row")
    named = named.agg(F.array_sort(F.collect_set("item")).alias("items"))
    rows = found.where("near is null").join(_merged(hits), "row", "left").join(named, "row", "left")
    return rows.select(
        F.col("key").alias(key),
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("spans", F.array().cast("array<struct<start: int, end: int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def check_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stems from the benchmark, with a checksum of the items found in it."""
    found = find_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
