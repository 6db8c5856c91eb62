"""Corpus operators against brute force, round trips and held-out labels, odd rows included."""

from __future__ import annotations

import gzip
import itertools
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickstar.llm import (
    classifier,
    co_training,
    extraction,
    language_id,
    mixing,
    ngram_join,
    packing,
    personal_data,
    quality_rules,
    vector_search,
    warc,
)
from clickstar.session import read_table

DOCS = "doc_id long, text string, lang string, source string, n_chars long, start string, spans string"
LONG = " ".join(f"w{i * i % 977}" for i in range(60_000))
# Made-up texts: null, empty, blank, very long, repeated and full of symbols. `start` and `spans` clash with results.
ODD_TEXTS = [None, "", " \n\t", LONG, "same words here again", "same words here again", "### $$$ ***", "Ünïcode ﬁ Σ İ 你好"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None if i % 2 else "en", None, None, "x", "y") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.001", "documents")


def test_held_out_languages_are_recognised(spark, data_dir, documents):
    found = language_id.identify_languages(spark, f"{data_dir}/sf0.001").where("held_out")
    right = found.join(documents, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_texts(odd):
    prototypes = language_id.fit_languages(odd)
    found = {r["doc_id"]: r for r in language_id.predict_language(odd, prototypes, ["doc_id"]).collect()}
    assert len(found) == len(ODD_TEXTS)
    assert [found[i]["lang_pred"] for i in (0, 1, 2, 6)] == ["und"] * 4
    assert found[4]["lang_pred"] == "en"
    assert {r["lang_pred"] for r in language_id.predict_language(odd, {}, ["doc_id"]).collect()} == {"und"}


def _components(texts, words, percent):
    sets = {i: ngram_join.shingle_set(t, words) for i, t in texts.items()}
    group, lists = {i: i for i in texts}, defaultdict(list)
    for i in sorted(sets):
        shared = Counter(j for s in sets[i].tolist() for j in lists[s])
        for s in sets[i].tolist():
            lists[s].append(i)
        for j, n in shared.items():
            if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize(("words", "percent", "short_list"), [(4, 85, 64), (5, 80, 2)])
def test_near_copies_match_brute_force(spark, documents, monkeypatch, words, percent, short_list):
    monkeypatch.setattr(ngram_join, "SHORT_LIST", short_list)
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 8)
    base = [f"t{i}" for i in range(80)]
    family = [(10_000 + i, " ".join([*base[:i], "new", *base[i + 1 :]])) for i in range(0, 80, 4)]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(family, "doc_id long, text string"))
    found = ngram_join.near_duplicates(docs, words=words, percent=percent).collect()
    assert {tuple(r) for r in found} == _components({r[0]: r[1] for r in docs.collect()}, words, percent)


def test_near_copies_of_odd_texts(odd):
    groups = {r["doc_id"]: r["component_id"] for r in ngram_join.near_duplicates(odd).collect()}
    assert groups == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7}
    assert ngram_join.near_duplicates(odd.limit(0)).count() == 0


def test_best_fill_matches_all_selections():
    rng = np.random.default_rng(1)
    for _ in range(50):
        lengths = rng.integers(1, 30, 9).tolist()
        taken = packing.closest_fill(Counter(lengths), 40)
        rest = sorted(lengths)[:-1]
        sums = (max(lengths) + sum(c) for n in range(9) for c in itertools.combinations(rest, n))
        assert not taken - Counter(lengths)
        assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= 40)


def test_packed_pieces_give_back_every_document(documents, odd):
    path = packing.default_tokenizer()
    tokenizer = packing.Tokenizer.from_file(path)
    for docs in (documents, odd):
        pieces = packing.pack_documents(docs, path, capacity=512).toPandas()
        whole = pieces.sort_values("start").groupby("doc_id")["ids"].apply(b"".join)
        for name, text in docs.select("doc_id", "text").collect():
            ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
            assert np.frombuffer(whole[name], "<u4").tolist() == ids
        sizes = pieces.groupby("sequence_id")["length"].sum()
        assert all(n == 512 or n & (n - 1) == 0 for n in sizes)
        placed = pieces.sort_values(["sequence_id", "offset"])
        assert (placed["offset"] == placed.groupby("sequence_id")["length"].cumsum() - placed["length"]).all()


def test_words_get_the_ids_of_the_whole_text(spark):
    # Made-up texts of letters whose lower case or normal form is a letter and a mark, beside stops and each other.
    letters = ["İ", "\u0958", "\ufb1d", "ß", "Σ", "é", "e\u0301", "ŉ", "a", "Don't", "1", "<|endoftext|>", "你", "\u0130\u0307"]
    texts = [f"{a}{b}{stop} {b}{stop}{a}" for a, b in itertools.product(letters, letters) for stop in (".", ",", "...", "")]
    path = packing.default_tokenizer()
    tokenizer, encoder = packing.Tokenizer.from_file(path), packing.WordEncoder(path)
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_a_word_is_encoded_once_whatever_its_capitals_and_ending(monkeypatch):
    path, asked = packing.default_tokenizer(), []
    encode = packing.WordEncoder._ids
    monkeypatch.setattr(packing.WordEncoder, "_ids", lambda self, text, *args: asked.append(text) or encode(self, text, *args))
    text = "Tree tree! TREE?! tree..."
    ids = next(packing.WordEncoder(path).encode([text]))
    assert np.frombuffer(ids, "<u4").tolist() == packing.Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert sum("tree" in part.lower() for part in asked) == 1


def test_quality_counts_of_odd_texts(odd):
    words = re.compile(r"[^\x20\x09-\x0D]+")
    for row in quality_rules.judge_quality(odd).collect():
        found = words.findall(row["text"] or "")
        runs = Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
        covered = {j for i in range(len(found) - 7) if runs[tuple(found[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(found), sum(map(len, found)), len(covered))
        assert row["base_failed"] == (len(found) < 20 or 100 * len(covered) > 30 * len(found))
        assert not (row["base_failed"] and row["kept"])


def test_archives_read_back(spark, scratch):
    rows = [(1, "http://a/1", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u\r\nv", None), (4, "u", ""), (5, "u", "WARC/1.1\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(warc.archive_records(pages), f"{scratch}/warc")
    found = {r["record_id"]: r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    assert all(r["problem"] is None for r in found.values())
    kinds = [found[f"<urn:page:{i}>"]["record_type"] for i in range(1, 6)]
    assert kinds == ["revisit", "response", "revisit", "response", "response"]
    assert found["<urn:page:1>"]["refers_to"] == "<urn:page:2>"
    assert found["<urn:page:2>"]["payload"].decode() == "<p>é</p>"
    assert found["<urn:page:1>"]["payload_bytes"] == len("<p>é</p>".encode())


def test_archives_are_bounded_in_bytes(spark, scratch):
    pages = spark.createDataFrame([(i, "u", f"{i} " + "x" * 10**n) for i, n in enumerate([1, 2, 3, 4, 5] * 8)], "page_id long, url string, html string")
    warc.write_archives(warc.archive_records(pages).coalesce(1), f"{scratch}/warc", records_per_file=10, file_bytes=20_000)
    found = warc.read_archives(spark, f"{scratch}/warc").where("problem is null")
    sizes = found.groupBy("file").agg(F.count("*"), F.max("end")).collect()
    assert sum(n for _, n, _ in sizes) == 40
    assert all(n == 1 or (n <= 10 and size <= 20_000) for _, n, size in sizes)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_damaged_archives_lose_only_the_damaged_part(pack):
    # Deliberately corrupted for the test.
    def record(name):
        return f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: {name}\r\nContent-Length: 40\r\n\r\n{name * 40}\r\n\r\n".encode()

    parts = [pack(record(name)) for name in "abcd"]
    parts[1] = parts[1][: len(parts[1]) // 2]
    found = list(warc.salvage(b"".join(parts)))
    assert [r.get("record_id") for r in found] == ["a", None, "c", "d"]
    assert (found[1]["start"], found[1]["end"]) == (len(parts[0]), len(parts[0]) + len(parts[1]))
    assert found[1]["problem"]


def test_one_damaged_record_in_a_gzip_member_loses_no_other():
    # Deliberately corrupted for the test.
    def record(name, length=4000):
        body = np.random.default_rng(ord(name)).bytes(2000).hex()
        return f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: {name}\r\nContent-Length: {length}\r\n\r\n{body}\r\n\r\n".encode()

    bad = gzip.compress(record("a") + record("b", 17) + record("c"))
    assert [r.get("record_id") for r in warc.salvage(bad)] == ["a", None, "c"]
    whole = gzip.compress(b"".join(map(record, "abcd")))
    cut = whole[: len(whole) * 5 // 8]
    assert [r.get("record_id") for r in warc.salvage(cut)] == ["a", "b", None]
    assert [r.get("record_id") for r in warc.salvage(cut + gzip.compress(record("e")))] == ["a", "b", None, "e"]


def test_main_text_without_boilerplate(spark):
    page = """<html><head><title>T</title><script>var a = "</p><article>";</script></head><body>
    <header>Site</header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>
    <div class="content-{0}"><h1>Title&amp;{0}</h1><p>First <b>bo</b>ld&nbsp;text<br>line, with enough words to count.
    <p>Second &lt;p&gt; of the story, a little longer still.</div>
    <div id="comments"><p>Reader comment that is long and chatty, longer than the story itself, on and on.</p></div>
    <aside>More</aside><footer>&copy;</footer></body></html>"""
    rows = [(i, "http://h.example/x", page.replace("{0}", str(i))) for i in range(3)]
    rows += [(3, None, None), (4, "not a url", "plain < text"), (5, "http://h.example/", "<div")]
    texts = extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), ["page_id"])
    found = {r["page_id"]: r["text"] for r in texts.collect()}
    assert found[1] == (
        "Title&1\nFirst bold text line, with enough words to count.\nSecond <p> of the story, a little longer still."
    )
    assert (found[3], found[4]) == ("", "plain < text")


@pytest.mark.parametrize(
    "wrapper",
    ['div class="content-sidebar-wrap"', 'div class="has-sidebar"', 'div id="no-sidebar"', "form action=/", 'div class="has-comments"'],
)
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_wrappers_named_like_boilerplate_keep_the_story(wrapper, inner):
    page = f"""<body><header>Site</header><{wrapper}><{inner}><h1>Title</h1><p>{"The story has many words. " * 9}</{inner}>
    <div class="sidebar">Other things</div><div id="comments"><article>Reader comment, {"on and on " * 12}</article></div>
    </{wrapper.split()[0]}><footer>Site</footer></body>"""
    text = extraction.read_page(page).text()
    assert text == "Title\n" + " ".join(["The story has many words."] * 9)


def test_all_parts_of_a_split_story_are_joined(spark):
    parts = "".join(f'<div class="part"><p>Part {i} of the story has many words.</div>' for i in range(4))
    page = f'<body><nav>Home</nav><div class="content">{parts}<div class="share">Share this</div></div></body>'
    pages = spark.createDataFrame([(i, "http://h.example/x", page) for i in range(3)], "page_id long, url string, html string")
    whole = "\n".join(f"Part {i} of the story has many words." for i in range(4))
    assert {r["text"] for r in extraction.extract_text(pages, ["page_id"]).collect()} == {whole}
    assert extraction.read_page(page).text() == whole


def test_related_stories_are_no_wrapper():
    cards = "<article>Another story</article>" * 3
    page = f'<body><div><p>{"The story has many words. " * 9}</div><div class="related">{cards}</div></body>'
    assert "Another" not in extraction.read_page(page).text()


def test_personal_data_and_disclosing_terms(spark):
    # Made-up addresses and numbers.
    text = "mail a.b@c.example.org or a@b, 10.0.0.256 10.0.0.7, +1 (555) 123-4567, 4111 1111 1111 1111"
    found = [text[a:b] for _, a, b in personal_data.find_personal_data(text)]
    assert found == ["a.b@c.example.org", "10.0.0.7", "4111 1111 1111 1111", "+1 (555) 123-4567"]
    names = ["red", "green", "blue", "grey", "pink", "gold"]
    rows = [(i, f"{a} zorro x@y.example.org {b}") for i, (a, b) in enumerate(itertools.pairwise(names))]
    rows += [(9, "zorro was here"), (10, None), (11, ""), *[(20 + i, "copied words by z@y.example.org") for i in range(9)]]
    marked = personal_data.mark_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(marked).collect()}
    assert (clean[0], clean[9], clean[10], clean[11]) == ("red [TERM] [EMAIL] green", "[TERM] was here", None, "")
    assert clean[20] == "copied words by [EMAIL]"


def test_overlapping_spans_are_replaced_together(spark):
    # Made-up spans.
    spans = [("phone", 3, 5), ("email", 1, 4), ("ip", 8, 9), ("card", 8, 10), ("term", 10, 11)]
    rows = [(1, "é😀cdefghijkl", spans), (2, "abc", []), (3, None, [])]
    marked = spark.createDataFrame(rows, "doc_id long, text string, spans array<struct<kind: string, start: int, end: int>>")
    assert [tuple(r) for r in personal_data.redact(marked).collect()] == [(1, "é[EMAIL]fgh[CARD][TERM]l"), (2, "abc"), (3, None)]


def test_terms_far_from_their_entity_disclose_it(spark):
    # Made-up address; "zorro" signs the texts that begin with it, "often" is as frequent there but frequent elsewhere too.
    rng = np.random.default_rng(2)
    texts = []
    for i in range(40):
        words = [f"{a}{b}" for a, b in zip(rng.choice(["ka", "lo", "mi", "nu"], 300), rng.choice(["ra", "se", "ti", "vo"], 300), strict=True)]
        words[100 + i] = "often"
        texts.append(" ".join(["x@y.example.org", *words, "zorro", words[i]] if i < 6 else words))
    docs = spark.createDataFrame([*enumerate(texts), (50, None), (51, "")], "doc_id long, text string")
    terms = {r["doc_id"]: r["terms"] for r in personal_data.disclosing_terms(docs).collect()}
    assert terms == {i: ["zorro"] for i in range(6)}
    assert personal_data.mark_personal_data(docs.limit(0)).count() == 0


def test_texts_of_nothing_but_personal_data(spark):
    # Made-up address.
    texts = ["x@y.example.org", "x@y.example.org 1", "2 x@y.example.org", "3, x@y.example.org"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marked = personal_data.mark_personal_data(docs).collect()
    assert {r["doc_id"]: [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["spans"]] for r in marked} == dict.fromkeys(
        range(4), ["x@y.example.org"]
    )


def test_long_runs_of_digits_take_no_longer_by_the_square():
    text = "1" * 1_000_000 + " 10.0.0.7." + "2" * 1_000_000 + ".1.1"
    assert [s for s in personal_data.find_personal_data(text) if s[0] == "ip"] == [("ip", 1_000_001, 1_000_009)]


@pytest.mark.parametrize("copied", ["amber zorro x@y.example.org beige", "zorro was here"])
def test_copies_do_not_clear_a_disclosing_term(spark, copied):
    # Made-up address.
    names = ["amber", "beige", "coral", "denim", "ebony", "fawn"]
    texts = [f"{a} zorro x@y.example.org {b}" for a, b in itertools.pairwise(names)] + ["zorro was here"] + [copied] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    terms = {r["doc_id"]: r["terms"] for r in personal_data.disclosing_terms(docs).collect()}
    assert terms == {i: ["zorro"] for i in range(len(texts))}


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 8)).round(3)
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [None, *[1.0] * 7]), (903, [float("nan")] * 8), (904, [1.0]), (905, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, F.col("id") % 20 == 0, k=5).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(1)
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:5]
        hits += len(set(best) & set(part["vec_id"]))
    assert hits >= 0.9 * 5 * 20
    assert found[found["query_id"] == 0].sort_values("rank")["vec_id"].tolist() == [100, 101, 102, 103, 104]
    assert vector_search.nearest_vectors(table.where("vec_id >= 900"), F.col("id") % 20 == 0).count() == 0


def test_queries_get_all_neighbours_from_many_small_leaves(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, 6)) * 9
    vectors = np.concatenate([c + rng.normal(size=(n, 6)) for c, n in zip(centres, [3] * 59 + [1200], strict=True)])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, F.col("id") % 20 == 0).toPandas()
    assert set(found.groupby("query_id").size()) == {20} and found["query_id"].nunique() == -(-len(vectors) // 20)
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(1)
        best = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != query][:20]
        hits += len(set(best) & set(part["vec_id"]))
    assert hits >= 0.9 * len(found)


def test_a_query_goes_once_to_each_block_of_rows():
    # Three leaves share the first block, an empty one has no rows, and the large one spans three blocks.
    blocks = vector_search.Blocks(np.array([3, 2, 4, 0, 22]), 10)
    assert blocks.reached([0, 1, 2]).tolist() == [0]
    assert blocks.reached([4]).tolist() == [0, 1, 2, 3]
    assert blocks.reached([4, 2, 0, 1, 3]).tolist() == [0, 1, 2, 3]


def test_blocks_and_parts_find_the_same_neighbours(spark, monkeypatch):
    rng = np.random.default_rng(11)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(900, 6)))], "vec_id long, embedding array<double>")
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 20)
    whole = vector_search.nearest_vectors(table, F.col("id") % 3 == 0, k=5, recall=1.0).collect()
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 70)
    cut = vector_search.nearest_vectors(table, F.col("id") % 3 == 0, k=5, recall=1.0).collect()
    whole, cut = ({(r["query_id"], r["vec_id"]) for r in rows} for rows in (whole, cut))
    assert len(cut) == len(whole) == 1500 and len(cut & whole) >= 0.97 * 1500


def test_scores_do_not_depend_on_the_partitions(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    labels, docs = co_training.good_labels(read_table(spark, root, "labels")), read_table(spark, root, "documents")
    one, other = (dict(co_training.score_quality(d, labels).select("doc_id", "score").collect()) for d in (docs, docs.repartition(7, "text")))
    assert one == pytest.approx(other, abs=1e-6)


def test_quality_of_held_out_documents(spark, data_dir, odd):
    root = f"{data_dir}/sf0.1"
    labels = co_training.good_labels(read_table(spark, root, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    docs = read_table(spark, root, "documents")
    scored = co_training.score_quality(docs, labels.where(~held_out)).join(labels.where(held_out), "doc_id")
    assert scored.agg(F.avg((F.col("kept") == (F.col("good") == 1)).cast("int"))).first()[0] > 0.85
    assert {r["score"] for r in co_training.score_quality(odd, labels.limit(0)).collect()} == {0.5}


def test_all_unlabelled_documents_teach_the_views(spark):
    # Made-up texts. Only the last 400 unlabelled documents by hash, all from the good source, have the word "zeta".
    ids = [r[0] for r in spark.range(5000).orderBy(F.xxhash64("id"), "id").collect()]
    rows = [(i, "zeta fine" if n >= 4600 else ("fine", "awful")[n % 2], "good" if n >= 4600 else ("good", "bad")[n % 2]) for n, i in enumerate(ids)]
    rows += [(5000 + n, ("fine", "awful")[n % 2], ("good", "bad")[n % 2]) for n in range(400)]
    rows += [(9000, "zeta", "new"), (9001, "beta", "new")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = docs.where("doc_id between 5000 and 5399").select("doc_id", (F.col("source") == "good").cast("int").alias("good"))
    score = dict(co_training.score_quality(docs, labels).where("doc_id >= 9000").select("doc_id", "score").collect())
    assert score[9000] > score[9001] + 0.05


def test_fitting_needs_little_memory_for_each_feature():
    rng = np.random.default_rng(4)
    rows = list(rng.integers(1, 3000, (4000, 100), dtype=np.int32))
    tracemalloc.start()
    try:
        classifier.fit(rows, rng.integers(0, 3, 4000), 3)
        assert tracemalloc.get_traced_memory()[1] < 45 * 4000 * 101
    finally:
        tracemalloc.stop()


def test_rates_meet_the_targets(spark):
    rows = [(i, 100, [0.9, 0.1] if i % 2 else [0.1, 0.9]) for i in range(100)]
    posteriors = spark.createDataFrame(rows, "doc_id long, tokens long, posterior array<double>")
    rated = mixing.fit_rates(posteriors, {"a": 0.75, "b": 0.25})
    tokens = [F.sum(F.col("posterior")[i] * F.col("rate") * F.col("tokens")) for i in (0, 1)]
    a, b = rated.agg(*tokens).first()
    assert a / (a + b) == pytest.approx(0.75, abs=0.03)
    assert rated.where("rate < 0 or rate > 1").isEmpty()


def test_rates_are_those_of_least_squares(spark):
    rng = np.random.default_rng(11)
    tokens, shares = rng.integers(0, 900, 500), rng.dirichlet([0.9, 0.3, 0.2], 500)
    table = spark.createDataFrame([(int(t), p.tolist()) for t, p in zip(tokens, shares, strict=True)], "tokens long, posterior array<double>")
    rated = mixing.fit_rates(table, {"a": 0.97, "b": 0.02, "c": 0.01}).toPandas()
    parts = tokens[:, None] * shares
    held = parts.sum(0)
    wanted = np.minimum(np.array([0.97, 0.02, 0.01]) * held[0] / 0.97, held)
    best, step = np.ones(500), 1 / np.linalg.eigvalsh(parts.T @ parts)[-1]
    for _ in range(100_000):
        best = np.clip(best - step * (parts @ (best @ parts - wanted)), 0, 1)
    found = np.stack(rated["posterior"]) * (rated["tokens"] * rated["rate"]).to_numpy()[:, None]
    assert ((found.sum(0) - wanted) ** 2).sum() <= 1.05 * ((best @ parts - wanted) ** 2).sum()


def test_filters_on_rates_stay_short(spark, capsys, monkeypatch):
    """Each round names the last rate several times; a filter on the result must not repeat them all."""
    rows = [(i * 37 % 900, [i % 10 / 10, 0.9 - i % 10 / 10, 0.1]) for i in range(200)]
    posteriors = spark.createDataFrame(rows, "tokens long, posterior array<double>")
    monkeypatch.setattr(mixing, "MAX_ROUNDS", 5)  # not a round after which the rates are stored anyway
    mixing.fit_rates(posteriors, {"a": 0.9, "b": 0.07, "c": 0.03}).where("rate > 0.5").explain()
    assert len(capsys.readouterr().out) < 2000


def test_mixing_odd_texts(odd):
    labelled = odd.select("doc_id", F.lit("a").alias("domain")).limit(0)
    mix = mixing.mix_to_targets(odd, labelled, {"a": 0.5, "b": 0.5})
    assert mix.count() == len(ODD_TEXTS)
    assert mixing.mix_to_targets(odd.limit(0), labelled, {"a": 1.0}).count() == 0
