"""Corpus operators on small made-up rows, against plain Python versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from citysift.llm import (
    decontamination,
    html_extraction,
    language_id,
    lm_scoring,
    ngram_join,
    packing,
    quality_rules,
    sharding,
    stages,
    substring_dedup,
    token_counts,
    words,
)
from citysift.operators.graph import connected_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, hits string, n_words string, score string"


def passage(seed: int, n: int) -> str:
    """Made-up words, different for each seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["ka", "lo", "mi", "tu", "re", "é"], k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents: copies, near copies, shared passages, a long one, empty and null texts."""
    base = passage(1, 120).split()
    near = [*base]
    near[60] = "changed"
    return {
        1: " ".join(base), 2: "  ".join(base), 3: " ".join(base), 4: " ".join(near),
        5: passage(2, 30) + "\n" + passage(3, 70), 6: passage(4, 10) + "\t" + passage(3, 70) + " end",
        7: passage(5, 3000), 8: "", 9: None, 10: " \n ", 11: "one two", 12: "one two", 13: "###", 14: passage(6, 49),
        15: " \n ",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The documents with columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, "x", "y", None) for i, t in texts.items()], SCHEMA).repartition(3)


def by_id(frame) -> dict:
    return {r.doc_id: r for r in frame.collect()}


def test_words_match_the_pattern(texts):
    column = pa.array([*texts.values(), "ab", "cd", "\x0bé\x0c"])[2:]
    found = words.find_words(column)
    got = [[found.word(i).decode() for i in range(a, b)] for a, b in zip(found.first, found.first[1:])]
    assert got == [WORDS.findall(t or "") for t in column.to_pylist()]
    hashes = words.hash_words(found)
    assert len(set(hashes.tolist())) == len({w for text in got for w in text})


def test_shards_are_even_and_reproducible(spark, docs):
    rows = sharding.shard_documents(docs, shards=4).collect()
    assert sorted((r.slot, r.shard) for r in rows) == sorted((i // 4, i % 4) for i in range(len(rows)))
    again = sharding.shard_documents(docs.repartition(7), shards=4).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in rows} == {(r.doc_id, r.shard, r.slot) for r in again}
    assert by_id(sharding.shard_documents(docs))[9].size == 1


@pytest.mark.parametrize("n", [1, 2, 3, 10, 97, 1000])
def test_permutation_is_complete(spark, n):
    placed = spark.range(n).select(sharding.permute(F.col("id"), n, seed=3)).collect()
    assert sorted(r[0] for r in placed) == list(range(n))


def test_token_counts_equal_the_library(spark, docs, texts):
    import sentencepiece

    file = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    got = by_id(token_counts.count_tokens(docs, file))
    assert {i: r.n_tokens for i, r in got.items()} == {i: len(library.encode(t or "")) for i, t in texts.items()}


def test_tokenizer_workers_remember_short_words_only():
    from citysift.llm import byte_bpe

    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/piece_bpe_32k.model", "rb") as f:
        counter = token_counts.PieceCounter(f.read())
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as f:
        ids = byte_bpe.WordIds(f.read())
    before = len(counter), len(ids)
    for i in range(50):
        text = f"x{i} " + passage(i, 200).replace(" ", "")  # whole texts without spaces
        assert counter.count(text) == len(counter.model.encode(text))
        assert ids.ids(text) == np.array(ids.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert max(map(len, [*(set(counter) - set(counter.whole)), *ids])) <= 40
    assert (len(counter), len(ids)) <= (before[0] + 50, before[1] + 50)


def test_packing_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer

    file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    pieces = packing.pack_documents(docs, file, capacity=256).collect()
    library = Tokenizer.from_file(file)
    for i, text in texts.items():
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == i)
        ids = np.frombuffer(b"".join(x for _, x in own), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    for sequence in {p.sequence_id for p in pieces}:
        end = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= 256


def test_short_pieces_fill_their_sequences(spark):
    pieces = spark.range(620).select(F.col("id").alias("doc_id"), *(F.lit(n).cast("long").alias(c) for c, n in (("start", 0), ("length", 33), ("ids_crc32", 0))))
    packed = packing.pack_pieces(pieces, 2048).groupBy("sequence_id").count().collect()
    assert sorted(r["count"] for r in packed) == [62] * 10


def test_contamination_and_removal(spark, docs, texts):
    items = [("b", " ".join(texts[7].split()[500:525]).upper().replace("É", "é")), ("a", "one, TWO"), ("c", None), ("d", "...")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = by_id(decontamination.find_contamination(docs, benchmark))
    assert {i: r.n_hit for i, r in got.items() if r.contaminated} == {7: 25, 11: 2, 12: 2}
    assert got[7].items_sha256 == hashlib.sha256(b"b").hexdigest()
    assert got[9].n_words == 0 and got[9].items_sha256 == hashlib.sha256(b"").hexdigest()
    left = by_id(decontamination.remove_passages(docs, benchmark))
    assert set(texts) - set(left) == {11, 12}  # nothing else was left of them
    assert left[7].text.split() == texts[7].split()[:500] + texts[7].split()[525:]
    assert all(left[i].text == texts[i] for i in left if i != 7)


def test_repeated_passages(spark, docs, texts):
    first, expected = {}, {}
    for i, text in sorted(texts.items()):
        found, gone = WORDS.findall(text or ""), set()
        for j in range(len(found) - 49):
            if first.setdefault(tuple(found[j : j + 50]), i) < i:
                gone.update(range(j, j + 50))
        expected[i] = (len(found), len(gone), " ".join(w for j, w in enumerate(found) if j not in gone))
    got = by_id(substring_dedup.remove_repeats(docs))
    assert {i: (r.n_words, r.n_removed, r.text) for i, r in got.items()} == expected
    assert expected[3][1] == 120 and expected[6][1] == 70
    kept = by_id(substring_dedup.remove_repeats(docs, join_all=False))
    assert {i: r.text for i, r in kept.items()} == {i: e[2] if e[1] else texts[i] or "" for i, e in expected.items()}


def test_similar_texts_are_linked(spark, docs):
    got = by_id(ngram_join.link_similar(docs))
    assert {got[i].class_id for i in (1, 2, 3, 4)} == {1}
    assert [got[i].n_links for i in (1, 2, 3, 4)] == [3, 3, 3, 3]
    assert (got[12].class_id, got[12].n_links) == (11, 1)
    assert all((got[i].class_id, got[i].n_links) == (i, 0) for i in (5, 6, 7, 8, 9, 10, 13, 14, 15))


def test_one_document_of_each_group_of_copies_stays(spark):
    a, b, c, d = (passage(i, 80) for i in range(20, 24))
    # Made-up rows: one landed twice, one whose doc_id a copy shares, and copies without a doc_id.
    rows = [(1, a), (1, a), (2, a + " end"), (2, b), (None, c), (None, c), (None, c + " end"), (3, d), (None, d), (4, None), (4, None)]
    docs = spark.createDataFrame([(i, t, "x", "y", 0) for i, t in rows], "doc_id int, text string, lang string, source string, n_chars long")
    left = [(r.doc_id, r.text) for r in stages.drop_near_copies(spark, docs, "").collect()]
    without_id = [t for i, t in left if i is None]
    assert len(without_id) == 1 and without_id[0] in (c, c + " end")
    assert sorted((x for x in left if x[0]), key=repr) == sorted([(1, a), (2, b), (3, d), (4, None), (4, None)], key=repr)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40), (7, 7), (1, None)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(21)} | {40: 40, 50: 40}


def test_language_of_switching_texts():
    # Made-up languages of different syllables.
    speak = {"x": ["ka", "ko", "ku"], "y": ["sel", "sil", "sol"]}
    draw = random.Random(1)

    def say(k: str, n: int) -> str:
        return " ".join("".join(draw.choices(speak[k], k=3)) for _ in range(n))

    labels = ["x", "y"] * 40
    model = language_id.fit([say(k, 60) for k in labels], labels)
    found = words.find_words(pa.array([say("x", 50) + " " + say("y", 50)]), words.NOT_ALPHANUMERIC, lower=True)
    features, first, word_of = language_id.word_features(found)
    local = language_id._potentials(model.weights, features, first)[word_of]
    each = language_id.word_languages(local, np.exp(model.change), found.first).argmax(axis=1)
    assert each.tolist() == [0] * 50 + [1] * 50


def test_languages_without_spaces_or_long_texts():
    draw = random.Random(2)

    def text(letters: str, n: int, gap: str) -> str:
        return gap.join("".join(draw.choices(letters, k=3)) for _ in range(n))

    kinds = {"zh": ("的一是不了人我在有他这为之大来以个中上们", 60, ""), "en": ("etaoinshr", 5, " "), "fr": ("éeaèûçvjqu", 60, " ")}
    texts = [(lang, text(*kind)) for lang, kind in kinds.items() for _ in range(60)]
    model = language_id.fit([t for _, t in texts[::2]], [lang for lang, _ in texts[::2]])
    words = language_id.language_words(pa.array([t for _, t in texts]))
    local = language_id._potentials(model.weights, *language_id.word_features(words)[:2])[language_id.word_features(words)[2]]
    each = language_id.word_languages(local, np.exp(model.change), words.first)
    found = [model.languages[each[a:b].mean(axis=0).argmax()] for a, b in zip(words.first, words.first[1:])]
    assert sum(a == lang for a, (lang, _) in zip(found, texts)) >= 0.97 * len(texts)


def test_numbers_are_no_letters(spark):
    model = language_id.fit(["ab cd", "éf ég"], ["en", "fr"])
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(["½", "²", "Ⅷ", "5", "_", "é"])], "doc_id bigint, text string")
    got = {r.text: r.lang_pred for r in language_id.predict_language(odd, model).collect()}
    assert [t for t, lang in got.items() if lang != "und"] == ["é"]


def test_texts_without_letters_have_no_language(spark, docs, texts):
    model = language_id.fit([passage(1, 50), "sel sol " * 30], ["x", "y"])
    got = by_id(language_id.predict_language(docs, model))
    assert {i for i, r in got.items() if r.lang_pred == "und"} == {8, 9, 10, 13, 15}


def test_rare_languages_are_in_the_training_sample(spark, monkeypatch):
    lang = F.when(F.col("id") % 1000 == 7, "rare").otherwise("common")
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word "), "id").alias("text"), lang.alias("lang"))
    taken = []
    monkeypatch.setattr(language_id, "fit", lambda texts, labels: taken.extend(labels))
    language_id.train(rows, 60)
    assert (taken.count("rare"), taken.count("common")) == (5, 30)


def test_language_stage_with_and_without_labels(spark):
    # Made-up languages of different syllables; the last text but one has equal parts of all.
    speak = {"w": ["ka", "ko"], "x": ["sel", "sil"], "y": ["mur", "mor"], "z": ["bif", "buf"]}
    draw = random.Random(2)
    said = [(k, " ".join("".join(draw.choices(speak[k], k=3)) for _ in range(64))) for k in [*speak] * 30]
    rows = [(i, t, k, "s", 0) for i, (k, t) in enumerate(said)]
    rows += [(200, " ".join(t for _, t in said[:4]), None, "s", 0), (201, "12 34", None, "s", 0), (202, None, None, "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, n_chars long")
    left = {r.doc_id for r in stages.keep_known_languages(spark, docs, "").collect()}
    assert left == set(range(120))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    left = {r.doc_id for r in stages.keep_known_languages(spark, unlabelled, "").collect()}
    assert left == {*range(120), 200}


def test_training_sample_is_bounded_and_reproducible(spark, monkeypatch):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word "), "id").alias("text"), F.lit("x").alias("lang"))
    taken = []
    monkeypatch.setattr(language_id, "fit", lambda texts, labels: taken.append(texts))
    language_id.train(rows.repartition(5), 40)
    language_id.train(rows.repartition(2), 40)
    language_id.train(rows.limit(0), 40)
    assert len(taken[0]) == 40 and taken[0] == taken[1] and taken[2] == []


def test_quality_rules(spark, docs, texts):
    trusted = spark.createDataFrame([(1,), (7,), (None,)], "doc_id bigint")
    got = by_id(quality_rules.apply_rules(docs, trusted))
    assert got[7].kept and not got[9].kept and got[14].base_failed
    assert (got[13].n_symbols, got[13].word_chars, got[9].n_words) == (3, 3, 0)
    repeats = spark.createDataFrame([(1, "a b c d a b c\nx\nx\n\n"), (2, "a a a a")], "doc_id bigint, text string")
    got = by_id(quality_rules.apply_rules(repeats, trusted))
    assert [(got[i].n_repeat_words, got[i].n_dup_lines) for i in (1, 2)] == [(6, 1), (4, 0)]


def test_toxic_texts_are_dropped(spark):
    # Made-up texts; "grobian" and "lump" stand for insults, once in each toxic text.
    rows = [(i, passage(i, 200) + (" Grobian, lump! " if i % 5 == 0 else " ") + passage(i + 1000, 200)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    judged = docs.where("doc_id < 150").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    trusted = judged.where("toxic = 0").select("doc_id")
    got = by_id(quality_rules.apply_rules(docs, trusted, threshold=-9.0, judged=judged))
    assert {i for i, r in got.items() if not r.kept} == set(range(0, 200, 5))


def test_scores_add_up(spark, docs, texts):
    training = spark.createDataFrame([(-1, "Ka lo"), (-2, "ka"), (-3, None)], "doc_id bigint, text string")
    got = by_id(lm_scoring.score_texts(docs.unionByName(training, allowMissingColumns=True), F.col("doc_id") < 0).where("doc_id > 0"))
    assert (got[9].n_tokens, got[9].n_known, got[9].train_tokens) == (1, 1, 6)
    assert got[9].base_score == pytest.approx(np.log10(3.5 / (6 + 0.5 * 4)))
    assert all(r.n_tokens == len(WORDS.findall(texts[i] or "")) + 1 and r.score < 0 for i, r in got.items())


PAGE = """<html><head><title>T</title></head><body><header>Site</header><nav><a href="/">Home</a></nav>
<article class="post"><h1>A &amp; B</h1><p>First   line<script>var t="</p>";</script> goes on.<p>Second one.
<div class="comments"><p>A reader comment that is long enough to look like content, really.</div></article>
<aside>Also read this</aside><div id="cookie-notice">We use cookies</div><footer>&copy;</footer></body></html>"""


def test_main_text_of_a_made_up_page(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p")], "page_id bigint, html string")
    got = {r.page_id: r.text for r in html_extraction.extract_text(pages).collect()}
    assert got == {1: "A & B\nFirst line goes on.\nSecond one.", 2: "", 3: "", 4: ""}


@pytest.mark.parametrize(
    "page, text",
    [
        ('<div class="content has-sidebar"><p>One of two.<p>Two of two.</div>', "One of two.\nTwo of two."),
        ('<div class="with-sidebar"><article><p>One.</p></article><div class="sidebar"><p>Side.</div></div>', "One."),
        ('<article><p>One.</p><p class="advert">Buy.</p><p>Two.</p></article>', "One.\nTwo."),
        ('<article><ul><li class="promo">Buy <p>more.</p><li>One.</ul><p>Two.</article>', "One.\nTwo."),
        ('<article><p>One.</p><div class="comments"><p>A reader.</p></div></article>', "One."),
        ('<div class="related"><article><p>Read this.</p></article></div><article><p>One.</p></article>', "One."),
        ("<article><p>One.</p></article><a href='x", "One."),
        ('<article><p title="a > b">One.</p><p class=x">Two.</p></article>', "One.\nTwo."),
        ('<article><table><tr class="ad"><td>Buy.<td>More.<tr><td>One.</table></article>', "One."),
    ],
)
def test_names_of_layout_and_of_blocks(page, text):
    assert html_extraction.main_text(page) == text


def test_long_odd_pages_take_time_in_proportion():
    begun = time.process_time()
    for page in ("<a href='" * 110_000, "<a href='x> " * 80_000, '<p "' * 250_000, "<script" * 140_000, "<" * 1_000_000):
        html_extraction.main_text(page)
    names = ["related", "content", "x"]
    page = "".join(f'<div class="{names[i % 3]}"><p>{"word " * (i % 37)}<a>{"link " * (i % 11)}</a></p></div>' for i in range(50_000))
    html_extraction.main_text(page)
    draw = random.Random(1)
    costs = [draw.uniform(-1, 1) for _ in range(50_000)]
    html_extraction.minimum_cut(costs, {(i, i + 1): 0.8 for i in range(len(costs) - 1)})
    assert time.process_time() - begun < 60


def test_minimum_cut_is_least():
    draw = random.Random(4)
    for _ in range(60):
        n = draw.randint(1, 7)
        costs = [draw.uniform(-2, 2) for _ in range(n)]
        edges = {(i, j): draw.uniform(0, 2) for i in range(n) for j in range(i + 1, n) if draw.random() < 0.5}

        def total(label):
            own = sum(max(-c, 0) if x else max(c, 0) for c, x in zip(costs, label))
            return own + sum(w for (i, j), w in edges.items() if label[i] != label[j])

        best = min(total([bool(m >> i & 1) for i in range(n)]) for m in range(2**n))
        assert total(html_extraction.minimum_cut(costs, edges)) == pytest.approx(best)


def test_empty_tables(spark, docs):
    none, tokenizers = docs.limit(0), os.environ["TOKENIZER_DIR"]
    benchmark = spark.createDataFrame([], "item_id string, text string")
    results = [
        sharding.shard_documents(none),
        token_counts.count_tokens(none, f"{tokenizers}/piece_bpe_32k.model"),
        packing.pack_documents(none, f"{tokenizers}/byte_bpe_50k.json"),
        decontamination.find_contamination(none, benchmark),
        substring_dedup.remove_repeats(none),
        ngram_join.link_similar(none),
        language_id.predict_language(none, language_id.fit([], [])),
        quality_rules.apply_rules(none, none.select("doc_id")),
        lm_scoring.score_texts(none, F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_bands_of_all_texts_are_not_broadcast(spark, tmp_path):
    rows = [(i, bytes([i % 3]) * ngram_join.VALUES) for i in range(5)] + [(9, bytes(range(ngram_join.VALUES)))]
    spark.createDataFrame(rows, "node bigint, signature binary").write.parquet(f"{tmp_path}/signed")
    shared = ngram_join.shared_bands(spark.read.parquet(f"{tmp_path}/signed"))
    members = ngram_join.in_blocks(shared, "key", "node")
    assert {(r.node, r.band) for r in members.collect()} == {(n, b) for n in (0, 1, 3, 4) for b in range(ngram_join.BANDS)}
    # Few bytes on disk are 32 rows a text here; both joins that read them must shuffle.
    joins = [line for line in shared._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
    assert joins and not any("Broadcast" in line for line in joins)
