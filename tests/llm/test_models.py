"""Trained models by held-out accuracy, the tokenizer by its reference library, and host rules by hand."""

from __future__ import annotations

import os
import random
import time

import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_known_languages
from revmetrics.llm.bpe import bpe_encode
from revmetrics.llm.byte_cnn import identify_language, train_languages
from revmetrics.llm.host_rules import host_rules
from revmetrics.llm.html_tree import extract_text, labelled_pages, page_tree, train_page_model
from revmetrics.llm.subword_quality import GRAM_CHARS, score_quality, text_features, train_quality


def test_languages_and_quality_on_held_out_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held = docs.where("doc_id % 4 = 0")
    found = identify_language(held, train_languages(docs.where("doc_id % 4 != 0"))).join(
        held.select(held.doc_id.alias("id"), "lang"), "id")
    assert found.where("lang = lang_pred").count() > 0.97 * held.count()

    labels = docs.join(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id")
    model = train_quality(labels.where("doc_id % 4 != 0"))
    found = score_quality(labels.where("doc_id % 4 = 0"), model).join(labels.select("doc_id", "quality"), "doc_id")
    assert found.where("(score >= 0.3) = (quality = 1)").count() > 0.95 * found.count()


def test_quality_features_are_words_and_character_ngrams():
    texts = ["", "a", "ab", "né字x né字x other", "", "né字x", "x" * 9]
    features, first = text_features(pa.array(texts))
    bags = [features[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)]
    assert [len(b) for b in bags] == [1 + len(t.split()) + sum(max(0, len(t) - k + 1) for k in GRAM_CHARS) for t in texts]
    # a text has the same features alone as among others
    assert bags == [text_features(pa.array([t]))[0].tolist() for t in texts]
    assert set(bags[5]) < set(bags[3])


def test_quality_learns_from_the_end_of_long_texts(spark):
    # made-up texts that differ only after many equal words
    same = "plain words of no account " * 400
    rows = [(f"{same}{i} {'fine work here ' if i % 2 else 'cheap junk now '}" + ("good " if i % 2 else "bad ") * 300, i % 2) for i in range(60)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id int, text string, quality int")
    found = score_quality(docs, train_quality(docs)).collect()
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in found)


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 !", "en"), (4, "the house " * 50, "en")], "doc_id int, text string, lang string")
    found = {r.id: (r.lang_pred, r.score) for r in identify_language(docs, train_languages(docs)).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0) and found[4][0] == "en"
    assert {r.lang_pred for r in identify_language(docs, train_languages(docs.limit(0))).collect()} == {"und"}
    assert {r.score for r in score_quality(docs, train_quality(docs.selectExpr("text", "null as quality"))).collect()} == {0.5}


def test_corpus_keeps_clean_texts_and_drops_what_has_no_language(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    # made-up noise: random letters and digits without a label
    draw = random.Random(1)
    noise = spark.createDataFrame([(-k, "".join(draw.choices("ABCDEFabcdefghijklmnopqrstuvwxyz0123456789+/", k=2000))) for k in range(1, 21)],
                                  "doc_id long, text string")
    mixed = docs.unionByName(noise, allowMissingColumns=True)
    kept = keep_known_languages(spark, mixed, "")
    assert kept.columns == docs.columns
    assert kept.where("doc_id < 0").count() == 0
    clean = docs.where(F.col("text").rlike(r"\p{L}")).count()
    assert kept.where("doc_id >= 0").count() >= 0.999 * clean
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert keep_known_languages(spark, unlabelled, "").count() == clean


def test_bpe_equals_the_tokenizers_library(spark):
    texts = ["Hello  World's 42nd!", "ΣΑΣ é é 字", "a<|endoftext|>b", "x" * 3000, "", "\x1c ​ ", "Don't WE'LL"]
    docs = spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id int, text string")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_padding()
    library.no_truncation()
    for row in bpe_encode(docs).collect():
        ids = library.encode(texts[row.doc_id] if row.doc_id < 99 else "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_host_rules(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), "too short"
    rows = [(i, bad, "poor") for i in range(30)] + [(100, good, "poor"), (200, good, "fine"), (201, None, "fine"), (202, "a b c " * 40, None)]
    rows += [(300 + i, good, f"host{i % 5}") for i in range(40)]
    found = {r.doc_id: r for r in host_rules(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert not found[100].base_failed and found[100].host_rejected and not found[100].kept
    assert found[200].kept and found[201].n_words == 0 and not found[201].kept
    assert found[202].n_repeat_words == 120 and found[202].base_failed
    assert all(found[300 + i].kept for i in range(40))


def test_page_text(spark):
    # an invented page
    html = ("<html><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><div class='ad'>Buy now.</div><article><h1>A &amp; B</h1>"
            "<p>The first\n paragraph of the <b>article</b>, long enough to read.</p><script>x()</script></article><footer>Imprint</footer></body></html>")
    pages = spark.createDataFrame([(1, html), (2, None), (3, "")], "page_id int, html string")
    found = {r.page_id: r.text for r in extract_text(pages, train_page_model(labelled_pages(spark))).collect()}
    assert found == {1: "A & B The first paragraph of the article, long enough to read.", 2: "", 3: ""}


def test_every_name_of_an_element_counts():
    # an invented element with a long list of utility classes
    tree = page_tree(f"<body><div class='{' '.join('pad' + 'x' * k for k in range(30))}' id='comments' role='navigation'>Text</div></body>")
    assert {"name comments", "name navigation"} <= set(tree.blocks[-1].signs)


def test_unclosed_elements_take_linear_time():
    # made-up pages: deep nesting, paragraphs that end each other, and end tags without a start
    began = time.perf_counter()
    for html in ("<center>" * 100_000 + "x", "<div>" * 50_000 + "<p>x" * 50_000, "<center>" * 50_000 + "</b></i></nav>" * 50_000):
        assert page_tree(html).blocks[-1].size <= 1
    assert time.perf_counter() - began < 15
