"""Queries and pipeline stages on a small folder of tables, against plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from revmetrics.llm import queries

# Invented texts and benchmark items.
ITEM = " ".join(f"item{i}" for i in range(20))
TEXTS = {
    1: " ".join(f"a{i}" for i in range(60)), 2: " ".join("other" if i == 59 else f"a{i}" for i in range(60)),
    3: f"{' '.join(f'b{i}' for i in range(50))} {ITEM.upper()}", 4: None, 5: "", 6: "short one", 7: "Short  ONE",
    8: " ".join(f"c{i}" for i in range(70)), 9: f"{' '.join(f'd{i}' for i in range(900))}, {ITEM}; end",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t)) for i, t in TEXTS.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, "never seen"), (3, None), (10, "short one")], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return path


def lower_words(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_near_duplicates_by_four_word_shingles(spark, folder):
    sets = {}
    for i, text in TEXTS.items():
        words = lower_words(text, r"[^\x20\x09-\x0D]+")
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    # no two groups touch here, so the smallest linked document is the smallest reachable one
    group = {i: min([j for j in sets if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0] or [i]) for i in sets}
    assert group[2] == 1 and group[7] == 6
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in queries.near_duplicate_groups(spark, folder).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_benchmark_overlap(spark, folder):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items = {1: ITEM, 2: "never seen", 10: "short one"}
    expected = {}
    for i, text in TEXTS.items():
        words, hit, ids = lower_words(text, pattern), set(), set()
        for item, passage in items.items():
            passage = lower_words(passage, pattern)
            size = min(13, len(passage))
            windows = {tuple(passage[k:k + size]) for k in range(len(passage) - size + 1)}
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    ids.add(str(item))
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        expected[i] = (len(words), len(hit), len(ids), digest, bool(hit) and 20 * len(hit) >= len(words))
    assert expected[3][4] and expected[7][4] and expected[9][1] == 20 and not expected[9][4]
    assert {r[0]: tuple(r)[1:6] for r in queries.benchmark_overlap(spark, folder).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()} == expected


def test_held_out_documents_and_training_tokens(spark, folder):
    held = {i for i in TEXTS if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter()
    for i in TEXTS.keys() - held:
        counts.update([*lower_words(TEXTS[i], r"[^\x20\x09-\x0D]+"), None])
    found = queries.text_probabilities(spark, folder).collect()
    assert {r.doc_id for r in found if r.held_out} == held and len(found) == len(TEXTS)
    assert {r.train_tokens for r in found} == {sum(counts.values())}
    for r in found:
        tokens = [*lower_words(TEXTS[r.doc_id], r"[^\x20\x09-\x0D]+"), None]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(counts[t] > 0 for t in tokens))


def test_pipeline_stages_keep_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    unique = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, folder)
    assert unique.columns == docs.columns
    kept = {r.doc_id for r in unique.collect()}
    assert kept >= {1, 3, 8, 9} and 2 not in kept and len(kept & {6, 7}) == 1
    clean = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {1, 2, 4, 5, 8, 9}
    lines = docs.selectExpr("doc_id", "concat(text, '\n', doc_id) as text", "lang", "source", "n_chars").where("doc_id in (1, 8)")
    again = lines.unionByName(lines.selectExpr("doc_id + 100 as doc_id", "text", "lang", "source", "n_chars"))
    cut = {r.doc_id: r for r in corpus_pipeline.drop_repeated_passages(spark, again, folder).collect()}
    assert {i: cut[i].text for i in (1, 8)} == {i: f"{TEXTS[i]}\n{i}" for i in (1, 8)}
    assert all(r.n_chars == len(r.text) for r in cut.values())
    assert all(TEXTS[i] not in cut[100 + i].text for i in (1, 8) if 100 + i in cut)
