"""Operators on small documents against brute-force versions of the same task."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from revmetrics.llm.katz import _numbered, entries, good_turing, halves, pair_keys, score_texts, steps, train_katz, whole
from revmetrics.llm.line_chunks import drop_repeated_chunks
from revmetrics.llm.minhash_join import near_duplicates, remaining_pairs
from revmetrics.llm.phrase_index import GROUP_SEGMENTS, build_index, contamination, search_index
from revmetrics.llm.repeated_bytes import MOST_SORTED, drop_repeated_bytes

# Invented texts: numbered words, so that every passage is known to be new or repeated.
PASSAGE = " ".join(f"pass{i}" for i in range(60))


def words(tag: str, n: int) -> str:
    return " ".join(f"{tag}{i}" for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    near = words("n", 100)
    rows = [
        (1, f"{words('a', 80)}\n{PASSAGE}\n{words('b', 40)}"), (2, f"{words('c', 30)} {PASSAGE.upper()} {words('d', 900)}"),
        (3, near), (4, near.replace("n50 ", "other ")), (5, near), (6, near.replace("n10 ", "x ").replace("n40 ", "y ").replace("n70 ", "z ")),
        (7, None), (8, ""), (9, "  \n\t "), (10, "é ß 字"), (11, "é ß 字"), (12, "w " * 3000), (None, words("q", 20)), (1, words("r", 30)),
    ]
    # columns whose names the operators use themselves
    return spark.createDataFrame([(i, t, 1, "k", 0) for i, t in rows], "doc_id long, text string, row int, key string, hash int")


def texts_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_near_duplicates_equal_all_pairs(docs):
    rows = texts_of(docs)
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", low(text))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and len(x & y) >= 0.8 * len(x | y):
                root = [root[j] if r == root[i] else r for r in root]
    expected = []
    for i, (doc_id, _) in enumerate(rows):
        least = min((d for k, (d, _) in enumerate(rows) if root[k] == root[i] and d is not None), default=None)
        expected.append((doc_id, len(sets[i]), least, doc_id is not None and doc_id == least))
    found = [tuple(r) for r in near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def edited_copies(n: int, edits: int) -> list[list[str]]:
    """Copies of one text in which other words are replaced; every two neighbours have their edits in common."""
    texts = []
    for i in range(n):
        text = words("n", 200).split()
        for k in range(edits):
            text[(i // 2 * 7 + k * 23) % 200] = f"edit{i // 2}-{k}"
        texts.append([*text[:-1], f"end{i}"])
    return texts


def test_copies_with_many_edits_are_not_all_paired(spark):
    texts = edited_copies(120, 8)
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "node long, text string")
    sets = [{tuple(t[k:k + 4]) for k in range(197)} for t in texts]
    similar = {(i, j) for j in range(120) for i in range(j) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    lists = table.select(F.lit(1).alias("post"), "node", F.col("node").alias("root"), F.lit(197).cast("long").alias("n_shingles"))
    pairs = {tuple(r) for r in remaining_pairs(lists, table, 4, 0.8).collect()}
    assert len(similar) >= 60
    assert similar <= pairs
    assert len(pairs) < 5 * 120


def test_groups_of_edited_copies_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    texts = []
    for i in range(150):
        text = words("n", int(rng.integers(90, 110))).split()
        for k in rng.integers(0, len(text), int(rng.integers(0, 9))).tolist():
            text[k] = f"edit{rng.integers(0, 12)}"
        texts.append(text)
    sets = [{tuple(t[k:k + 4]) for k in range(len(t) - 3)} for t in texts]
    root = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if 100 * len(x & y) >= 80 * len(x | y):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates(table, shingle_words=4).select("doc_id", "component_id").collect()
    assert len(set(root)) > 5
    assert dict(map(tuple, found)) == dict(enumerate(root))
    # the last round alone, without any group found before it
    lists = table.select(F.lit(1).alias("post"), F.col("doc_id").alias("node"), (F.col("doc_id") % 40).alias("root")).join(
        spark.createDataFrame([(i, len(s)) for i, s in enumerate(sets)], "node long, n_shingles long"), "node")
    pairs = {tuple(r) for r in remaining_pairs(lists, table.withColumnRenamed("doc_id", "node"), 4, 0.8).collect()}
    assert {(i, j) for j, y in enumerate(sets) for i, x in enumerate(sets[:j])
            if i % 40 != j % 40 and 100 * len(x & y) >= 80 * len(x | y)} <= pairs


def test_contamination_and_proximity(spark, docs):
    items = spark.createDataFrame([(7, PASSAGE), (8, "é ß 字"), (9, None), (10, ""), (11, words("zz", 20))], "item_id int, text string")
    found = {(r.doc_id, r.n_words): (r.n_hit, r.item_ids, r.contaminated) for r in contamination(docs, items).collect()}
    assert found[1, 180] == (60, ["7"], True)
    assert found[2, 990] == (60, ["7"], True)
    assert found[10, 3] == (3, ["8"], True)
    assert found[7, 0] == found[8, 0] == (0, [], False)
    assert sum(hit > 0 for hit, _, _ in found.values()) == 4
    gapped = spark.createDataFrame([(1, "one two new three four")], "doc_id int, text string")
    index, phrase = build_index(gapped), spark.createDataFrame([(1, "one two three four")], "item_id int, text string")
    assert search_index(index, phrase).count() == 0
    assert search_index(index, phrase, slop=1).first().words == [0, 1, 3, 4]


def test_index_holds_few_segments_in_memory(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, 2)  # a segment for every two documents
    try:
        index = build_index(spark.range(20).selectExpr("id as doc_id", "concat('word', id) as text").coalesce(1))
    finally:
        spark.conf.set(key, before)
    files = [pq.ParquetFile(unquote(urlparse(f).path)).metadata for f in index.inputFiles()]
    groups = [m.row_group(k).num_rows for m in files for k in range(m.num_row_groups)]
    assert sum(groups) == 10
    assert max(groups) <= GROUP_SEGMENTS


@pytest.mark.parametrize("most_sorted", [MOST_SORTED, 3])
def test_repeated_bytes_equal_all_positions(spark, docs, most_sorted):
    # one invented passage quoted in different surroundings, more often than the lower limit
    quotes = [(100 + k, f"{words(f'l{k}x', 90)} {'same ' * (k % 3)}{PASSAGE} {PASSAGE[::-1]} {words(f'r{k}x', 90)}") for k in range(8)]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(quotes, "doc_id long, text string"))
    found = {(r.doc_id, r.n_bytes): (r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_bytes(docs, most_sorted=most_sorted).collect()}
    rows = [(i, t.encode()) for i, t in texts_of(docs)]
    seen = Counter(b[p:p + 400] for _, b in rows for p in range(len(b) - 399))
    for doc_id, b in rows:
        gone = [False] * len(b)
        for p in range(len(b) - 399):
            if seen[b[p:p + 400]] > 1:
                gone[p:p + 400] = [True] * 400
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        assert found[doc_id, len(b)] == (sum(gone), spans, bytes(x for x, g in zip(b, gone, strict=True) if not g))


def test_repeated_lines_stay_once(spark):
    shared = "\n".join(words(f"s{k}x", 12) for k in range(40))
    rows = [(1, f"{words('a', 9)}\n{shared}"), (2, f"{words('b', 9)}\n{words('c', 9)}\n{shared}\n{words('d', 9)}"), (3, "one line"), (4, "one line"),
            (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")
    found = {r.doc_id: r for r in drop_repeated_chunks(docs).collect()}
    assert found[1].text == rows[0][1]
    # only the chunks at the passage's two ends may reach into other text
    assert 30 <= found[2].removed_lines <= 40 and found[2].text.startswith(words("b", 9)) and found[2].key == "x"
    assert len(found[2].text.split("\n")) == 43 - found[2].removed_lines
    assert [found[i].text for i in (3, 4, 5, 6)] == ["one line", "one line", None, ""]


def test_repeated_passages_of_few_lines_go_whole(spark):
    # invented passages of 60 words on 1 to 5 lines, and one of short lines with blank ones between
    passages = ["\n".join(words(f"p{n}x{i}y", 60 // n) for i in range(n)) for n in range(1, 6)]
    passages.append("\n\n".join(f"short {i}" for i in range(12)))
    rows = [(10 * k + j, f"{words(f'a{k}{j}', 9)}\n{p}\n{words(f'b{k}{j}', 9)}") for k, p in enumerate(passages) for j in range(3)]
    rows.append((99, f"{passages[2]}\n{words('own', 9)}\n{passages[2]}"))
    found = {r.doc_id: r for r in drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, passage in enumerate(passages):
        assert found[10 * k].text == rows[3 * k][1]
        for j in (1, 2):
            assert found[10 * k + j].text == f"{words(f'a{k}{j}', 9)}\n{words(f'b{k}{j}', 9)}"
            assert found[10 * k + j].removed_lines == passage.count("\n") + 1
    assert found[99].text == words("own", 9)
    # a text that repeats itself keeps one passage
    [alone] = drop_repeated_chunks(spark.createDataFrame([(1, "\n".join([PASSAGE] * 5))], "doc_id long, text string")).collect()
    assert (alone.text, alone.removed_lines) == (PASSAGE, 4)


@pytest.mark.parametrize("frequent", [60_000, 20, 0])
def test_katz_contexts_sum_to_one(spark, docs, frequent):
    # every word has pairs of its own, however few words are broadcast
    model = train_katz(docs.where("doc_id != 12"), frequent=frequent)
    texts = [[*low(t).split(), "\n"] for i, t in texts_of(docs) if i not in (12, None)]
    counts = Counter(w for t in texts for w in t)
    total = sum(counts.values()) + len(counts) + 1
    pairs = Counter(p for t in texts for p in zip(["\n", *t], t, strict=False))
    discounts = good_turing(np.bincount([n for n in pairs.values() if n <= 6], minlength=7))
    seen = defaultdict(dict)
    for (before, own), n in pairs.items():
        seen[before][own] = discounts[min(n, 6)] * n / (counts[before] + 1)

    def probability(before, own):
        lower = (counts[own] + 1) / total
        if own in seen[before] or not seen[before]:
            return seen[before].get(own, lower)
        return (1 - sum(seen[before].values())) / (1 - sum((counts[w] + 1) / total for w in seen[before])) * lower

    for before in [*list(counts)[::40], "\n", "never seen"]:
        assert math.isclose(sum(probability(before, own) for own in [*counts, "unknown"]), 1, rel_tol=1e-9)
    # invented texts: pairs of known words that never met, and unknown words
    new = spark.createDataFrame([(100, "pass3 pass4 a7 b9 b10 nothing b10 b11 w w"), (101, "nothing"), (102, "n5 n6 other n7 c3")], "doc_id long, text string")
    scored = docs.where("doc_id in (2, 4, 7, 12)").select("doc_id", "text").union(new)
    known = dict(texts_of(scored))
    found = score_texts(scored, model).collect()
    assert len(found) == len(known)
    for row in found:
        tokens = [*low(known[row.doc_id]).split(), "\n"]
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert math.isclose(row.base_score, sum(math.log10((counts[t] + 1) / total) for t in tokens), rel_tol=1e-9)
        assert math.isclose(row.score, sum(math.log10(probability(*p)) for p in zip(["\n", *tokens], tokens, strict=False)), rel_tol=1e-9)


def test_document_ids_travel_once_however_many_parts(docs):
    docs = docs.where("text like '%1%'")
    texts = _numbered(docs, "text", docs.doc_id)

    def keys_of(found):
        owners = np.repeat(np.arange(len(found.first) - 1), found.counts)
        return found.hash, owners, np.zeros(len(owners), dtype=np.int64)

    for parts in (1, 7, 60):
        found = entries(texts, keys_of, parts)
        assert found.select(F.sum(F.size("doc_ids"))).first()[0] == docs.count()
        assert found.select("part").distinct().count() > parts // 2


def test_pairs_of_frequent_words_travel_in_half_the_bits():
    codes = np.array([0, 1, 255, 60_000, 65_535, 65_536, 2**63 + 5], dtype=np.uint64)
    before, own = np.repeat(codes, len(codes)), np.tile(codes, len(codes))
    keys = pair_keys(before, own)
    low, high = halves(keys)
    assert len(np.unique(keys)) == len(keys)
    assert ((high == 0) == ((before < 2**16) & (own < 2**16))).all()
    assert (whole(low, high) == keys).all()


def test_text_numbers_travel_as_steps():
    numbers, sizes = np.array([3, 3, 4, 0, 2, 9, 1], dtype=np.int32), np.array([3, 3, 1])
    found = steps(numbers, sizes)
    assert found.tolist() == [3, 0, 1, 0, 2, 7, 1]
    assert np.concatenate([np.cumsum(x) for x in np.split(found, [3, 6])]).tolist() == numbers.tolist()


def test_repeated_lines_replace_a_column_of_the_same_name(spark):
    rows = spark.createDataFrame([(1, f"{PASSAGE}\nown", "a"), (2, f"{PASSAGE}\nother", "b")], "doc_id int, text string, removed_lines string")
    assert [tuple(r) for r in drop_repeated_chunks(rows).orderBy("doc_id").collect()] == [(1, f"{PASSAGE}\nown", 0), (2, "other", 1)]
    kept = drop_repeated_chunks(rows, count_col="n").orderBy("doc_id").collect()
    assert [tuple(r) for r in kept] == [(1, f"{PASSAGE}\nown", "a", 0), (2, "other", "b", 1)]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id int, text string")
    assert near_duplicates(none).count() == 0
    assert contamination(none, items).count() == 0
    assert contamination(docs, items).where("contaminated").count() == 0
    assert drop_repeated_bytes(none).count() == 0
    assert drop_repeated_chunks(none).count() == 0
    assert score_texts(none, train_katz(none)).count() == 0
    assert score_texts(docs, train_katz(none)).count() == docs.count()
