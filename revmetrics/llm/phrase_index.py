"""A positional inverted index of a corpus, and the benchmark passages found in it.

The index is a table of segments. A segment covers some megabytes of documents
and holds, for every term in them, the list of its positions. A phrase is
looked up in each segment on its own: the lists of its terms are taken from the
rarest on, shifted by each term's place in the phrase, and intersected. Few
phrases outlast their two rarest terms, and no term's list ever leaves its segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmetrics.llm.byte_words import ALPHANUMERIC, column_words
from revmetrics.llm.rows import list_array, map_arrow, sliced, stored, text_rows

WINDOW_WORDS = 13
SEGMENT_CHARS = 4_000_000
# Segments that a task holds in memory at a time, however many it writes or reads.
GROUP_SEGMENTS = 2
# Characters of benchmark text that are broadcast at a time; a longer benchmark takes more passes over the index.
ITEM_CHARS = 4_000_000


def build_index(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the postings of every word of every text.

    Words are runs of letters, digits and non-ASCII characters, A-Z taken as a-z.
    Returns one row per segment: rows (a number for each input row), doc_ids,
    first_word (where each text begins among the segment's words), terms (sorted
    64-bit word hashes), first_posting and positions.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in sliced(batches, limit=SEGMENT_CHARS):
            words = column_words(rows.column("text"), ALPHANUMERIC)
            order = np.argsort(words.hash, kind="stable").astype(np.int32)
            terms, first = np.unique(words.hash[order], return_index=True)
            columns = {
                "rows": rows.column("row"), "doc_ids": rows.column("doc_id"),
                "first_word": pa.array(words.first.astype(np.int32)), "terms": pa.array(terms.view(np.int64)),
                "first_posting": pa.array(np.append(first, len(order)).astype(np.int32)), "positions": pa.array(order)}
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(c)], type=pa.int32()), c) for c in columns.values()],
                names=list(columns))

    texts = text_rows(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    kind = texts.schema["doc_id"].dataType.simpleString()
    return stored(map_arrow(texts, work, f"rows array<long>, doc_ids array<{kind}>, first_word array<int>, "
                            "terms array<long>, first_posting array<int>, positions array<int>"), "phrase-index", group_rows=GROUP_SEGMENTS)


def windows(words: np.ndarray, size: int) -> list[np.ndarray]:
    """The phrases to look up for an item: every ``size`` consecutive words, or all if they are fewer."""
    if len(words) <= size:
        return [words] if len(words) else []
    return list(np.lib.stride_tricks.sliding_window_view(words, size))


def find_phrase(lists: list[np.ndarray], slop: int) -> np.ndarray:
    """Positions of a phrase's words, a row for each occurrence.

    ``lists`` holds the sorted positions of each word of the phrase. With
    ``slop`` 0 the words must follow each other; otherwise each may stand up to
    that many places away from where the rarest word puts it.
    """
    order = sorted(range(len(lists)), key=lambda k: len(lists[k]))
    begins = lists[order[0]].astype(np.int64) - order[0]
    found = np.empty((len(begins), len(lists)), dtype=np.int64)
    found[:, order[0]] = lists[order[0]]
    for k in order[1:]:
        at = np.searchsorted(lists[k], begins + (k - slop))
        near = lists[k][np.minimum(at, len(lists[k]) - 1)]
        keep = (at < len(lists[k])) & (near <= begins + (k + slop))
        found[:, k] = near
        begins, found = begins[keep], found[keep]
        if not len(begins):
            break
    return found


def search_index(index: DataFrame, items: DataFrame, *, id_col: str = "item_id", text_col: str = "text",
                 window_words: int = WINDOW_WORDS, slop: int = 0) -> DataFrame:
    """Find every window of the items' words in the indexed documents.

    ``slop`` 0 returns exact phrases, a higher one proximity matches. Returns
    row, item_id and words (places in the document, from 0, that lie in an
    occurrence) for each document and item that match. Items without words match
    nothing. Items are read in blocks of bounded size.
    """
    items = items.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // ITEM_CHARS + 1
    found = None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).toArrow().combine_chunks()
        matches = _search_block(index, block, items.schema["item_id"].dataType.simpleString(), window_words, slop)
        found = matches if found is None else found.unionByName(matches)
    return found


def _search_block(index: DataFrame, items: pa.Table, kind: str, size: int, slop: int) -> DataFrame:
    texts = items.column("text").combine_chunks() if items.num_rows else pa.array([], type=pa.string())
    words = column_words(texts, ALPHANUMERIC)
    vocabulary, codes = np.unique(words.hash, return_inverse=True)
    phrases = [(i, w) for i in range(items.num_rows)
               for w in windows(codes[words.first[i]:words.first[i + 1]], size)]
    ids = items.column("item_id").combine_chunks() if items.num_rows else pa.array([], type=pa.int64())
    shared = index.sparkSession.sparkContext.broadcast((vocabulary, phrases, ids))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, phrases, ids = shared.value
        for batch in batches:
            for k in range(batch.num_rows):
                rows, first, terms, starts, positions = (
                    batch.column(c)[k].values.to_numpy() for c in ("rows", "first_word", "terms", "first_posting", "positions"))
                terms = terms.view(np.uint64)
                at = np.minimum(np.searchsorted(terms, vocabulary), max(0, len(terms) - 1))
                known = terms[at] == vocabulary if len(terms) else np.zeros(len(vocabulary), dtype=bool)
                hits: dict[tuple[int, int], list[np.ndarray]] = {}
                for item, phrase in phrases:
                    if not known[phrase].all():
                        continue
                    found = find_phrase([positions[starts[j]:starts[j + 1]] for j in at[phrase]], slop)
                    docs = np.searchsorted(first, found.min(axis=1), side="right") - 1
                    inside = found.max(axis=1, initial=0) < first[docs + 1]
                    for d in np.unique(docs[inside]).tolist():
                        hits.setdefault((d, item), []).append(found[inside & (docs == d)].ravel() - first[d])
                places = [np.unique(np.concatenate(p)).astype(np.int32) for p in hits.values()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([rows[d] for d, _ in hits], type=pa.int64()),
                     ids.take(pa.array([i for _, i in hits], type=pa.int64())),
                     list_array(np.concatenate([*places, np.zeros(0, dtype=np.int32)]), [len(p) for p in places], pa.int32())],
                    names=["row", "item_id", "words"])

    return map_arrow(index, work, f"row long, item_id {kind}, words array<int>")


def contamination(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text",
                  window_words: int = WINDOW_WORDS, min_percent: int = 5) -> DataFrame:
    """How much of every document lies in passages of the benchmark.

    Returns one row per input row: doc_id, n_words, n_hit (words inside an
    occurrence of a window), item_ids (sorted, as strings) and contaminated
    (``min_percent`` of the words or more are hit). A null or empty text has no
    words and is clean; repeated rows are judged one by one; items whose id is
    null count their words but are not listed. Other columns are not read.
    """
    index = build_index(docs, id_col=id_col, text_col=text_col)
    matches = search_index(index, items, id_col=item_id_col, text_col=item_text_col, window_words=window_words)
    hits = matches.groupBy("row").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("words")))).alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    spans = F.arrays_zip("rows", "doc_ids", "first_word", F.slice("first_word", 2, F.size("rows")).alias("next_word"))
    rows = index.select(F.explode(F.slice(spans, 1, F.size("rows"))).alias("d")).select(
        F.col("d.rows").alias("row"), F.col("d.doc_ids").alias("doc_id"),
        (F.col("d.next_word") - F.col("d.first_word")).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return rows.join(hits, "row", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias("contaminated"))
