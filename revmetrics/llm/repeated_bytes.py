"""Removal of long byte strings that occur more than once, by a sampled suffix array.

Sorting every suffix of a corpus would move each text hundreds of times. Only
anchors are sorted: in each ``least`` bytes the places whose ``GRAM`` bytes have
the lowest hash. The choice depends on these bytes alone, so a repeated string
holds the same anchors at all its occurrences, and most anchors occur once and
drop out by their hash.

What follows the remaining anchors is sorted by Spark into a suffix array. A
scan over the lengths of common prefixes keeps a stack of open intervals and
closes them from the longest prefix to the shortest. The members of an interval
are told apart by what precedes them, which gives the longest repeat around
every occurrence, whatever its neighbours in the array are.

An anchor with very many occurrences would fill one task with its surroundings.
There the strings of ``least`` bytes around it are counted by hash instead, which
finds the same bytes and adds up before rows meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmetrics.llm.byte_words import BLOCK, BYTE_CODES, column_bytes, mixed, prefix_sums, run_hashes
from revmetrics.llm.rows import map_arrow, sliced, stored

LEAST_BYTES = 400
GRAM = 200
# Occurrences of one anchor whose surroundings are sorted in one task at most.
MOST_SORTED = 10_000


def _slide(best: np.ufunc, x: np.ndarray, size: int) -> np.ndarray:
    """``best`` over every ``size`` consecutive values."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        x = best(x[:-step], x[step:])
        reach += step
    return x


def anchors(data: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of a text's anchors, the hash of their gram, and that of all bytes a repeat around them can cover."""
    side, n = least - GRAM, len(data)
    step = BLOCK - 2 * least
    found = []
    for start in range(0, n - least + 1, step):
        last = min(start + step - 1, n - least)
        low, high = max(0, start - side), min(n, last + least + side)
        sums = prefix_sums(data[low:high], BYTE_CODES)
        grams = np.arange(start - low, last + side + 1 - low)
        hashes = run_hashes(sums, grams, grams + GRAM)
        lowest = np.pad(_slide(np.minimum, hashes, side + 1), side)
        at = grams[hashes == _slide(np.maximum, lowest, side + 1)]
        begin, end = np.maximum(at - side, 0), np.minimum(at + GRAM + side, high - low)
        around = mixed(run_hashes(sums, begin, end) + (at - begin).astype(np.uint64)) + (end - at).astype(np.uint64)
        found.append((at + low, hashes[at - grams[0]], around))
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64)
    at, hashes, around = (np.concatenate(x) for x in zip(*found, strict=True))
    at, first = np.unique(at, return_index=True)
    return at, hashes[first], around[first]


def anchor_rows(texts: DataFrame, least: int) -> DataFrame:
    """gram, around, key and place of every anchor."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in sliced(batches):
            data, offsets = column_bytes(rows.column("text"))
            found = [anchors(data[a:b], least) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            places, grams, around = (np.concatenate(x) for x in zip(*found, strict=True))
            keys = np.repeat(rows.column("key").to_numpy(), [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams.view(np.int64)), pa.array(around.view(np.int64)), pa.array(keys), pa.array(places.astype(np.int32))],
                names=["gram", "around", "key", "place"])

    return map_arrow(texts.where(F.octet_length("text") >= least), work, "gram long, around long, key long, place int")


def window_rows(texts: DataFrame, least: int) -> DataFrame:
    """gram, hash, key and start of every string of ``least`` bytes around the ``wanted`` anchors of each text."""
    side = least - GRAM

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in sliced(batches):
            data, offsets = column_bytes(rows.column("text"))
            for key, low, high, wanted in zip(rows.column("key").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(),
                                              rows.column("wanted"), strict=True):
                text = data[low:high]
                for gram, place in zip(*(wanted.values.field(k).to_pylist() for k in range(2)), strict=True):
                    first, last = max(0, place - side), min(place, len(text) - least)
                    starts = np.arange(last - first + 1)
                    hashes = run_hashes(prefix_sums(text[first:last + least], BYTE_CODES), starts, starts + least)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(starts), gram)), pa.array(hashes.view(np.int64)), pa.array(np.full(len(starts), key)),
                         pa.array((starts + first).astype(np.int32))], names=["gram", "hash", "key", "start"])

    return map_arrow(texts, work, "gram long, hash long, key long, start int")


def _matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Binary values as rows of ``width`` bytes filled up with zeros, and their lengths."""
    data, offsets = column_bytes(column)
    sizes = np.diff(offsets)
    flat = np.zeros(len(sizes) * width, dtype=np.uint8)
    flat[np.arange(len(data)) + np.repeat(np.arange(len(sizes)) * width - offsets[:-1], sizes)] = data
    return flat.reshape(-1, width), sizes


def _common(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row and the next."""
    differ = rows[1:] != rows[:-1]
    return np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1]), np.minimum(sizes[1:], sizes[:-1]))


def prefix_intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """Every interval of a suffix array as (prefix length, first, last), inner ones first.

    ``common`` holds the length of the prefix that each suffix shares with the
    next; -1 separates suffixes that are not compared.
    """
    open_: list[tuple[int, int]] = []
    for i, depth in enumerate([*common, -1]):
        first = i
        while open_ and open_[-1][0] > depth:
            length, first = open_.pop()
            yield length, first, i
        if depth >= 0 and (not open_ or open_[-1][0] < depth):
            open_.append((depth, first))


def repeats_in_order(table: pa.Table, side: int) -> pa.RecordBatch:
    """Repeated spans around anchors that are sorted by gram and by what follows it."""
    table = table.combine_chunks()
    column = {c: table.column(c).combine_chunks() if table.num_rows else table.column(c) for c in table.column_names}
    after, after_sizes = _matrix(column["after"], side)
    before, before_sizes = _matrix(column["before"], side)  # nearest byte first
    grams, keys, places = (column[c].to_numpy() for c in ("gram", "key", "place"))
    right = np.where(grams[1:] == grams[:-1], _common(after, after_sizes), -1).tolist()
    left = _common(before, before_sizes).tolist()
    order = before.view(f"S{side}").ravel()
    widest = [-1] * len(grams)
    found: list[tuple[int, int, int]] = []
    for length, first, last in prefix_intervals(right):
        if last == first + 1:
            reach = ((first, left[first]), (last, left[first]))
        else:
            # the longest common left context is that of a neighbour in left order
            members = first + np.argsort(order[first:last + 1], kind="stable")
            near = _common(before[members], before_sizes[members])
            reach = zip(members.tolist(), np.maximum(np.append(near, 0), np.append(0, near)).tolist(), strict=True)
        for i, extent in reach:
            if extent > widest[i]:
                widest[i] = extent
                if extent + length >= side:
                    found.append((i, extent, length))
    i, extent, length = np.array(found, dtype=np.int64).reshape(-1, 3).T
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[i]), pa.array((places[i] - extent).astype(np.int32)), pa.array((places[i] + GRAM + length).astype(np.int32))],
        names=["key", "start", "end"])


def drop_repeated_bytes(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                        least: int = LEAST_BYTES, most_sorted: int = MOST_SORTED) -> DataFrame:
    """Remove every byte inside a string of ``least`` bytes that also starts somewhere else.

    All occurrences go, the first too; strings are judged on the texts as given and
    do not cross documents. ``least`` must be above ``GRAM``. Returns one row per
    input row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept
    (the remaining bytes). Null texts count as empty; shorter texts stay whole;
    repeated rows are repeats of each other. Other columns are not read.
    """
    side = least - GRAM
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # equal texts share a key: whatever repeats in one repeats in all of them
    texts = texts.withColumn("key", F.xxhash64("text"))

    found = stored(anchor_rows(texts.select("key", "text"), least), "anchors")
    twice = found.groupBy("gram").agg(F.count("*").alias("n"), (F.min("around") != F.max("around")).alias("varied")).where("n > 1")
    twice = twice.select("gram", "varied", (F.col("varied") & (F.col("n") > most_sorted)).alias("crowded"))
    found = stored(found.join(twice, "gram"), "repeated-anchors")
    groups = found.groupBy("gram", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "place")).alias("one"), F.first("varied").alias("varied"),
        F.first("crowded").alias("crowded"))

    # anchors whose whole surroundings repeat need no comparison
    whole = found.join(groups.where("n > 1").select("gram", "around"), ["gram", "around"]).select(
        "key", F.greatest(F.col("place") - side, F.lit(0)).alias("start"), (F.col("place") + GRAM + side).alias("end"))

    def texts_around(groups: DataFrame) -> DataFrame:
        wanted = groups.select("gram", "one.*").groupBy("key").agg(F.collect_list(F.struct("gram", "place")).alias("wanted"))
        return texts.select("key", "text").join(wanted.hint("shuffle_hash"), "key")

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in sliced(batches):
            out = []
            data, offsets = column_bytes(rows.column("text"))
            for key, low, high, wanted in zip(rows.column("key").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(),
                                              rows.column("wanted"), strict=True):
                text = data[low:high].tobytes()
                for gram, place in zip(*(wanted.values.field(k).to_pylist() for k in range(2)), strict=True):
                    out.append((gram, key, place, text[max(0, place - side):place][::-1], text[place + GRAM:place + GRAM + side]))
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(
                zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()), strict=True)],
                names=["gram", "key", "place", "before", "after"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            grams = batch.column("gram").to_numpy()
            if not len(grams):
                continue
            cut = int(np.searchsorted(grams, grams[-1]))  # the last gram may go on in the next batch
            if held and (cut or held[-1].column("gram")[-1].as_py() != grams[0]):
                yield repeats_in_order(pa.Table.from_batches([*held, batch.slice(0, cut)]), side)
                held = []
            elif cut:
                yield repeats_in_order(pa.Table.from_batches([batch.slice(0, cut)]), side)
            held.append(batch.slice(cut))
        if held:
            yield repeats_in_order(pa.Table.from_batches(held), side)

    around = map_arrow(texts_around(groups.where("varied and not crowded")), surroundings, "gram long, key long, place int, before binary, after binary")
    suffixes = around.dropDuplicates(["key", "place"]).repartition("gram").sortWithinPartitions("gram", "after")
    partly = map_arrow(suffixes, scan, "key long, start int, end int")
    if not found.where("crowded").isEmpty():
        windows = window_rows(texts_around(groups.where("crowded")), least)
        place = F.struct("key", "start")
        again = windows.groupBy("gram", "hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
        partly = partly.unionByName(windows.join(again.select("gram", "hash"), ["gram", "hash"]).select(
            "key", "start", (F.col("start") + least).alias("end")))
    spans = whole.unionByName(partly).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in sliced(batches):
            data, offsets = column_bytes(rows.column("text"))
            out = []
            for low, high, spans in zip(offsets[:-1].tolist(), offsets[1:].tolist(), rows.column("spans"), strict=True):
                text = data[low:high]
                if not spans.is_valid:
                    out.append((len(text), 0, 0, text.tobytes()))
                    continue
                start, end = (spans.values.field(k).to_numpy() for k in range(2))
                change = np.bincount(start, minlength=len(text) + 1) - np.bincount(np.minimum(end, len(text)), minlength=len(text) + 1)
                gone = np.cumsum(change)[:-1] > 0
                out.append((len(text), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum()), text[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *[pa.array(c, type=t) for c, t in zip(
                    zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return map_arrow(texts.join(spans.hint("shuffle_hash"), "key", "left").select("doc_id", "text", "spans"), cut_out,
                     f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
