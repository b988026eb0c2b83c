"""The prefix trie of conversations: which first turns are shared, and by how many.

Conversations that begin with the same turns share work: a model reads a common
prefix once. Every distinct sequence of first turns is a node, with counts of the
conversations through it and of the characters that sharing saves.

Conversations are sorted by their turns and dealt out in ranges. A task cuts its
range into slices, each a padded matrix of turn ids. There a node is a run of
rows that agree up to a column, so marks of changed columns, carried on to the
right by OR, show where the nodes of all depths start, and sums between the marks
give their counts. Nodes that hold the first or last row of a slice may go on in
the next one: they are put out in parts, which add up to the whole node once each
seam between two slices has taken back what both of its sides counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmetrics.llm.rows import map_arrow, stored

# Matrix cells of one slice, at about 50 bytes each; a longer conversation is a slice of its own.
CELLS = 1_000_000
_KEY = 16  # bytes of a turn's digest
_NONE = np.iinfo(np.int64).max

_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
# key and parent_key name nodes that may go on in another slice; the columns from
# ends on hold their members' ids, the place of the slice and the ends of a range.
_SCHEMA = pa.schema([
    ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS),
    ("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary()), ("ends", pa.string()),
    ("slice", pa.int64()), ("edge", pa.string()), ("path", pa.binary()), ("sizes", pa.list_(pa.int64()))])
_SPARK_SCHEMA = ("depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
                 "saved_tokens long, ends_sha256 string, key binary, parent_key binary, ends string, slice long, "
                 "edge string, path binary, sizes array<long>")


def _records(**columns) -> pa.RecordBatch:
    """Rows of the task's output; columns that are not given are null."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], type=f.type) if f.name in columns else pa.nulls(n, f.type) for f in _SCHEMA], schema=_SCHEMA)


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A digest of the first 0, 1, ... ``depth`` turns."""
    state, keys = blake2b(digest_size=_KEY), []
    for d in range(depth + 1):
        keys.append(state.copy().digest())
        state.update(path[_KEY * d:_KEY * (d + 1)])
    return keys


def slice_nodes(paths: list[bytes], sizes: list[list[int]], ids: list[int], number: int) -> pa.RecordBatch:
    """All nodes of some consecutive conversations."""
    n, length = len(ids), np.array([len(path) // _KEY for path in paths])
    depths = int(length.max()) + 1
    filled = np.arange(1, depths)[:, None] <= length
    turn, chars = np.zeros((depths, n), dtype=np.int64), np.zeros((depths, n), dtype=np.int64)
    turn[0] = 1  # the root, which all rows share
    ranks = np.unique(np.frombuffer(b"".join(paths), dtype=f"S{_KEY}"), return_inverse=True)[1]
    turn[1:].T[filled.T] = ranks + 1
    chars[1:].T[filled.T] = np.concatenate([np.asarray(s, dtype=np.int64) for s in sizes])
    ids = np.asarray(ids, dtype=np.int64)
    order = np.lexsort((ids, *turn[::-1]))
    turn, chars, ids, length = turn[:, order], chars[:, order], ids[order], length[order]

    member = turn > 0
    start = np.ones((depths, n), dtype=bool)
    start[:, 1:] = np.logical_or.accumulate(turn[:, 1:] != turn[:, :-1], axis=0)
    start &= member
    at = np.flatnonzero(start)  # depth by depth; rows before the first start of a depth are no members and count 0
    depth, row = np.divmod(at, n)

    def total(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.where(member, values, 0).ravel(), at)

    final = np.ones(n, dtype=np.int64)  # rows that no next row repeats or goes on from
    final[:-1] = (length[1:] < length[:-1]) | start[length[:-1], np.arange(1, n)]
    # a node saves its last turn for every member but one
    saved = (chars * (member.astype(np.int64) - start))[::-1].cumsum(axis=0)[::-1]
    n_ends = total(length == np.arange(depths)[:, None])
    counts = [total(1), total(np.vstack([start[1:], np.zeros((1, n), dtype=bool)])), total(final), total(saved)]
    conv = np.minimum.reduceat(np.where(member, ids, _NONE).ravel(), at)
    parent = np.searchsorted(at, at - n, side="right") - 1

    keys: list[bytes | None] = [None] * len(at)
    for edge in (0, n - 1):
        nodes = np.searchsorted(at, np.arange(length[edge] + 1) * n + edge, side="right") - 1
        for node, key in zip(nodes.tolist(), _prefix_keys(paths[order[edge]], int(length[edge])), strict=True):
            keys[node] = key
    parent_keys = [keys[p] if p >= 0 else None for p in parent.tolist()]
    open_parent = np.array([key is not None for key in parent_keys]) | (parent < 0)
    names = list(map(str, ids.tolist()))
    ends = [",".join(names[r:r + k]) for r, k in zip(row.tolist(), n_ends.tolist(), strict=True)]
    return _records(
        depth=depth, conv_id=conv, parent_conv_id=pa.array(conv[parent], mask=open_parent),
        **dict(zip(_COUNTS, counts, strict=True)),
        ends_sha256=[None if key else sha256(text.encode()).hexdigest() for key, text in zip(keys, ends, strict=True)],
        key=keys, parent_key=parent_keys, ends=[text if key and text else None for key, text in zip(keys, ends, strict=True)],
        slice=[number] * len(at))


def seam(left: bytes, sizes: list[int], right: bytes) -> pa.RecordBatch:
    """What the nodes shared by two neighbouring rows, left and right of a seam, have counted twice."""
    shared = 0
    while shared < min(len(left), len(right)) // _KEY and (
            left[_KEY * shared:_KEY * (shared + 1)] == right[_KEY * shared:_KEY * (shared + 1)]):
        shared += 1
    keys, depth = _prefix_keys(left, shared), np.arange(shared + 1)
    chars = np.array([0, *sizes[:shared]], dtype=np.int64)
    zero = np.zeros(shared + 1, dtype=np.int64)
    return _records(depth=depth, n_convs=zero, n_children=zero - (depth < shared), n_leaves=zero - (len(left) == _KEY * shared),
                    saved_tokens=chars[::-1].cumsum()[::-1], key=keys, parent_key=[None, *keys[:-1]])


def _slices(batches: Iterator[pa.RecordBatch], cells: int) -> Iterator[tuple[list, list, list]]:
    """Paths, sizes and ids of consecutive rows whose padded matrix has about ``cells`` cells at most."""
    held, longest = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("path", "sizes", "conv_id")), strict=True):
            turns = len(row[1]) + 1
            if held and (len(held) + 1) * max(longest, turns) > cells:
                yield tuple(map(list, zip(*held, strict=True)))
                held, longest = [], 0
            held.append(row)
            longest = max(longest, turns)
    if held:
        yield tuple(map(list, zip(*held, strict=True)))


def _range_nodes(rows: DataFrame, cells: int) -> DataFrame:
    """Nodes and parts of nodes of every range of sorted conversations, and the range's first and last row."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = number = TaskContext.get().partitionId() << 32
        for paths, sizes, ids in _slices(batches, cells):
            if number == first:
                yield _records(slice=[first], edge=["first"], path=[paths[0]], sizes=[sizes[0]])
            else:
                yield seam(*last, paths[0])
            yield slice_nodes(paths, sizes, ids, number)
            last, number = (paths[-1], sizes[-1]), number + 1
        if number > first:
            yield _records(slice=[first], edge=["last"], path=[last[0]], sizes=[last[1]])

    ordered = rows.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return stored(map_arrow(ordered, work, _SPARK_SCHEMA), "trie-ranges")


def _range_seams(found: DataFrame) -> DataFrame:
    """The seams between the last row of every range and the first row of the next one."""
    edges = found.where("edge is not null").select("slice", "edge", "path", "sizes")
    parts = sorted(row.slice for row in edges.where("edge = 'first'").select("slice").collect())  # one number a task
    after = found.sparkSession.createDataFrame(list(zip(parts, parts[1:], strict=False)), "slice long, next long")
    right = edges.where("edge = 'first'").select(F.col("slice").alias("next"), F.col("path").alias("right"))
    pairs = edges.where("edge = 'last'").join(after, "slice").join(right, "next")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                yield seam(pair["path"], pair["sizes"], pair["right"])

    return map_arrow(pairs.select("path", "sizes", "right"), work, _SPARK_SCHEMA)


def _joined_ends(parts: DataFrame) -> DataFrame:
    """The digest of all ids that end in a node, read in order from its slices without holding them."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = state = None
        for batch in batches:
            done = []
            for next_key, text in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist(), strict=True):
                if next_key == key:
                    state.update(b",")
                else:
                    done += [(key, state.hexdigest())] if state else []
                    key, state = next_key, sha256()
                state.update(text.encode())
            yield from table(done)
        yield from table([(key, state.hexdigest())] if state else [])

    def table(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], names=["key", "ends_sha256"])

    ordered = parts.where("ends is not null").select("key", "slice", "ends").repartition("key").sortWithinPartitions("key", "slice")
    return map_arrow(ordered.select("key", "ends"), work, "key binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, *, cells: int = CELLS) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (depth 0) on.

    ``turns`` has conv_id (an integer), turn, role and text. Turns are taken in the
    order of ``turn``, null first; equal numbers are ordered by role, then by a digest
    of the text. A null role or text is empty. ``conversations`` may list conv_ids, so
    that those without turns count too. Rows without a conv_id belong to no
    conversation. Without any conversation there is no node. Other columns are not read.

    Returns conv_id (smallest member), depth, parent_conv_id (null for the root),
    n_convs (members), n_children, n_leaves (nodes of the subtree without children),
    saved_tokens (over the subtree, characters of each node's last turn times its
    members but one) and ends_sha256 (digest of the ids of the members that end
    there, ascending, joined by commas). A conversation's turns take 24 bytes each
    and are held in one row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * _KEY)
    keyed = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.struct(
        "turn", role.alias("role"), digest.alias("digest"), F.char_length(text).cast("long").alias("size")).alias("t"))
    rows = keyed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    rows = rows.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.size").alias("sizes"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        rows = ids.join(rows, "conv_id", "full").select(
            "conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("sizes", F.array().cast("array<long>")).alias("sizes"))

    found = _range_nodes(rows, cells)
    nodes = found.where("edge is null").select("conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256", "key", "parent_key")
    parts = found.where("key is not null").unionByName(_range_seams(found))
    whole = parts.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_key").alias("parent_key"),
        *(F.sum(c).alias(c) for c in _COUNTS)).join(_joined_ends(found), "key", "left")
    whole = stored(whole.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256))), "trie-shared-nodes")
    # nodes of one slice know their parent, unless it goes on in another slice
    parents = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256"]
    inner = nodes.where("key is null").drop("key")
    below = inner.where("parent_key is not null").drop("parent_conv_id").unionByName(whole.drop("key"))
    return inner.where("parent_key is null").select(columns).unionByName(
        below.join(parents, "parent_key", "left").select(columns))
