"""Near-duplicate vectors by a join in epsilon grid order.

Two vectors with a cosine of at least c lie within epsilon = sqrt(2 - 2c) of each
other once scaled to length one, and so do their projections. The space of the
leading principal directions is cut into cells of that width. Vectors are sorted
by their cells and cut into blocks of neighbours in this order, and the join
descends through pairs of intervals of the order: a pair whose bounding boxes are
further apart than epsilon is skipped as a whole, what is left is compared.

Equal vectors are compared once for all of them. Links are counted where they are
found, and of the links between two blocks only as many leave the task as connect
the same vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmetrics.llm.components import connected_components
from revmetrics.llm.rows import list_array, map_arrow, stored
from revmetrics.operators.ordering import number_rows

MIN_COSINE = 0.95
# Leading principal directions that cells and bounding boxes use. More of them skip more pairs.
DIRECTIONS = 8
# Vectors that the directions are fitted on. They decide how much is skipped, never what is linked.
SAMPLE_ROWS = 2000
BLOCK_ROWS = 4096
# Intervals this short are compared without another look at their boxes.
LEAF_ROWS = 256
# Pairs of intervals are first listed among this many at most, then followed down by joins.
TOP_INTERVALS = 1000
_CHILDREN = 32


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Rows at length one, in double precision."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # very small and very large values stay in range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _keyed(vectors: pa.Array) -> list[bytes | None]:
    """A digest of every vector's values; None where it is null, empty, zero or holds null or non-finite values."""
    lengths = pa.compute.fill_null(pa.compute.list_value_length(vectors), 0).to_numpy()
    values = pa.compute.list_flatten(vectors).cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False) + 0.0
    rows = np.repeat(np.arange(len(lengths)), lengths)
    good = np.bincount(rows, values != 0, minlength=len(lengths)) > 0
    good[rows[~np.isfinite(values)]] = False
    ends = np.cumsum(lengths)
    return [blake2b(values[end - n:end].tobytes(), digest_size=16).digest() if ok else None
            for end, n, ok in zip(ends.tolist(), lengths.tolist(), good.tolist(), strict=True)]


def principal_directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of the sampled vectors, their leading principal directions."""
    sample = vectors.orderBy(F.xxhash64("vector"), "node").limit(SAMPLE_ROWS).select("vector").toArrow()
    by_length: dict[int, list] = {}
    for vector in sample.column("vector").to_pylist():
        by_length.setdefault(len(vector), []).append(vector)
    found = {}
    for length, rows in by_length.items():
        spread = np.cov(scaled(np.array(rows, dtype=np.float64)), rowvar=False, bias=True).reshape(length, length)
        found[length] = np.linalg.eigh(spread)[1][:, ::-1][:, :DIRECTIONS]
    return found


def _blocks(vectors: DataFrame, epsilon: float, block_rows: int) -> DataFrame:
    """Vectors in grid order, packed into blocks with the bounds of their projections.

    The length of a vector counts double as the first coordinate of its place, so
    that vectors of different lengths are always too far apart.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(principal_directions(vectors))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pa.compute.list_value_length(batch.column("vector")).to_numpy()
            for length in np.unique(lengths).tolist():
                rows = batch.filter(pa.array(lengths == length))
                values = pa.compute.list_flatten(rows.column("vector")).to_numpy().astype(np.float64)
                units = scaled(values.reshape(-1, length))
                axes = shared.value.get(length, np.eye(length)[:, :DIRECTIONS])
                places = np.zeros((len(units), DIRECTIONS + 1))
                places[:, 0], places[:, 1:1 + axes.shape[1]] = 2 * length, units @ axes
                cells = np.floor(places / epsilon).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([length] * len(units)), list_array(cells.ravel(), [DIRECTIONS + 1] * len(units), pa.int32()),
                     rows.column("node"), rows.column("copies"), pa.array([u.tobytes() for u in units]),
                     pa.array([p.tobytes() for p in places])], names=["length", "cell", "node", "copies", "unit", "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                places = b"".join(block["places"])
                bounds = np.frombuffer(places).reshape(-1, DIRECTIONS + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([value]) for value in (
                        block["block"], bounds.min(axis=0), bounds.max(axis=0), np.array(block["nodes"]).tobytes(),
                        np.array(block["copies"]).tobytes(), places, b"".join(block["units"]))],
                    names=["block", "low", "high", "nodes", "copies", "places", "units"])

    placed = number_rows(map_arrow(vectors, place, "length long, cell array<int>, node long, copies long, unit binary, place binary"),
                         ["cell", "node"], "length")
    # a few lengths at most have many vectors; the upper bits keep their blocks apart
    block = F.shiftleft("length", 40) + F.expr(f"pos div {block_rows}")
    grouped = placed.groupBy(block.alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("pos", "node", "copies", "unit", "place"))).alias("v")).select(
        "block", F.col("v.node").alias("nodes"), F.col("v.copies").alias("copies"), F.col("v.unit").alias("units"),
        F.col("v.place").alias("places"))
    return stored(map_arrow(grouped, pack, "block long, low array<double>, high array<double>, nodes binary, copies binary, "
                                           "places binary, units binary"), "grid-blocks")


def _apart(low_a: np.ndarray, high_a: np.ndarray, low_b: np.ndarray, high_b: np.ndarray) -> np.ndarray:
    """Least squared distance between the points of two boxes."""
    gap = np.maximum(0, np.maximum(low_a - high_b, low_b - high_a))
    return (gap * gap).sum(axis=-1)


def _near_blocks(blocks: DataFrame, reach: float, top_intervals: int) -> DataFrame:
    """Pairs (a, b) of blocks, a <= b, whose boxes are within reach of each other."""
    dims = range(DIRECTIONS + 1)
    level = blocks.select("block", F.col("block").alias("up"), *(F.col("low")[k].alias(f"low{k}") for k in dims),
                          *(F.col("high")[k].alias(f"high{k}") for k in dims))
    levels = [stored(level, "grid-intervals")]
    while levels[-1].count() > top_intervals:
        up = F.expr(f"up div {_CHILDREN}")
        levels[-1] = levels[-1].withColumn("parent", up)
        levels.append(stored(levels[-1].groupBy(F.col("parent").alias("up")).agg(
            *(F.min(f"low{k}").alias(f"low{k}") for k in dims), *(F.max(f"high{k}").alias(f"high{k}") for k in dims)), "grid-intervals"))

    top = levels[-1].toPandas().sort_values("up")
    low, high = (top[[f"{end}{k}" for k in dims]].to_numpy() for end in ("low", "high"))
    ids, pairs = top["up"].tolist(), []
    for i, a in enumerate(ids):
        near = np.flatnonzero(_apart(low[i], high[i], low[i:], high[i:]) <= reach * reach)
        pairs += [(a, ids[i + j]) for j in near.tolist()]
    found = blocks.sparkSession.createDataFrame(pairs, "a long, b long")

    for level in reversed(levels[:-1]):
        def child(end: str, level: DataFrame = level) -> DataFrame:
            return level.select(F.col("parent").alias(end), F.struct("*").alias(f"box_{end}"))
        gaps = [F.greatest(F.lit(0.0), F.col(f"box_a.low{k}") - F.col(f"box_b.high{k}"),
                           F.col(f"box_b.low{k}") - F.col(f"box_a.high{k}")) for k in dims]
        found = found.join(child("a"), "a").join(child("b"), "b").where(
            (F.col("box_a.up") <= F.col("box_b.up")) & (sum(gap * gap for gap in gaps) <= reach * reach))
        found = stored(found.select(F.col("box_a.up").alias("a"), F.col("box_b.up").alias("b")), "grid-pairs")
    return found


def _decoded(nodes: bytes, copies: bytes, places: bytes, units: bytes) -> tuple[np.ndarray, ...]:
    nodes = np.frombuffer(nodes, dtype=np.int64)
    return (nodes, np.frombuffer(copies, dtype=np.int64), np.frombuffer(places).reshape(len(nodes), -1),
            np.frombuffer(units).reshape(len(nodes), -1))


class _Links:
    """Link counts of some vectors, and the group that each of them is connected to."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights, self.counts, self.group = weights, np.zeros(len(weights), dtype=np.int64), np.arange(len(weights))

    def add(self, linked: np.ndarray, first: int, second: int) -> None:
        """Count a matrix of links between the vectors from ``first`` and those from ``second`` on."""
        a, b = slice(first, first + linked.shape[0]), slice(second, second + linked.shape[1])
        self.counts[a] += linked @ self.weights[b]
        if first != second:
            self.counts[b] += self.weights[a] @ linked
        i, j = np.nonzero(linked)
        i, j = i + first, j + second
        while len(i):
            x, y = self.group[i], self.group[j]
            open_ = x != y
            i, j, x, y = i[open_], j[open_], x[open_], y[open_]
            np.minimum.at(self.group, np.maximum(x, y), np.minimum(x, y))
            while (self.group != self.group[self.group]).any():
                self.group = self.group[self.group]


def join_blocks(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...] | None, cosine: float, reach: float) -> tuple[np.ndarray, ...]:
    """Links between two blocks, or within one: node, number of links, a node of the same group."""
    if b is None:
        nodes, weights, places, units = a
    else:
        nodes, weights, places, units = (np.concatenate(pair) for pair in zip(a, b, strict=True))
    links, split = _Links(weights), len(a[0])
    todo = [(0, split, 0, split)] if b is None else [(0, split, split, len(nodes))]
    while todo:
        i, j, k, m = todo.pop()
        if _apart(places[i:j].min(axis=0), places[i:j].max(axis=0), places[k:m].min(axis=0), places[k:m].max(axis=0)) > reach * reach:
            continue
        if max(j - i, m - k) <= LEAF_ROWS:
            linked = units[i:j] @ units[k:m].T >= cosine
            if i == k:
                np.fill_diagonal(linked, False)
            if linked.any():
                links.add(linked, i, k)
        elif i == k:
            middle = (i + j) // 2
            todo += [(i, middle, i, middle), (i, middle, middle, j), (middle, j, middle, j)]
        elif j - i >= m - k:
            todo += [(i, (i + j) // 2, k, m), ((i + j) // 2, j, k, m)]
        else:
            todo += [(i, j, k, (k + m) // 2), (i, j, (k + m) // 2, m)]
    found = np.flatnonzero(links.counts)
    return nodes[found], links.counts[found], nodes[links.group[found]]


def near_vectors(table: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = MIN_COSINE,
                 block_rows: int = BLOCK_ROWS, top_intervals: int = TOP_INTERVALS) -> DataFrame:
    """Group vectors that are linked by a cosine of at least ``cosine`` (0 to 1, not 1 itself).

    Returns one row per input row: id, n_links (other rows linked directly),
    component_id (the smallest id reachable over links) and kept (id is
    component_id). Vectors that are null, empty or zero, or that hold null or
    non-finite values, link with nothing and are kept; vectors of different lengths
    don't link. Repeated rows are linked copies. A row without an id counts as a
    link, but is never kept. Other columns are not read.
    """
    epsilon = float(np.sqrt(2 - 2 * cosine))
    reach = epsilon * (1 + 1e-9) + 1e-12  # rounding must not skip a pair
    kind = table.schema[id_col].dataType.simpleString()
    vector = table.schema[vector_col].dataType.simpleString()

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_keyed(batch.column("vector")), type=pa.binary())],
                                             names=["id", "vector", "key"])

    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    rows = stored(map_arrow(rows, keyed, f"id {kind}, vector {vector}, key binary"), "vectors")
    classes = rows.where("key is not null").groupBy("key").agg(
        F.min("id").alias("least"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "vector-classes")

    blocks = _blocks(classes.select("node", "copies", "vector"), epsilon, block_rows)
    body = F.struct("nodes", "copies", "places", "units")
    pairs = _near_blocks(blocks, reach, top_intervals).join(blocks.select(F.col("block").alias("a"), body.alias("left")), "a").join(
        blocks.select(F.col("block").alias("b"), body.alias("right")), "b")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                a, b = (_decoded(**batch.column(side)[k].as_py()) for side in ("left", "right"))
                same = batch.column("a")[k] == batch.column("b")[k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column) for column in join_blocks(a, None if same else b, cosine, reach)], names=["node", "n", "other"])

    links = stored(map_arrow(pairs.select("a", "b", "left", "right"), join, "node long, n long, other long"), "vector-links")
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counted = classes.select("key", "node", "least", "copies").join(links.groupBy("node").agg(F.sum("n").alias("n")), "node", "left").join(
        roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = counted.groupBy("root").agg(F.min("least").alias("component_id"))
    counted = counted.join(groups, "root").select(
        "key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    unlinked = rows.where("key is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    found = rows.where("key is not null").join(counted, "key").select("id", "n_links", "component_id").unionByName(unlinked)
    return found.withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)))
