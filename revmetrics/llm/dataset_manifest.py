"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows of one group (a source) form a tree in the order of their ids: every three
consecutive nodes become the digest of their digests, until one is left. The
groups' roots form the top tree in the same way. A row's proof holds the
siblings on its way to the root, so one row can be checked against the root
without any other row.

A tree is stored in pages, one aligned subtree of ``LEVELS`` levels each, and the
roots of its pages are the leaves of the next tier of pages. In a page, the nodes
lie in van Emde Boas order: the tree is cut at half its height, the upper part
comes first, then every lower part, each laid out in the same way. Whatever the
size of a cache line or a disk block, a walk to the root touches few of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmetrics.llm.rows import map_arrow, stored
from revmetrics.operators.ordering import number_rows

FANOUT = 3
# Levels of one page below its root: 729 leaves, so that a batch of pages stays small.
LEVELS = 6
_DIGEST = 32
_PROOF = "array<struct<left: string, right: string>>"
_ARROW_PROOF = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def tree_size(height: int) -> int:
    """Nodes of a complete tree with ``height`` levels below its root."""
    return (FANOUT ** (height + 1) - 1) // (FANOUT - 1)


def address(level: int, index: np.ndarray, height: int) -> np.ndarray:
    """Place of the nodes ``index`` of one level in the van Emde Boas order of a complete tree."""
    if height == 0:
        return np.zeros_like(index)
    top = (height - 1) // 2
    if level <= top:
        return address(level, index, top)
    level, below = level - top - 1, height - top - 1
    subtree, index = np.divmod(index, FANOUT ** level)
    return tree_size(top) + subtree * tree_size(below) + address(level, index, below)


@cache
def _layout(height: int) -> list[np.ndarray]:
    return [address(level, np.arange(FANOUT ** level), height) for level in range(height + 1)]


def _height(size: int, levels: int) -> int:
    height = 0
    while height < levels and FANOUT ** height < size:
        height += 1
    return height


def fill_page(leaves: Sequence[bytes], height: int) -> bytes:
    """The nodes over some leaves, laid out as one page; its first digest is the root."""
    nodes = np.zeros((tree_size(height), _DIGEST), dtype=np.uint8)
    for level in range(height, -1, -1):
        joined = b"".join(leaves)
        nodes[_layout(height)[level][:len(leaves)]] = np.frombuffer(joined, dtype=np.uint8).reshape(-1, _DIGEST)
        text, run = joined.hex().encode(), 2 * _DIGEST * FANOUT
        leaves = [sha256(text[k:k + run]).digest() for k in range(0, len(text), run)]
    return nodes.tobytes()


def page_paths(page: bytes, height: int, n_leaves: int, above: tuple) -> list[tuple]:
    """For every leaf of a page, the siblings left and right of its way up, then ``above``."""
    nodes = np.frombuffer(page, dtype=np.uint8).reshape(-1, _DIGEST)
    counts = [-(-n_leaves // FANOUT ** up) for up in range(height, -1, -1)]
    paths, one = [above], 2 * _DIGEST
    for level in range(1, height + 1):
        text = nodes[_layout(height)[level][:counts[level]]].tobytes().hex()
        runs = [text[k:k + FANOUT * one] for k in range(0, len(text), FANOUT * one)]
        paths = [({"left": run[:k], "right": run[k + one:]}, *path)
                 for run, path in zip(runs, paths, strict=True) for k in range(0, len(run), one)]
    return paths


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values, as bytes.

    A null counts as ``-``, any other value as its length in bytes, ``:`` and
    its text, so no two different rows share one encoding.
    """
    def encoded(column: Column | str) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.unhex(F.sha2(F.concat(*map(encoded, columns)), 256))


def fold_proof(leaf: Column | str, proof: Column | str) -> Column:
    """The root (lowercase hex) that a leaf digest and the siblings of its proof lead to."""
    start = F.lower(F.hex(leaf))
    return F.aggregate(proof, start, lambda digest, at: F.sha2(F.concat(at["left"], digest, at["right"]), 256))


def _pages(nodes: DataFrame, levels: int) -> DataFrame:
    """Group nodes (tree, pos, size, digest, row) into pages: one row for each aligned subtree."""
    grouped = nodes.groupBy("tree", F.expr(f"pos div {FANOUT ** levels}").alias("page"), "size").agg(
        F.sort_array(F.collect_list(F.struct("pos", "digest", "row"))).alias("leaves"))
    grouped = grouped.select("tree", "page", "size", F.col("leaves.row").alias("rows"),
                             F.col("leaves.digest").alias("leaves"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [fill_page(leaves, _height(size, levels)) for leaves, size in
                     zip(batch.column("leaves").to_pylist(), batch.column("size").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(pages, type=pa.binary()),
                 pa.array([page[:_DIGEST] for page in pages], type=pa.binary())],
                names=["tree", "page", "size", "rows", "nodes", "digest"])

    kind = grouped.schema["rows"].dataType.simpleString()
    schema = f"tree string, page long, size long, rows {kind}, nodes binary, digest binary"
    return stored(map_arrow(grouped, work, schema), "manifest-pages")


def _grown(leaves: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """All tiers of pages over the leaves, and the root of every tree."""
    width = FANOUT ** levels
    tiers = [_pages(number_rows(leaves, ["id", "digest"], "tree"), levels)]
    while (tiers[-1].agg(F.max("size")).first()[0] or 0) > width:
        tiers.append(_pages(tiers[-1].where(F.col("size") > width).select(
            "tree", F.col("page").alias("pos"), F.expr(f"(size + {width - 1}) div {width}").alias("size"), "digest",
            F.struct("tree", "page").alias("row")), levels))
    roots = [tier.where(F.col("size") <= width).select("tree", "digest") for tier in tiers]
    return tiers, reduce(DataFrame.unionByName, roots)


def _with_paths(tiers: list[DataFrame], roots: DataFrame, levels: int) -> DataFrame:
    """Every leaf's row and digest with its tree's root and its proof.

    ``roots`` (tree, root, proof) tells how the proofs go on above the trees.
    """
    width = FANOUT ** levels

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, pages = batch.column("size").to_pylist(), batch.column("nodes").to_pylist()
            for k, (size, page, upper) in enumerate(zip(sizes, pages, batch.column("proof").to_pylist(), strict=True)):
                rows, height = batch.column("rows")[k].values, _height(size, levels)
                leaves = np.frombuffer(page, dtype=np.uint8).reshape(-1, _DIGEST)[_layout(height)[height][:len(rows)]]
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array([batch.column("root")[k].as_py()] * len(rows), type=pa.string()),
                     pa.array([leaf.tobytes() for leaf in leaves], type=pa.binary()),
                     pa.array(page_paths(page, height, len(rows), tuple(upper)), type=_ARROW_PROOF)],
                    names=["row", "root", "digest", "proof"])

    # the last page of a tree goes on with the tree's own path, every other page with that of its parent
    upper = roots.select("tree", F.lit(0).cast("long").alias("page"), F.lit(True).alias("last"), "proof")
    found = None
    for tier in reversed(tiers):
        if found is not None:
            upper = upper.where("last").unionByName(found.select("row.*", F.lit(False).alias("last"), "proof"))
        pages = tier.withColumn("last", F.col("size") <= width).join(upper, ["tree", "page", "last"]).join(
            roots.select("tree", "root"), "tree")
        kind = tier.schema["rows"].dataType.elementType.simpleString()
        found = map_arrow(pages.select("root", "size", "rows", "nodes", "proof"), work,
                          f"row {kind}, root string, digest binary, proof {_PROOF}")
    return found


def manifest_proofs(docs: DataFrame, columns: Sequence[str], *, id_col: str = "doc_id", group_col: str = "source",
                    claim: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """The Merkle tree over a table and the proof of each of its rows.

    ``columns`` are the values that a row's digest covers. ``claim`` may name a
    digest made from another copy of the row (see ``row_digest``); it comes back
    beside the proof, for ``fold_proof`` to check. Returns one row per input row:
    id, leaf, claim (bytes), group_root, root (lowercase hex) and proof, an array
    of the siblings left and right of the path, from the leaf up.

    A null group is a group of its own and comes first; groups are ordered by
    their UTF-8 bytes, rows by id (null first). Repeated ids are ordered by their
    digests. A lone leaf is its tree's root. An empty table gives no rows. Other
    columns are not read.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    claimed = F.lit(None).cast("binary") if claim is None else claim
    leaves = docs.select(group.alias("tree"), F.col(id_col).alias("id"), row_digest(*columns).alias("digest"),
                         claimed.alias("claim"))
    leaves = leaves.select("tree", "id", "digest", F.struct("id", "claim").alias("row"))
    tiers, group_roots = _grown(leaves, levels)

    tops = group_roots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest",
                              F.struct("tree").alias("row"))
    top_tiers, top = _grown(tops, levels)
    root = top.first()
    root = root.digest.hex() if root else None
    start = top.select("tree", F.lit(root).cast("string").alias("root"), F.array().cast(_PROOF).alias("proof"))
    group_paths = _with_paths(top_tiers, start, levels).select(
        "row.tree", F.lower(F.hex("digest")).alias("root"), "proof")
    return _with_paths(tiers, stored(group_paths, "group-paths"), levels).select(
        "row.id", F.col("digest").alias("leaf"), "row.claim", F.col("root").alias("group_root"),
        F.lit(root).cast("string").alias("root"), "proof")
