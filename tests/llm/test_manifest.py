"""The Merkle manifest against a tree built row by row."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from revmetrics.llm.dataset_manifest import address, fold_proof, manifest_proofs, row_digest, tree_size


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def grown(leaves):
    """The root over some nodes, and the siblings of each of them, left to right and level by level."""
    proofs, members = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(k, min(k + 3, len(leaves))) for k in range(0, len(leaves), 3)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    proofs[leaf] += [leaves[j] for j in run if j != i]
        leaves = [digest(*(leaves[i] for i in run)) for run in runs]
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
    return leaves[0], ["".join(proof) for proof in proofs]


def encoded(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_proofs_equal_a_tree_built_row_by_row(spark, levels):
    # invented rows: one large source, small ones, a null source, null values and a clashing column
    rows = [(i, "big", f"text é {i}\n" * (i % 3)) for i in range(60)]
    rows += [(100 + i, f"s{i % 4}", None if i == 5 else "") for i in range(9)] + [(200, None, "x"), (201, None, None), (202, "字", "y")]
    docs = spark.createDataFrame([(*row, "no") for row in rows[::-1]], "doc_id long, source string, text string, proof string")
    claim = row_digest("doc_id", "source", "text") if levels == 1 else row_digest("doc_id")
    found = manifest_proofs(docs.repartition(5), ["doc_id", "source", "text"], claim=claim, levels=levels)
    found = found.withColumns({"folded": fold_proof("leaf", "proof"), "claimed": fold_proof("claim", "proof")})

    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        ids = sorted(row for row in rows if row[1] == source)
        leaves = [digest(*map(encoded, row)) for row in ids]
        trees[source] = grown(leaves) + ([row[0] for row in ids], leaves)
    root, upper = grown([trees[source][0] for source in sources])
    expected = {doc_id: (leaf, trees[source][0], root, proof + above)
                for source, above in zip(sources, upper, strict=True)
                for doc_id, leaf, proof in zip(trees[source][2], trees[source][3], trees[source][1], strict=True)}
    got = found.collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.leaf.hex(), r.group_root, r.root, "".join(p.left + p.right for p in r.proof)) == expected[r.id]
        assert r.folded == root
        assert (r.claimed == root) == (levels == 1)


def test_manifest_of_no_rows_and_of_one(spark):
    docs = spark.createDataFrame([(None, None, None)], "doc_id long, source string, text string")
    assert manifest_proofs(docs.limit(0), ["doc_id", "text"]).count() == 0
    row = manifest_proofs(docs, ["doc_id", "text"]).first()
    assert row.id is None and row.root == row.group_root == row.leaf.hex() == digest("--") and row.proof == []


def test_repeated_rows_each_have_a_place(spark):
    docs = spark.createDataFrame([(1, "s", "a")] * 5 + [(1, "s", "b")], "doc_id long, source string, text string")
    found = manifest_proofs(docs, ["text"]).withColumn("folded", fold_proof("leaf", "proof")).collect()
    assert len(found) == 6 and all(r.folded == r.root for r in found)


@pytest.mark.parametrize("height", range(7))
def test_layout_keeps_subtrees_together(height):
    levels = [address(level, np.arange(3 ** level), height) for level in range(height + 1)]
    assert sorted(np.concatenate(levels)) == list(range(tree_size(height)))
    if height == 3:  # upper half: the root and its children, then the subtrees of its grandchildren
        assert sorted(np.concatenate(levels[:2])) == [0, 1, 2, 3] and levels[2][1] == 8 and list(levels[3][3:6]) == [9, 10, 11]
