"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from revmetrics.llm.grid_order_join import near_vectors


def compared(rows, cosine):
    """n_links and component of every row, by comparing all pairs."""
    n = len(rows)
    usable = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and np.any(v) for _, v in rows]
    root, links = list(range(n)), [0] * n
    for i in range(n):
        for j in range(i):
            if usable[i] and usable[j] and len(rows[i][1]) == len(rows[j][1]):
                a, b = (np.array(rows[k][1], dtype=np.float32).astype(float) for k in (i, j))
                if a @ b / np.sqrt(a @ a) / np.sqrt(b @ b) >= cosine:
                    links[i], links[j] = links[i] + 1, links[j] + 1
                    root = [root[j] if r == root[i] else r for r in root]
    least = [min(rows[k][0] for k in range(n) if root[k] == root[i]) for i in range(n)]
    return sorted((rows[i][0], links[i], least[i], rows[i][0] == least[i]) for i in range(n))


@pytest.mark.parametrize(("block_rows", "top", "cosine"), [(4096, 1000, 0.95), (16, 4, 0.95), (16, 1000, 0.5)])
def test_links_equal_all_pairs(spark, block_rows, top, cosine):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 12))
    # invented vectors: noisy copies of a few centres, exact copies, a chain, and values that can't be compared
    vectors = [list(map(float, centres[k % 40 if k % 3 else 0] + rng.normal(size=12) * rng.choice([0.05, 0.3]))) for k in range(220)]
    vectors += [vectors[3]] * 20 + [[2 * x for x in vectors[4]]] + [[math.cos(t / 5), math.sin(t / 5), 0.0] for t in range(10)]
    vectors += [None, [], [0.0] * 12, [1.0, None], [1.0, float("nan")], [float("inf")] * 12, [1.0], [2.0], [-1.0]]
    rows = [(int(i), v) for i, v in zip(rng.permutation(len(vectors)), vectors, strict=True)]
    table = spark.createDataFrame([(*row, "x", 7) for row in rows], "vec_id long, embedding array<float>, node string, n int")
    found = near_vectors(table.repartition(5), cosine=cosine, block_rows=block_rows, top_intervals=top)
    assert sorted(map(tuple, found.collect())) == compared(rows, cosine)


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
    only = spark.createDataFrame([(4, None)], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in near_vectors(only).collect()] == [(4, 0, 4, True)]
