"""The prefix trie against one built conversation by conversation."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from revmetrics.llm.prefix_trie import CELLS, prefix_trie


def built(convs):
    """Nodes of some conversations, given as {id: [(role, text), ...]}."""
    members = {}
    for conv_id, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = {other for other in below if len(other) == len(node) + 1}
        leaves = [a for a in below if not any(b[:len(a)] == a and b != a for b in below)]
        saved = sum((len(members[a]) - 1) * len(a[-1][1]) for a in below if a)
        ends = ",".join(map(str, sorted(i for i in ids if len(convs[i]) == len(node))))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves), saved,
                     sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("cells", [CELLS, 40, 1])
def test_nodes_equal_a_trie_built_one_by_one(spark, cells):
    rng = random.Random(cells)
    # invented turns of few kinds, so that prefixes are often shared; one conversation is long, many are equal
    kinds = [("user", "a"), ("user", "é字"), ("", ""), ("assistant", "a"), ("assistant", "long text " * 9)]
    convs = {i * 7 % 1009: [kinds[int(rng.random() ** 2 * 5)] for _ in range(rng.randrange(5))] for i in range(150)}
    convs |= {2000 + i: kinds[:3] for i in range(60)} | {3000: kinds * 12, 3001: kinds * 12 + kinds[:1]}
    rows = [(c, None if k == 0 else k, role or None, text or None, 1)
            for c, turns in convs.items() for k, (role, text) in enumerate(turns)] + [(None, 0, "user", "no conversation", 1)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(6)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    found = prefix_trie(turns, ids, cells=cells)
    assert sorted(map(tuple, found.collect()), key=str) == built(convs)


def test_no_conversations_and_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie(empty).count() == 0
    ids = spark.createDataFrame([(5,), (3,), (5,)], "conv_id int")
    assert [tuple(r) for r in prefix_trie(empty, ids).collect()] == built({3: [], 5: []})
