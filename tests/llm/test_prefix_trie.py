import hashlib
import random

import pytest

from spendlens.llm import prefix_trie as module
from spendlens.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, last int"


def brute_force(talks: dict) -> set:
    """Nodes of the trie of conversations (id -> list of (role, text))."""
    members, children = {}, {}
    for own, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(own)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    rows, leaves, saved = set(), {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in below)
        ends = ",".join(str(m) for m in sorted(members[node]) if len(talks[m]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node], digest))
    return rows


def _rows(talks):
    return [(c, i, r, t, "x", 1) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]


# A sketch of a few cells takes many single openings for shared ones, which must not change the result.
@pytest.mark.parametrize("cells", [1 << 27, 16])
def test_nodes_equal_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(module, "CELLS", cells)
    random.seed(3)
    turns = [("user", "hi"), ("user", "héllo"), ("assistant", ""), ("", "hi"), ("u", "serhi")]
    talks = {i: random.choices(turns, k=random.choice([1, 2, 3, 5])) for i in range(-20, 150)}
    talks |= {9000: turns * 30, 9001: turns * 30 + turns[:1], 9002: turns * 25 + turns[1:] * 5}
    ids = spark.createDataFrame([(7000,), (7001,), (7001,), (0,), (None,)], "conv_id long")
    found = prefix_trie(spark.createDataFrame(_rows(talks), SCHEMA).repartition(7), ids)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_force(talks | {7000: [], 7001: []})


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, 2, "b", None), (1, None, None, "first"), (1, 2, "b", None), (1, 2, "a", "z"), (None, 1, "a", "lost")]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {tuple(r) for r in found} == brute_force({1: [("", "first"), ("a", "z"), ("b", ""), ("b", "")]})


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
