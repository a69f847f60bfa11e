"""Prefix trees against a count of all prefixes. All turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from pollpulse.llm import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int, path string"


def expected(rows: list[tuple], more: list[int] = ()) -> set[tuple]:
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns[c])) for c in {*turns, *more} if c is not None}
    nodes = defaultdict(list)
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            nodes[path[:depth]].append(c)
    children = defaultdict(int)
    for node in nodes:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, members in nodes.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(members) - 1) * len(node[-1][1]) if node else 0
    return {(min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), children[node], leaves[node], saved[node],
             sha256(",".join(str(c) for c in sorted(members) if paths[c] == node).encode()).hexdigest()) for node, members in nodes.items()}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Shared openings, many copies, empty and repeated turns, one very long conversation and its near copy."""
    rng = random.Random(2)
    made = []
    for c in [*range(-3, 150), *range(2995, 3010)]:
        made += [(c, t, rng.choice(["user", None, ""]), rng.choice(["a", "bé", "", None, "𝄞x"])) for t in range(rng.randrange(1, 5))]
    for c in range(150, 200):
        made += [(c, 1, "user", "same"), (c, 2, "assistant", "answer")]
    made += [(c, t, "user", f"turn {t}" if t < 60 else f"{c}") for c in (500, 501) for t in range(70)]
    made += [(600, None, "user", "late"), (600, None, "user", "b"), (600, 0, "user", "c"), (600, 0, "user", "c"), (None, 1, "user", "none")]
    return [(*row, 1, "x") for row in made]


@pytest.mark.parametrize("turns", [50_000, 40])  # late turns in whole subtrees, and level by level
def test_tree_equals_count_of_all_prefixes(spark, rows, monkeypatch, turns):
    monkeypatch.setattr(conversation_tree, "SUBTREE_TURNS", turns)
    more = spark.createDataFrame([(7,), (7000,), (7000,), (None,)], "conv_id long")
    got = [tuple(r) for r in conversation_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(3), more).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(rows, [7, 7000])


def test_small_trees(spark):
    for rows, more in (([], []), ([], [5, 4]), ([(1, 1, None, None, 1, "x")], [])):
        frame = spark.createDataFrame(rows, SCHEMA)
        got = conversation_tree.prefix_tree(frame, spark.createDataFrame([(c,) for c in more], "conv_id long"))
        assert {tuple(r) for r in got.collect()} == expected(rows, more)
