"""The trie of conversations equals one built turn by turn. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from atelier.llm.conversation_trie import Slots, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, top string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def frame(spark, rows):
    return spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)


def brute(rows, without_turns=()):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id in [*turns, *without_turns]:
        path = tuple(t[2:] for t in sorted(turns.get(conv_id, [])))
        ends[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv_id)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    found = {}
    for path in sorted(members, key=len, reverse=True):
        saved = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        leaves = 0 if children[path] else 1
        for child in children[path]:
            leaves, saved = leaves + found[child][5], saved + found[child][6]
        ended = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        found[path] = (min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(children[path]), leaves, saved, ended)
    return sorted(found.values(), key=str)


def same(found, expected):
    assert sorted((tuple(r[c] for c in COLUMNS) for r in found.collect()), key=str) == expected


@pytest.fixture(scope="module")
def branching():
    rng = np.random.default_rng(8)
    rows = []
    for conv_id in range(-5, 300):
        text = ["Hello"] if rng.random() < 0.6 else [f"Hi {rng.integers(4)}"]
        text += [f"ä{rng.integers(2)}" for _ in range(rng.integers(0, 7))]
        rows += [(conv_id, 3 * i, "user" if i % 2 else "model", t) for i, t in enumerate(text)]
    same_again = [(conv_id, i, "user", "the same") for conv_id in range(400, 500) for i in range(3)]
    return rows + same_again + [(1000, i, "user", f"turn {i}") for i in range(700)]


@pytest.mark.parametrize("shard_turns", [1 << 18, 40, 1])
def test_equals_a_trie_built_turn_by_turn(spark, branching, shard_turns):
    same(conversation_trie(frame(spark, branching).repartition(7), shard_turns=shard_turns), brute(branching))


def test_odd_turns(spark):
    rows = [(1, None, None, "first"), (1, 1, "user", None), (2, None, "", "first"), (2, 5, "user", ""), (2, 5, "user", ""), (3, 2, "b", "x"), (3, 2, "a", "y" * 300000), (None, 1, "user", "nobody's")]
    names = spark.createDataFrame([(1,), (7,), (7,), (-8,), (None,)], "conv_id long")
    same(conversation_trie(frame(spark, rows), names), brute(rows, [7, -8]))


def test_without_turns(spark):
    assert conversation_trie(frame(spark, [])).count() == 0
    same(conversation_trie(frame(spark, []), spark.createDataFrame([(4,), (3,)], "conv_id long")), brute([], [3, 4]))


def test_slots_are_minimal_and_perfect():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    slots = Slots(keys[:4000])
    assert sorted(slots.find(keys[:4000])) == list(range(4000)) and (slots.find(keys[4000:]) == -1).all()
