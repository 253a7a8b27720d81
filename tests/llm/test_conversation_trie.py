"""The trie of conversations against a plain one built from whole turn lists.

The chat turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tillroll.llm import conversation_trie as trie_module
from tillroll.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(rows, silent=()):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()} | {c: () for c in silent if c not in turns}
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        ends[path].append(str(conv_id))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    children, saved, leaves = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].split()) if node else 0
            leaves[node[:depth]] += not children[node]
    return sorted(
        (ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node], leaves[node],
         saved[node], hashlib.sha256(",".join(ends[node]).encode()).hexdigest())
        for node, ids in members.items()
    )


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    result = []
    for conv_id in range(5, 120):
        for turn in range(draw.randint(1, 9)):
            result.append((conv_id, turn, draw.choice(["user", "assistant"]), draw.choice(["hi", "tell me more", ""])))
    copied = [(turn, "user", f"line {turn}") for turn in range(40)]
    result += [(conv_id, *turn) for conv_id in range(200, 240) for turn in copied]
    result += [(300, None, None, None), (300, None, "user", "first"), (300, 2, "user", "x"), (300, 2, "user", "x")]
    result += [(None, 1, "user", "nobody's"), (-7, 3, "user", "word " * 20_000)]
    return result


@pytest.mark.parametrize("slice_turns,counters", [(4096, 16), (3, 16), (4096, 0)])
def test_agrees_with_a_plain_trie(spark, rows, monkeypatch, slice_turns, counters):
    monkeypatch.setattr(trie_module, "SLICE_TURNS", slice_turns)
    monkeypatch.setattr(trie_module, "COUNTERS_PER_PREFIX", counters)
    silent = [1, 2, 200]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS depth", "2 AS key", "true AS shared")
    found = conversation_trie(table, spark.createDataFrame([(i,) for i in silent], "conv_id long"))
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == plain_trie(rows, silent)


def test_crowded_sketch_only_costs_a_shuffle(spark, rows, monkeypatch):
    monkeypatch.setattr(trie_module, "MOST_COUNTERS", 64)
    monkeypatch.setattr(trie_module, "_PART", 64)
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == plain_trie(rows)


def test_without_conversations_there_is_no_node(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
