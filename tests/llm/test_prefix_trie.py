"""The prefix trie against one built in memory; all conversations are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from shopsignals.llm import prefix_trie as trie

KIND = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def expected(conversations):
    """Every node's row, from a dictionary of all openings."""
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations:
        path = tuple((r or "", t or "") for r, t in turns or [])
        ends[path].append(conv_id)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv_id)
            if d:
                below[path[:d - 1]].add(path[:d])
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in below[path]) or 1
        words = len(path[-1][1].split()) if path else 0
        saved[path] = (len(members[path]) - 1) * words + sum(saved[c] for c in below[path])
    return sorted(
        (min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(below[path]), leaves[path],
         saved[path], hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest())
        for path, ids in members.items())


def made_up(seed, n):
    """Conversations of few different turns, a third of them equal, some empty, some with nulls."""
    rng = random.Random(seed)
    turns = [("user", "hello there"), ("user", None), ("assistant", "how  can I\thelp"), (None, "user"), ("", "x")]
    hot = [turns[0], turns[2]] * 3
    return [(k * 7 - 50, None if k % 17 == 5 else hot if k % 3 == 0 else
             hot[:rng.randrange(6)] + [rng.choice(turns) for _ in range(rng.randrange(6))]) for k in range(n)]


@pytest.mark.parametrize("shards", [1, 2, 7])
def test_every_node_equals_a_trie_in_memory(spark, shards, monkeypatch):
    monkeypatch.setattr(trie, "_IDS_AT_ONCE", 3)
    rows = made_up(shards, 400)
    found = trie.prefix_trie(spark.createDataFrame([(*r, "clash") for r in rows], KIND), shards)
    assert found.columns == trie.NODE_COLUMNS
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_equal_conversations_alone_are_split_between_shards(spark):
    rows = [(k, [("user", "a b"), ("assistant", "c")]) for k in range(300)]
    table = spark.createDataFrame([(*r, None) for r in rows], KIND)
    assert len(trie._splitters(trie._paths(table), 5)) == 4
    assert sorted(map(tuple, trie.prefix_trie(table, 5).collect())) == expected(rows)


def test_no_conversations_have_no_nodes(spark):
    assert trie.prefix_trie(spark.createDataFrame([], KIND), 3).count() == 0


def test_turns_are_ordered_with_unnumbered_ones_first(spark):
    log = spark.createDataFrame(
        [(1, 2, "user", "b"), (1, None, "user", None), (1, 0, None, "a"), (1, 0, "x", "a"), (1, 0, "x", "a")],
        "conv_id long, turn long, role string, text string")
    turns = trie.gather_turns(log).first().turns
    assert [(t.role, t.text) for t in turns] == [("user", ""), ("", "a"), ("x", "a"), ("x", "a"), ("user", "b")]
