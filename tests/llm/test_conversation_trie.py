"""The trie of conversation openings, against all prefixes counted in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from segmentry.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, open string"


def expected_nodes(conversations: dict[int, tuple]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    rows = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(convs), len(node), parent, len(convs), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up_turns(seed: int) -> list[tuple]:
    """Short chats that often open alike, one of them very often, and a long one (made up for the test)."""
    rng = np.random.default_rng(seed)
    texts = ["", "hi", "hé", "ok", None]
    rows = [(900, i, "user", "again", "x") for i in range(150)] + [(901, i, "user", "again", "x") for i in range(140)]
    for conv_id in range(200):
        n = 3 if conv_id % 3 == 0 else int(rng.integers(1, 6))
        for turn in range(n):
            text = "same" if conv_id % 3 == 0 else texts[rng.integers(0, 5)]
            rows.append((conv_id * 7 % 200, turn or None, ["user", None][turn % 2], text, "x"))
    return [rows[i] for i in rng.permutation(len(rows))]


@pytest.mark.parametrize("shard", [1, 2, 7, 2048])
def test_nodes_equal_all_prefixes(spark, monkeypatch, shard):
    monkeypatch.setattr(conversation_trie, "SHARD_CONVERSATIONS", shard)
    rows = made_up_turns(shard)
    turns = defaultdict(list)
    for conv_id, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] or 0)):
        turns[conv_id].append((role or "", text or ""))
    got = conversation_trie.opening_nodes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == expected_nodes({c: tuple(t) for c, t in turns.items()})


def test_conversations_without_turns_end_at_the_root(spark):
    lists = spark.createDataFrame([(5, []), (3, [])], "conv_id long, turns array<struct<digest: binary, n_bytes: long>>")
    (root,) = conversation_trie.conversation_nodes(lists).collect()
    assert tuple(root) == (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,5").hexdigest())


def test_empty_table_has_no_nodes(spark):
    assert conversation_trie.opening_nodes(spark.createDataFrame([], SCHEMA)).collect() == []
