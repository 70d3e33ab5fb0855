"""The conversation trie against brute force, on short conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from playlens.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string"


def made_up_turns() -> list[tuple]:
    """Odd rows: null turns, roles and texts, repeated rows, copies of whole conversations, one long one."""
    pick = random.Random(2)
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", pick.choice(["hi", "ok", "é", ""]), "own", None)
            for c in range(60) for t in range(pick.randrange(1, 6))]
    rows += [(c, t, "user", "the same", None, None) for c in range(100, 140) for t in range(3)]
    rows += [(200, t, "user", str(t), None, None) for t in range(300)]
    return rows + [(3, None, None, None, None, None), (4, 0, "user", None, None, None), rows[0], (None, 0, "user", "lost", None, None)]


# Branches: some take turns from others, from themselves, from an unknown conversation, or more than there are.
BRANCHES = [(c, c - c % 7, c % 5) for c in range(0, 60, 2)] + [(101, 999, 2), (102, 200, 50), (103, 0, 40), (200, 100, 1)]


def brute_force(rows: list[tuple], branches: list[tuple]) -> set[tuple]:
    stored = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            stored[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [t[2:] for t in sorted(turns)] for conv, turns in stored.items()}
    taken = {conv: (base, head) for conv, base, head in branches}
    members = defaultdict(list)
    for conv, turns in own.items():
        base, head = taken.get(conv, (conv, 0))
        whole = tuple(own.get(base, [])[:head] + turns[head:])
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append((conv, len(whole)))
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, held in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(held) - 1) * len(node[-1][1].encode()) if node else 0
    return {(min(held)[0], len(node), min(members[node[:-1]])[0] if node else None, len(held), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(str(c) for c, size in sorted(held) if size == len(node)).encode()).hexdigest())
            for node, held in members.items()}


@pytest.mark.parametrize("branches", [None, BRANCHES])
def test_trie_equals_brute_force(spark, branches, monkeypatch):
    monkeypatch.setattr(conversation_trie, "PACK_CHARS", 20)
    turns = spark.createDataFrame(made_up_turns(), SCHEMA).repartition(4)
    given = branches and spark.createDataFrame(branches, "conv_id long, base_id long, head_turns int")
    found = [tuple(r) for r in conversation_trie.prefix_trie(turns, given).collect()]
    want = brute_force(made_up_turns(), branches or [])
    assert len(found) == len(want) and set(found) == want


def test_colliding_fingerprints_are_drawn_again(spark, monkeypatch):
    honest = conversation_trie.turn_map
    monkeypatch.setattr(conversation_trie, "turn_map", lambda ref, seed: honest(ref, seed) if seed else (1, 1))
    turns = spark.createDataFrame(made_up_turns(), SCHEMA)
    assert {tuple(r) for r in conversation_trie.prefix_trie(turns).collect()} == brute_force(made_up_turns(), [])


def test_empty_table_has_no_nodes(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
