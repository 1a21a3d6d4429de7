"""The trie of conversations against one built from dictionaries. All chat turns here are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

from ledgerlake.llm import prefix_trie
from ledgerlake.llm.prefix_trie import build_prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string"


def plain_trie(conversations):
    """{beginning: (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes)}"""
    members, children = defaultdict(list), defaultdict(int)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return {n: (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n]) for n, m in members.items()}


def check(spark, rows, silent=(), **options):
    turns = spark.createDataFrame([(*r, "x") for r in rows], TURNS)
    ids = spark.createDataFrame([(c,) for c in silent], "conv_id long") if silent else None
    nodes, ends = (x.collect() for x in build_prefix_trie(turns, ids, **options))
    conversations = {c: [] for c in silent}
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        conversations.setdefault(conv, []).append((role or "", text or ""))
    expected = plain_trie(conversations)
    assert sorted((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes) for r in nodes) == sorted(
        expected.values(), key=lambda x: x[:2])
    at = {r.node: (r.conv_id, r.depth) for r in nodes}
    assert sorted((r.conv_id, at[r.node]) for r in ends) == sorted((c, expected[tuple(t)][:2]) for c, t in conversations.items())


def made_turns(rng, conversations, longest):
    return [(c, t, rng.choice(["user", "bot"]), rng.choice(["hé", "yes", ""])) for c in range(conversations) for t in range(rng.randint(1, longest))]


def test_shared_beginnings(spark):
    check(spark, made_turns(random.Random(1), 150, 6), silent=(3, 900, 901))


def test_ranking_from_few_markers(spark):
    check(spark, made_turns(random.Random(2), 60, 5), markers=12)


def test_odd_turns(spark):
    check(spark, [(1, None, None, None), (1, 0, "a", "x"), (1, 0, "a", "x"), (2, None, "", ""), (2, 5, "a", "x"), (-7, 1, "a", "y" * 100_000)])


def test_most_turns_in_one_conversation(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", 16)
    check(spark, [(c, t, "a", f"t{t}") for c, n in ((1, 300), (2, 16), (3, 17), (4, 299)) for t in range(n)])


def test_no_conversations(spark):
    nodes, ends = build_prefix_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == ends.count() == 0
