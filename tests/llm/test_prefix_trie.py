"""The prefix trie against a trie of nested dictionaries. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from ticketlens.llm import prefix_trie


def plain_nodes(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    rows = []
    for path, convs in members.items():
        children = [p for p in members if len(p) == len(path) + 1 and p[:len(path)] == path]
        below = [p for p in members if p[:len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode().split()) for p in below if p)
        rows.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children), len(leaves),
                     saved, hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()))
    return sorted(rows, key=repr)


def found(spark, conversations, extra=(), shuffled=random.Random(1)):
    rows = [(c, i, role or None, text or None, 5) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows = [*rows, *extra]
    shuffled.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(r) for r in prefix_trie.prefix_nodes(turns, everyone).collect()), key=repr)


def made_up(rng, count, longest):
    texts = ["hello there", "", "Ü  ö\n字", "one two three four", "hello  there"]
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choices(texts, [9, 1, 1, 1, 1])[0])
    return {rng.randrange(10 ** 6): [turn() for _ in range(rng.randrange(longest))] for _ in range(count)}


def test_nodes_match_a_plain_trie(spark, monkeypatch):
    rng = random.Random(6)
    conversations = made_up(rng, 70, 6)
    long = [("user", f"turn {i}") for i in range(35)]
    conversations |= {-5: long, 2000001: long[:20] + [("user", "other")] * 9, 2000002: long[:16], 2000003: long[:17], 2000004: long}
    assert found(spark, conversations) == plain_nodes(conversations)
    monkeypatch.setattr(prefix_trie, "RUN_IDS", 50)
    assert found(spark, conversations) == plain_nodes(conversations)


def test_turns_without_number_come_first(spark):
    got = found(spark, {1: [("user", "b")]}, [(1, None, "user", "a", 5), (None, 0, "user", "z", 5)])
    assert got == plain_nodes({1: [("user", "a"), ("user", "b")]})


def test_conversations_without_turns(spark):
    assert found(spark, {}) == []
    assert found(spark, {4: [], 3: []}) == plain_nodes({4: [], 3: []})
