"""The trie of conversations against a dictionary of all prefixes.  All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tillgate.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int, block int, a string"


def by_dictionary(conversations: dict[int, tuple]) -> set[tuple]:
    members = defaultdict(list)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(i)
    below = {p: [q for q in members if q[:len(p)] == p] for p in members}
    out = set()
    for p, ids in members.items():
        leaves = [q for q in below[p] if not any(len(r) == len(q) + 1 for r in below[q])]
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below[p] if q)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(p))
        out.add((min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids), sum(len(q) == len(p) + 1 for q in below[p]),
                 len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_trie_equals_all_prefixes(spark):
    rnd = random.Random(4)
    opening = [("system", "Be kind."), ("user", "Why?")]
    long = [(rnd.choice(["user", "assistant"]), rnd.choice(["yes", "nö", ""])) for _ in range(45)]
    conversations = {}
    for i in range(-3, 160):
        tail = [(rnd.choice(["user", ""]), rnd.choice("ab")) for _ in range(rnd.choice((0, 1, 2, 9)))]
        conversations[i * 300] = tuple((opening[:rnd.randint(0, 2)] + long[:rnd.choice((0, 7, 8, 9, 16, 45))] + tail)[:rnd.choice((8, 60))])
    rows = [(i, t, role or None, text or None if role else text, 1, 1, "x") for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(i, None, None, None, None, None, None) for i in conversations]
    rows.append((None, 1, "user", "lost", 1, 1, "x"))
    # A turn without role and text would be no turn.
    assert all(r[2] or r[3] or r[1] is None for r in rows)
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == by_dictionary(conversations)


def test_order_of_turns_and_repeated_rows(spark):
    rows = [(1, None, "user", "a"), (1, 3, "user", "b"), (1, 3, "user", "b"), (2, 1, "user", "a"), (2, 2, "user", "b"), (2, 5, "user", "b")]
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs, r.saved_tokens) for r in got) == [(0, 1, 2, 3), (1, 1, 2, 3), (2, 1, 2, 2), (3, 1, 2, 1)]


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
