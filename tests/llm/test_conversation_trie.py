"""The tree of shared beginnings against a plain version; all turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from gamereach.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, key string, depth int, part int"


def plain(conversations):
    """``conversations``: id to a list of (role, text)."""
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), *totals[n],
                   hashlib.sha256(",".join(str(c) for c in members[n] if len(conversations[c]) == len(n)).encode()).hexdigest()) for n in members)


def trie(spark, conversations, without_turns=None, height=32):
    rows = [(c, i if i else None, role or None, text or None, "k", 9, 9) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), without_turns, height).collect()
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in got)


@pytest.mark.parametrize("height", [1, 3, 32])
def test_all_nodes(spark, height):
    rng = random.Random(height)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["é", "", "yes", "no no"])) for _ in range(rng.randint(1, 8))] for c in range(150)}
    conversations |= {c: conversations[3] for c in range(200, 260)}
    conversations |= {7: [], 900: []}
    ids = spark.createDataFrame([(7,), (900,), (3,), (None,)], "conv_id long")
    assert trie(spark, conversations, ids, height) == plain(conversations)


def test_one_conversation_with_most_turns(spark):
    """It is dealt over several tasks, and its bands are higher than asked for."""
    long = [("user", f"turn {i % 5}") for i in range(1500)]
    conversations = {1: long, 2: long[:700], 5: long[:700] + [("user", "an end")], 6: [("user", "turn 1"), ("user", "turn 0")]}
    assert trie(spark, conversations, height=2) == plain(conversations)


def test_no_conversations(spark):
    assert trie(spark, {}) == []
