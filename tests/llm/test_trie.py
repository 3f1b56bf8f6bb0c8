"""The prefix trie of made-up conversations equals one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from kirana.llm.trie import conversation_paths, member_digests, prefix_trie


def expected(conversations):
    """(conv_id, depth, parent's conv_id, n_convs, n_children, n_leaves, saved_tokens, ends) of each node."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(int)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    for node in list(members):
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].split()) if node else 0
    return sorted((own[0], len(node), members[node[:-1]][0] if node else -1, len(own), children[node], leaves[node], saved[node],
                   hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, own in list(members.items()))


def nodes(spark, conversations):
    rows = [(conv_id, turn, role or None, text or None, "clash") for conv_id, turns in conversations.items()
            for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    ids = spark.createDataFrame([(conv_id,) for conv_id in conversations], "conv_id long")
    paths = conversation_paths(turns, ids)
    found = prefix_trie(paths).join(member_digests(paths), "node", "left").fillna(
        {"parent_conv_id": -1, "ends_sha256": hashlib.sha256().hexdigest()})
    return sorted(map(tuple, found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                          "saved_tokens", "ends_sha256").collect()))


def test_random_conversations(spark):
    # Few different turns, so that many made-up conversations begin alike or are equal.
    draw = random.Random(7)
    turns = [("user", "hello there"), ("assistant", "hi"), ("user", ""), ("", "a b c"), ("user", "hello  there")]
    conversations = {i * 3: tuple(draw.choice(turns) for _ in range(draw.choice([0, 1, 2, 3, 6]))) for i in range(400)}
    assert nodes(spark, conversations) == expected(conversations)


def test_copies_one_long_conversation_and_none_at_all(spark):
    conversations = {i: (("user", "same"), ("assistant", "answer")) for i in range(9000)}
    conversations[9001] = (("user", "same"),) + (("user", "on and on"),) * 300
    conversations[9002] = ()
    assert nodes(spark, conversations) == expected(conversations)
    assert nodes(spark, {5: ()}) == expected({5: ()})
    assert nodes(spark, {}) == []
