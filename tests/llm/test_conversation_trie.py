"""The conversation trie against a plain one built from dictionaries."""

import hashlib
import random

import pytest

from shelfwise.llm.conversation_trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
           "ends_sha256"]


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, convs in members.items():
        below = [u for u in members if u[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(u) == len(node) + 1 for u in below),
                     sum(not any(w[:-1] == u for w in members if w) for u in below),
                     sum((len(members[u]) - 1) * len(u[-1][1].encode()) for u in below if u),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard", [3, 1000])
def test_trie_equals_a_plain_one(spark, shard):
    # chat turns made up for the test; a third of the conversations are copies of one
    draw = random.Random(3)
    made = {c: [(draw.choice(["user", ""]), draw.choice(["hi", "é", "", "why?"]))
                for _ in range(draw.randrange(5))] for c in range(40)}
    made |= {c: [("user", "hi"), ("bot", "copy"), ("user", "bye")] for c in range(40, 60)}
    made[7] = [("user", "long")] * 60
    rows = [(c, t, role or None, text or None, "clash") for c, turns in made.items()
            for t, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, "clash") for c in made]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    found = prefix_trie(turns.repartition(4), shard).select(COLUMNS).collect()
    assert sorted(map(tuple, found), key=str) == plain_trie(made)


def test_null_turn_comes_first_and_repeats_count(spark):
    turns = spark.createDataFrame(
        [(1, 0, "a", "x"), (1, None, "a", "y"), (1, 0, "a", "x"), (None, 1, "a", "y")],
        "conv_id long, turn long, role string, text string")
    found = prefix_trie(turns).select(COLUMNS).collect()
    made = {1: [("a", "y"), ("a", "x"), ("a", "x")], -1: [("a", "y")]}
    assert sorted(map(tuple, found), key=str) == plain_trie(made)


def test_empty_table_has_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(turns).count() == 0
