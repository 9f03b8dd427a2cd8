"""The conversation prefix tree against one built turn by turn."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from custlens.llm.conversations import end_list_digests, prefix_tree

TURN = "conv_id long, turn int, role string, text string, node string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    found = set()
    for node, ids in members.items():
        below = [v for v in members if v[:len(node)] == node]
        children = [v for v in below if len(v) == len(node) + 1]
        leaves = [v for v in below if not any(w[:-1] == v for w in members if w)]
        saved = sum((len(members[v]) - 1) * len(v[-1][1]) for v in below if v)
        digest = sha256(",".join(map(str, ends[node])).encode()).hexdigest() if node in ends else None
        found.add((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children), len(leaves), saved, digest))
    return found


def build(spark, turns: list[tuple], ids: list[int]) -> list[tuple]:
    rows = spark.createDataFrame(turns, TURN).repartition(3)
    nodes, ends = prefix_tree(rows, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    return [tuple(r) for r in nodes.join(end_list_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()]


def test_tree_equals_brute_force(spark):
    rng = random.Random(3)
    # Short chats made up for this test: few texts, so that many openings are shared.
    texts = ["", "hi", "héllo 👋", "ok ok", "x" * 30]
    conversations = {c: [(rng.choice(["user", "assistant", ""]), rng.choice(texts)) for _ in range(rng.randrange(6))]
                     for c in rng.sample(range(-50, 5000), 150)}
    conversations |= {c: [("user", "hi"), ("assistant", "ok ok")] for c in range(9000, 9080)}
    turns = [(c, k, role or None, text or None, "x") for c, own in conversations.items() for k, (role, text) in enumerate(own)]
    found = build(spark, turns, [*conversations, 9000, 9000])
    assert len(found) == len(set(found)) and set(found) == brute_force(conversations)


def test_null_turns_come_first_and_rows_without_id_are_ignored(spark):
    turns = [(1, 1, "u", "b", ""), (1, None, "u", "a", ""), (2, 1, "u", "a", ""), (2, 2, "u", "b", ""), (None, 1, "u", "z", "")]
    assert {(r[1], r[3]) for r in build(spark, turns, [])} == {(0, 2), (1, 2), (2, 2)}


def test_role_and_text_are_kept_apart(spark):
    turns = [(1, 1, "ab", "c", ""), (2, 1, "a", "bc", "")]
    assert sorted(r[1] for r in build(spark, turns, [])) == [0, 1, 1]


def test_long_conversations_and_empty_tables(spark):
    turns = [(7, k, "user", f"{k}", "") for k in range(25_000)]
    found = build(spark, turns, [])
    assert len(found) == 25_001 and max(r[1] for r in found) == 25_000 and all(r[6] == 0 for r in found)
    assert build(spark, [], []) == []
