"""The tree of shared beginnings against one built in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

from cartograph.llm.prefix_trie import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, n_convs string"


def made_up(seed: int) -> list[tuple]:
    """Made-up conversations that share beginnings, some identical, one very long, with nulls and repeated rows."""
    rng = random.Random(seed)
    rows = []
    for conv_id in range(300):
        n = rng.choice([1, 2, 3, 4, 6])
        rows += [(conv_id, i, ("user", "assistant")[i % 2], rng.choice("ab") * (i + 1)) for i in range(n)]
    rows += [(conv_id, i, "user", "hello") for conv_id in range(1000, 1400) for i in range(2)]
    rows += [(2000, i, "user", f"turn {i % 7}") for i in range(700)] + [(2001, i, "user", f"turn {i % 7}") for i in range(699)]
    rows += [(3000, None, None, None), (3000, 0, "user", "a"), (3001, 5, "user", "a"), (3001, 5, "user", "a"), (3002, -3, "user", "é\U0001f600")]
    return [(*row, "other", None) for row in rows]


def plain_tree(rows: list[tuple], ids: set[int]) -> dict[tuple, list]:
    """Per (smallest member, depth): parent, members, children, leaves, saved characters and ending ids."""
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(ids):
        sequence = tuple(t[2:] for t in sorted(turns[conv_id]))
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(conv_id)
        ends[sequence].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    return {(own[0], len(node)): [members[node[:-1]][0] if node else None, len(own), children[node], leaves[node], saved[node], ends[node]]
            for node, own in members.items()}


def collected(tree) -> dict[tuple, list]:
    nodes, lists = tree
    ends = defaultdict(list)
    for part in sorted(lists.collect(), key=lambda x: x.part):
        ends[part.conv_id, part.depth] += part.ids
    rows = nodes.collect()
    assert len({(r.conv_id, r.depth) for r in rows}) == len(rows)
    return {(r.conv_id, r.depth): [r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars, ends[r.conv_id, r.depth]] for r in rows}


def test_tree_matches_plain_one(spark):
    rows = made_up(3)
    ids = {r[0] for r in rows}
    frame = spark.createDataFrame([*rows, (None, 0, "user", "of no conversation", None, None)], SCHEMA).repartition(6)
    assert collected(prefix_tree(frame)) == plain_tree(rows, ids)
    with_turnless = ids | {-7, 5000, 9000}
    assert collected(prefix_tree(frame, spark.createDataFrame([(i,) for i in with_turnless], "conv_id long"))) == plain_tree(rows, with_turnless)


def test_empty_tables_and_turnless_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert collected(prefix_tree(nothing)) == {}
    assert collected(prefix_tree(nothing, spark.createDataFrame([(4,), (3,)], "conv_id long"))) == {(3, 0): [None, 2, 0, 1, 0, [3, 4]]}
