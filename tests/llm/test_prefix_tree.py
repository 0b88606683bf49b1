"""The tree of common beginnings, against a plain dictionary of all beginnings of made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from skyledger.llm import prefix_tree
from skyledger.llm.radix_tree import Node256, RadixTree


def made_up_turns() -> list[tuple[int | None, int | None, str | None, str | None]]:
    """Conversations of few different turns, so that many begin alike; with nulls, repeated rows and a long one."""
    draw, rows = random.Random(8), []
    for conv in range(300):
        for turn in range(draw.choice([1, 2, 2, 3, 5])):
            first = "hello" if draw.random() < 0.6 else f"opening {conv % 40}"
            rows.append((conv * 7, turn, draw.choice(["user", "user", None]), first if turn == 0 else draw.choice(["yes", "nö", "", None])))
    rows += [(5000, t, "user", f"line {t}") for t in range(150)] + [(5001, t, "user", f"line {t}") for t in range(140)]
    return rows + [rows[0], (7, None, "user", "before all"), (None, 0, "user", "lost")]


def expected_nodes(turns, members) -> Counter:
    told = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            told[conv].append((turn is not None, turn or 0, role is not None, role or "", text or ""))
    for rows in told.values():  # equal turns in the order of their role, then of their id
        rows.sort(key=lambda t: (*t[:4], hashlib.md5(f"{len(t[3])}:{t[3]}{t[4]}".encode()).hexdigest()[:24]))
    told = {c: tuple((r, t) for *_, r, t in told.get(c, [])) for c in members}
    starts = defaultdict(list)
    for conv in sorted(told):
        for depth in range(len(told[conv]) + 1):
            starts[told[conv][:depth]].append(conv)
    rows, children = [], defaultdict(list)
    for start in sorted(starts, key=len, reverse=True):
        below = children[start]
        leaves = sum(n[0] for n in below) or 1
        saved = sum(n[1] for n in below) + (len(starts[start]) - 1) * (len(start[-1][1]) if start else 0)
        ends = ",".join(str(c) for c in starts[start] if told[c] == start)
        parent = starts[start[:-1]][0] if start else None
        rows.append((starts[start][0], len(start), parent, len(starts[start]), len(below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
        if start:
            children[start[:-1]].append((leaves, saved))
    return Counter(rows)


@pytest.mark.parametrize(("tree_turns", "piece"), [(200_000, 1 << 16), (60, 16)])
def test_nodes_match_a_dictionary(spark, monkeypatch, tree_turns, piece):
    monkeypatch.setattr(prefix_tree, "TREE_TURNS", tree_turns)
    monkeypatch.setattr(prefix_tree, "PIECE_IDS", piece)
    rows = made_up_turns()
    members = {r[0] for r in rows if r[0] is not None} | {9000, 9001}
    turns = spark.createDataFrame([(*r, "noise") for r in rows], "conv_id long, turn long, role string, text string, key string")
    ids = spark.createDataFrame([(m,) for m in members] + [(None,)], "conv_id long")
    got = prefix_tree.prefix_nodes(turns, ids).collect()
    assert Counter(tuple(r) for r in got) == expected_nodes(rows, members)


def test_no_conversations_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree.prefix_nodes(turns).collect() == []


def test_tree_keeps_all_keys_in_order():
    draw = random.Random(2)
    keys = {bytes(draw.choices(range(256 if k % 3 else 2), k=draw.choice([4, 8, 12]))) for k in range(5000)} | {b""}
    tree = RadixTree()
    for place, key in enumerate(draw.sample(sorted(keys), len(keys))):
        tree.insert(key, (place, key))
    assert isinstance(tree.root, Node256)
    assert {node.value[1] for node in tree.upwards() if node.value} == keys
    assert all(tree.path(key)[-1].value[1] == key for key in keys)
