"""Prefix trees of conversations against one built from all prefixes, on small made-up conversations."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from claimforge.llm import conversation_trie, radix_tree


def plain_trie(conversations):
    """All nodes from a table of every prefix."""
    members = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    rows, parents = set(), {p[:-1] for p in members if p}
    for prefix, ids in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if p not in parents]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(prefix))
        rows.add((min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids), len(children), len(leaves), saved,
                  sha256(ends.encode()).hexdigest()))
    return rows


def made_up_conversations(n=400):
    """Shared beginnings, equal and single conversations, one of 300 turns, ids of many blocks, and odd values."""
    pick, out = random.Random(3), {}
    for i in range(n):
        turns = [(pick.choice(["user", "assistant", None]), pick.choice(["", "a", "b", None, "é" * 5])) for _ in range(pick.randint(1, 5))]
        out[pick.choice([1, -1]) * i * 7001] = turns if i % 3 else [("user", "hello")]
    out[5] = [("user", str(k)) for k in range(300)]
    out[6] = [*out[5][:250], ("user", "x")]
    return out


@pytest.mark.parametrize("ranges", [1, 7])
def test_nodes_match_those_from_all_prefixes(spark, monkeypatch, ranges):
    monkeypatch.setattr(conversation_trie, "CONVERSATIONS_PER_TREE", 10 if ranges > 1 else 10**9)
    made = made_up_conversations()
    rows = [(i, k or None, role, text, 0) for i, turns in made.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", 0)],
                                  "conv_id long, turn long, role string, text string, depth int")
    silent = spark.createDataFrame([(77,), (5,), (78,), (None,)], "conv_id long")
    found = conversation_trie.prefix_trie(turns, silent).collect()
    wanted = plain_trie({i: [(r or "", t or "") for r, t in turns] for i, turns in {**made, 77: [], 78: []}.items()})
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_no_conversations_have_no_nodes(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_radix_tree_layouts_hold_all_keys_in_order():
    pick = random.Random(2)
    keys = {pick.randbytes(pick.randint(0, 3)) for _ in range(5000)} | {b"long shared beginning " + bytes([i]) for i in range(256)}
    root = radix_tree.tree((k, len(k)) for k in pick.sample(sorted(keys), len(keys)))
    found, layouts = [], set()

    def visit(node):
        if node.key is not None:
            found.append((node.key, node.value))
        if node.children is not None:
            layouts.add(type(node.children))
            for _, child in node.children.items():
                visit(child)

    visit(root)
    assert found == [(k, len(k)) for k in sorted(keys)]
    assert layouts == {radix_tree.Few, radix_tree.Some, radix_tree.Full}
