"""The trie of conversation openings against plain dictionaries."""

import hashlib
import re
from random import Random

import pytest

from dialmart.llm import prefix_trie as trie
from dialmart.llm.radix_tree import RadixTree

SCHEMA = "conv_id long, turn int, role string, text string, text_length int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The nodes of conversations that are given as lists of (role, text)."""
    members = {}
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conversation)
    below = {node: [other for other in members if other[:len(node)] == node] for node in members}
    words = lambda node: len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    out = set()
    for node, inside in members.items():
        children = [other for other in below[node] if len(other) == len(node) + 1]
        leaves = [other for other in below[node] if not any(x[:-1] == other for x in members if x)]
        ends = sorted(c for c in inside if len(conversations[c]) == len(node))
        out.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children), len(leaves),
                 sum((len(members[other]) - 1) * words(other) for other in below[node]),
                 hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("rows", [1, 3, 50_000])
def test_nodes_are_those_of_a_plain_trie(spark, monkeypatch, rows):
    monkeypatch.setattr(trie, "SLICE_ROWS", rows)
    rng = Random(4)
    turns = [("user", "hello"), ("user", " two  words\n"), ("assistant", "hello"), ("", ""), ("a", "b:c"), ("a:b", "c")]
    talks = {c: [rng.choice(turns[:rng.randint(1, 6)]) for _ in range(rng.randint(0, 5))] for c in range(-3, 90)}
    talks |= {c: [turns[0]] * 9 for c in range(100, 130)} | {c: [(("user", f"turn {c}"))] * (c - 195) for c in range(200, 204)}
    talks[300] = [turns[1]] * 60
    given = [(c, k or None, role or None, text or None, 1) for c, found in talks.items() for k, (role, text) in enumerate(found)]
    rng.shuffle(given)
    frame = spark.createDataFrame([*given, (None, 1, "user", "of nobody", 1)], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = [tuple(r) for r in trie.prefix_trie(frame, ids).collect()]
    wanted = plain_trie(talks)
    assert len(found) == len(wanted) and set(found) == wanted
    ended = {c: found for c, found in talks.items() if found}
    assert {tuple(r) for r in trie.prefix_trie(frame).collect()} == plain_trie(ended)


def test_no_conversations_have_no_nodes(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_rows_are_turns_of_their_own(spark):
    frame = spark.createDataFrame([(1, 0, "user", "hi", 2), (1, 0, "user", "hi", 2)], SCHEMA)
    assert sorted((r.depth, r.n_convs) for r in trie.prefix_trie(frame).collect()) == [(0, 1), (1, 1), (2, 1)]


def test_the_tree_finds_every_key_in_all_its_layouts():
    rng = Random(1)
    keys = {bytes(rng.randrange((30, 12, 256, 256)[k]) for k in range(rng.randint(0, 4))) for _ in range(60_000)}
    tree = RadixTree()
    for value, key in enumerate(keys):
        tree.add(key, value)
        tree.add(key, -value)
    found, stack, layouts = {}, [(tree.root, b"")], set()
    while stack:
        node, before = stack.pop()
        layouts.add((type(node.children).__name__, getattr(node.children, "most", 0)))
        if node.ends:
            found[before + node.path] = node.ends
        for byte, child in node.children:
            assert child.path[0] == byte and node.children.find(byte) is child
            stack.append((child, before + node.path))
    assert found == {key: [value, -value] for value, key in enumerate(keys)}
    assert len(layouts) == 4
