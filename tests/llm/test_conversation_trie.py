"""The trie against one built turn by turn. All conversations are made up."""

import hashlib
import random

import pytest

from habitscope.llm import conversation_trie
from habitscope.llm.conversation_trie import NODE_COLUMNS, build_trie, nodes_with_checksums

SCHEMA = "conv_id long, turn long, role string, text string, extra string"


def plain(convs: dict[int, list[tuple[str, str]]]) -> tuple[list, dict]:
    """All nodes, and the node where each conversation ends."""
    having, ends = {}, {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            having.setdefault(tuple(turns[:d]), set()).add(c)
        ends[c] = tuple(turns)
    children = {}
    for path in having:
        if path:
            children.setdefault(path[:-1], []).append(path)

    def total(path):
        own = (len(having[path]) - 1) * len(path[-1][1]) if path else 0
        found = [total(p) for p in children.get(path, [])]
        return (sum(n for n, _ in found) or 1, own + sum(s for _, s in found))

    rows = [(min(having[p]), len(p), min(having[p[:-1]]) if p else None, len(having[p]), len(children.get(p, [])), *total(p)) for p in having]
    return sorted(rows, key=str), {c: (min(having[p]), len(p)) for c, p in ends.items()}


def rows_of(convs: dict) -> list:
    rows = [(c, k * 3 - 5, role, text, None) for c, turns in convs.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return rows


def made_up(seed: int) -> dict:
    """Conversations of few distinct turns, many copies of one long one, and a long shared beginning."""
    pick = random.Random(seed)
    texts = ["", "hi", "what is a lamp?", "ünï 水", "a" * 50]
    convs = {c: [(pick.choice(["user", "assistant"]), pick.choice(texts)) for _ in range(pick.randint(1, 6))] for c in range(150)}
    long = [("user", f"line {i}") for i in range(40)]
    convs |= {c: list(long) for c in range(200, 260)}
    convs |= {c: long[:25] + [("user", f"own {c % 9}")] * (c % 4) for c in range(300, 380)}
    return convs


@pytest.mark.parametrize("container", [200, 4000, 1 << 20])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, container):
    monkeypatch.setattr(conversation_trie, "CONTAINER_BYTES", container)
    convs = made_up(2)
    nodes, ends = plain(convs)
    trie = build_trie(spark.createDataFrame(rows_of(convs), SCHEMA).repartition(3))
    assert trie.nodes.columns == list(NODE_COLUMNS)
    assert sorted(map(tuple, trie.nodes.collect()), key=str) == nodes
    assert {r["conv_id"]: (r["node_conv_id"], r["depth"]) for r in trie.ends.collect()} == ends


def test_nulls_ties_and_conversations_without_turns(spark):
    rows = [(5, 1, "user", "b", "x"), (5, None, None, "a", "x"), (6, 0, "", "a", None), (6, 1, "user", "b", None), (None, 1, "user", "z", None),
            (7, 1, "user", None, None), (7, 1, "user", None, None), (8, 2, "user", "", None), (8, 3, "user", "", None)]
    ids = spark.createDataFrame([(4,), (5,), (None,)], "conv_id long")
    trie = build_trie(spark.createDataFrame(rows, SCHEMA), ids)
    nodes, ends = plain({4: [], 5: [("", "a"), ("user", "b")], 6: [("", "a"), ("user", "b")], 7: [("user", "")] * 2, 8: [("user", "")] * 2})
    assert sorted(map(tuple, trie.nodes.collect()), key=str) == nodes
    assert {r["conv_id"]: (r["node_conv_id"], r["depth"]) for r in trie.ends.collect()} == ends


def test_empty_table(spark):
    trie = build_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == 0 and trie.ends.count() == 0


def test_checksums_cover_the_conversations_that_end_at_a_node(spark):
    convs = {c: [("user", "same")] for c in [3, 70_000, 20, 200_000, 9]} | {5: [("user", "same"), ("user", "more")]}
    found = {(r["conv_id"], r["depth"]): r["ends_sha256"] for r in nodes_with_checksums(build_trie(spark.createDataFrame(rows_of(convs), SCHEMA))).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {(3, 0): digest(""), (3, 1): digest("3,9,20,70000,200000"), (5, 2): digest("5")}
