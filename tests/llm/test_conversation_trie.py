"""The tree of conversation beginnings against one built with dictionaries.  All chats are made up."""

import random

import numpy as np
import pytest

from riskline.llm import conversation_trie as ct
from riskline.llm import queries
from tests.llm.rows import with_other_columns

SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


def chats(n, seed=1):
    """Conversations of few different turns, so that many begin alike; some are copies."""
    draw = random.Random(seed)
    made = {}
    for c in range(n):
        length = draw.choice([1, 2, 3, 5, 12]) if c % 3 else 2
        made[c] = [("user" if k % 2 else None, draw.choice(["", "hello there", "yes", " no  \n thanks ", None]) if c % 3 else "hi all") for k in range(length)]
    return made


def rows_of(made):
    # The first turn has no number, the others have gaps.
    return [(c, 3 * k if k else None, role, text) for c, turns in made.items() for k, (role, text) in enumerate(turns)]


def expected(made):
    members, children = {(): sorted(made)}, {(): set()}
    for c, turns in sorted(made.items()):
        turns = tuple((role or "", text or "") for role, text in turns)
        for k in range(1, len(turns) + 1):
            members.setdefault(turns[:k], []).append(c)
            children.setdefault(turns[:k], set())
            children[turns[: k - 1]].add(turns[:k])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), leaves[node], saved[node]) for node, m in members.items()
    )


def built(spark, rows, conversations=None):
    turns = with_other_columns(spark.createDataFrame(rows, SCHEMA)).repartition(5)
    if conversations is not None:
        conversations = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes = ct.build_trie(turns, conversations).nodes.select(*COLUMNS).fillna(-1).collect()
    return sorted(map(tuple, nodes))


@pytest.mark.parametrize("cuts", [(1, 2, 4, 8), (2, 4), (4,)])
def test_tree_equals_one_built_with_dictionaries(spark, monkeypatch, cuts):
    monkeypatch.setattr(ct, "_CUTS", cuts)
    made = chats(150)
    assert built(spark, rows_of(made)) == expected(made)


def test_conversations_without_turns_and_empty_tables(spark):
    made = chats(9) | {20: [], 21: []}
    assert built(spark, rows_of(made), [*made, 20]) == expected(made)
    assert built(spark, [], [4, 2]) == [(2, 0, -1, 2, 0, 1, 0)]
    assert built(spark, []) == []


def test_long_conversation_and_repeated_turns(spark):
    long = {1: [("user", f"word {k % 7}") for k in range(3000)], 2: [("user", "word 0")]}
    assert built(spark, rows_of(long)) == expected(long)
    assert [r[:2] for r in built(spark, [(1, 1, "user", "a")] * 3)] == [(1, 0), (1, 1), (1, 2), (1, 3)]


def test_ends_are_digested_in_order(spark):
    from hashlib import sha256

    rows = [(c, 0, "user", "same") for c in (5, 200_000, 70_000, 9)] + [(7, 0, "user", "other")]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {(r["conv_id"], r["depth"]): r["ends_sha256"] for r in queries.conversation_tree(turns, turns).collect()}
    want = {(5, 0): b"", (5, 1): b"5,9,70000,200000", (7, 1): b"7"}
    assert got == {node: sha256(text).hexdigest() for node, text in want.items()}


def test_queue_spills_and_keeps_order():
    draw = np.random.default_rng(2)
    rows = draw.integers(-50, 50, (5000, len(ct._DONE)))
    queue = ct.ParentQueue(limit=700)
    for part in np.array_split(rows, 40):
        queue.push(part)
    queue.next_level()
    assert len(queue.pop(-51, 0)) == 0
    seen = []
    for key in range(-50, 50, 7):
        got = queue.pop(key, 3)
        assert all((a, b) <= (key, 3) for a, b in got[:, :2].tolist())
        seen += got.tolist()
        left = len(rows) - len(seen)
        assert left == sum((a, b) > (key, 3) for a, b in rows[:, :2].tolist())
    seen += queue.pop(50, 50).tolist()
    assert sorted(seen) == sorted(rows.tolist())
