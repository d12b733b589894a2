"""The conversation trie against a dictionary of all openings. All turns are made up here."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from ladderscope.llm import conversation_trie
from ladderscope.llm.conversation_trie import prefix_trie
from ladderscope.llm.storage import RunFolder

# the last columns have names that the operator uses inside
TURNS = "conv_id long, turn int, role string, text string, path string, n long"


def expected(turns: list[tuple], ids: set[int]) -> set[tuple]:
    said = defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv in sorted(ids):
        path = tuple(t[2:] for t in sorted(said[conv]))
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                below[path[: depth - 1]].add(path[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in below[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        saved[node] = own + sum(saved[child] for child in below[node])
    return {
        (m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(below[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
        for node, m in members.items()
    }


def conversations(count: int) -> list[tuple]:
    rng = random.Random(count)
    rows = []
    for conv in range(count):
        for turn in range(rng.choice([1, 2, 3, 5])):
            text = "same opening" if turn == 0 and conv % 3 else rng.choice(["yes", "no no", "", None])
            rows.append((conv, turn or None, rng.choice(["user", None]) if turn else "user", text, "x", 7))
    rows += [(count, turn, "user", f"turn {turn}", None, None) for turn in range(300)]
    return rows + [(count + 1, turn, "user", f"turn {turn}", None, None) for turn in range(290)]


@pytest.mark.parametrize("task_turns", [20_000, 40])
def test_nodes_equal_those_of_a_dictionary(spark, monkeypatch, task_turns):
    monkeypatch.setattr(conversation_trie, "TASK_TURNS", task_turns)
    turns = conversations(300)
    ids = {row[0] for row in turns} | {1000, 2000}
    rows = spark.createDataFrame([*turns, (None, 1, "user", "of no conversation", None, None)], TURNS)
    convs = spark.createDataFrame([(i,) for i in [*ids, 5, None]], "conv_id long")
    found = [tuple(row) for row in prefix_trie(rows, convs, RunFolder(spark, "test")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(turns, ids)


def test_no_conversations_give_no_nodes(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie(empty, empty.select("conv_id"), RunFolder(spark, "test")).count() == 0
