"""The prefix tree of conversations against a plain dictionary of prefixes."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from ridepulse.llm.conversation_trie import DoubleArray, gather_turns, prefix_nodes

# Made-up chat turns; the longer ones repeat so that openings are shared.
TURNS = [("user", "hi there"), ("assistant", "hello"), ("user", ""), ("", "hi there"), ("user", "what is\x0b up \t now"),
         ("assistant", "naïve — 日本語"), ("user", "1:"), ("user1:", "")]


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[node]) - 1) * words)
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *totals[node],
                   sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, m in members.items())


def random_conversations(n: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    made = {i * 3 - 20: rng.choices(TURNS, k=rng.randint(0, 5)) for i in range(n)}
    made |= {10_000 + i: TURNS[:4] for i in range(n)}  # a third are copies of one conversation
    made |= {20_000 + i: [TURNS[1], ("user", f"question {i}")] for i in range(n)}  # a third begin alike
    return made | {5: [("user", f"turn {i}") for i in range(700)]}


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_nodes_equal_brute_force(spark, batch_rows):
    made = random_conversations(60, batch_rows)
    rows = spark.createDataFrame([(c, t, "x") for c, t in made.items()], "conv_id long, turns array<struct<role string, text string>>, key string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        found = sorted(map(tuple, prefix_nodes(rows.repartition(5)).collect()), key=lambda r: (r[0], r[1]))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == brute_force(made)


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 1, "b", "x"), (1, 1, "b", "x"), (None, 0, "user", "lost"), (2, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(turns).collect()}
    assert found == {1: [("", "a"), ("b", "x"), ("b", "x"), ("user", ""), ("user", "c")], 2: [("", "")]}


def test_no_conversations_and_only_empty_ones(spark):
    schema = "conv_id long, turns array<struct<role string, text string>>"
    assert prefix_nodes(spark.createDataFrame([], schema)).collect() == []
    rows = prefix_nodes(spark.createDataFrame([(4, []), (3, [])], schema)).collect()
    assert [tuple(r) for r in rows] == [(3, 0, None, 2, 0, 1, 0, sha256(b"3,4").hexdigest())]


def test_double_array_finds_every_child_and_no_other():
    rng = np.random.default_rng(3)
    trie, level, known = DoubleArray(4), np.zeros(1, np.int64), {}
    for _ in range(6):
        pairs = sorted({(int(p), int(c)) for p in level for c in rng.integers(0, 900, rng.integers(1, 5))})
        parents, codes = np.array(pairs).T
        level = trie.add(parents, codes)
        known |= dict(zip(pairs, level.tolist()))
    assert len(set(known.values())) == len(known)
    parents, codes = np.repeat([0, *known.values()], 900), np.tile(np.arange(900), len(known) + 1)
    found = {(p, c): s for p, c, s in zip(parents.tolist(), codes.tolist(), trie.child(parents, codes).tolist()) if s >= 0}
    assert found == known
