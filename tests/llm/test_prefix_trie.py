"""The trie equals one built from nested prefixes in plain Python, however the conversations are divided."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetpulse.llm import prefix_trie as P

SCHEMA = "conv_id long, turns array<struct<turn int, role string, text string>>, node string, depth int"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return sorted(
        (convs[0], len(node), members[node[:-1]][0] if node else -1, len(convs), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, convs in members.items())


def rows_of(df) -> list[tuple]:
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in df.collect())


@given(st.recursive(st.just(""), lambda inner: st.lists(inner, max_size=6).map(lambda x: "".join(f"({i})" for i in x)), max_leaves=60))
def test_closing_places(inside):
    text = f"({inside})"
    stack, want = [], {}
    for at, c in enumerate(text):
        if c == "(":
            stack.append(at)
        else:
            want[stack.pop()] = at
    assert P.find_close(np.array([c == "(" for c in text])).tolist() == [want[k] for k in sorted(want)]


@pytest.mark.parametrize("steps", [5, 40, 300_000])
def test_random_conversations(spark, steps):
    """Made-up chats of few different turns; small batches give small shards, which share most of their nodes."""
    random.seed(steps)
    turns = [(r, t) for r in ("user", "assistant") for t in ("yes", "no, é", "")]
    convs = {c: random.choices(turns, [9, 1, 1, 5, 1, 1], k=random.randrange(7)) for c in random.sample(range(-50, 5000), 400)}
    convs |= {c: [("user", "hi"), ("assistant", "same")] for c in range(6000, 6300)}
    df = spark.createDataFrame([(c, [(9, *t) for t in ts] or None, "x", 0) for c, ts in convs.items()], SCHEMA)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", steps)
    try:
        assert rows_of(P.conversation_trie(df)) == expected(convs)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_odd_rows(spark):
    """Made-up chats: null parts, no turns, and one very long chat."""
    long = [("user", str(k)) for k in range(3000)]
    df = spark.createDataFrame([(1, [(None, None, None)], "x", 0), (2, [(0, "", "")], "x", 0), (3, [], "x", 0), (4, None, "x", 0),
                                (5, [(0, *t) for t in long], "x", 0)], SCHEMA)
    got = rows_of(P.conversation_trie(df))
    assert got[0] == (1, 0, -1, 5, 2, 2, 0, hashlib.sha256(b"3,4").hexdigest())
    assert got[1][:7] == (1, 1, 1, 2, 0, 1, 0)
    assert len(got) == 3002
    assert P.conversation_trie(df.limit(0)).collect() == []
