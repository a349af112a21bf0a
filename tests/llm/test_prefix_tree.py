"""The tree of shared beginnings against a plain walk over all beginnings."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from flightlake.llm.prefix_tree import RESULT, conversation_turns, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, path string, part int"


def brute(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = defaultdict(list)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        kept = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(totals[c][0] for c in below[node]) or 1, kept + sum(totals[c][1] for c in below[node]))
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(below[node]), *totals[node],
         hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node)).encode()).hexdigest())
        for node, m in members.items())


def corpus(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up chats of few different turns, many alike, with one long chat and one that fills a third of all."""
    rng = random.Random(seed)
    turns = [("user", "hi"), ("user", ""), ("", "hi"), ("bot", "hello ü"), ("bot", "user")]
    chats = {k: [rng.choice(turns) for _ in range(rng.randint(1, 5))] for k in rng.sample(range(1000), 80)}
    chats |= {k: [turns[0], turns[3]] for k in range(2000, 2040)}
    return chats | {5000: [rng.choice(turns) for _ in range(300)]}


@pytest.mark.parametrize("parts", [1, 3, 40])
def test_equals_a_plain_walk(spark, parts):
    chats = corpus(parts)
    rows = [(c, None if k == 0 else k, role or None, text or None, "other", k)
            for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = prefix_tree(conversation_turns(spark.createDataFrame([*rows, (None, 1, "user", "x", None, None)], SCHEMA)))
        assert got.columns == list(RESULT)
        assert sorted(tuple(-1 if v is None else v for v in r) for r in got.collect()) == brute(chats)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_conversations_without_turns(spark):
    turns = "array<struct<digest string, size int>>"
    got = prefix_tree(spark.createDataFrame([(7, []), (3, [])], f"conv_id long, turns {turns}")).collect()
    assert [tuple(r)[:7] for r in got] == [(3, 0, None, 2, 0, 1, 0)]
    assert got[0].ends_sha256 == hashlib.sha256(b"3,7").hexdigest()
    assert prefix_tree(conversation_turns(spark.createDataFrame([], SCHEMA))).count() == 0
