"""The prefix trie of conversations against a brute-force version."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from pitlane.llm import conversation_trie
from pitlane.llm.conversation_trie import prefix_trie, threads

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def expected(rows):
    talks = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            talks[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    members, ends = defaultdict(set), defaultdict(list)
    for conv, turns in talks.items():
        path = tuple((role, text) for _, role, text in sorted(turns))
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv)
        ends[path].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, out = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[child] for child in children[path]) or 1
        saved[path] = sum(saved[child] for child in children[path]) + (len(path[-1][1]) * (len(members[path]) - 1) if path else 0)
    for path, own in members.items():
        digest = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        out.add((min(own), len(path), min(members[path[:-1]]) if path else None, len(own), len(children[path]), leaves[path], saved[path], digest))
    return out


def made_up_talks():
    """Made-up chat turns: shared beginnings, copies, nulls, repeated rows and numbers, one long conversation."""
    rng = random.Random(3)
    rows = []
    for conv in range(300):
        for turn in range(rng.choice([1, 1, 2, 3, 5, 8])):
            rows.append((conv, turn, rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "né"]) if turn < 4 else f"own {conv}", "x"))
    rows += [(1000 + k, 0, "user", "the same", None) for k in range(700)]
    rows += [(-5, k, "user", f"turn {k}", None) for k in range(400)]
    rows += [(7, None, None, None, None), (7, 0, "user", None, None), (8, 1, "user", "yes", "x"), (8, 1, "user", "yes", "x"), (None, 0, "user", "lost", "x")]
    return rows


@pytest.mark.parametrize("bounds", [(20_000, 100), (30, 5), (3, 1)])
def test_equals_brute_force(spark, monkeypatch, bounds):
    monkeypatch.setattr(conversation_trie, "BRANCH_TURNS", bounds[0])
    monkeypatch.setattr(conversation_trie, "BRANCH_CONVERSATIONS", bounds[1])
    rows = made_up_talks()
    found = prefix_trie(threads(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    assert {tuple(r) for r in found} == expected(rows)


def test_conversations_without_turns_end_at_the_root(spark):
    talks = spark.createDataFrame([(4, [], []), (12, [], []), (9, ["a"], [3])], "conv_id long, digests array<string>, sizes array<long>")
    root, = prefix_trie(talks).where("depth = 0").collect()
    assert tuple(root) == (4, 0, None, 3, 1, 1, 0, hashlib.sha256(b"4,12").hexdigest())


def test_empty_table(spark):
    assert prefix_trie(threads(spark.createDataFrame([], SCHEMA))).count() == 0
