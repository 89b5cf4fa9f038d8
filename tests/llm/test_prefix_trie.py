"""The prefix trie against brute force. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import plain
import pytest

from ledgerlens.llm import prefix_trie
from ledgerlens.llm.jobs import shared_conversation_prefixes

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int, key_1 string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))

    def subtree(node: tuple) -> list[tuple]:
        found = [node]
        for one in found:
            found.extend(children[one])
        return found

    rows = set()
    for node, keys in members.items():
        below = subtree(node)
        saved = sum((len(members[one]) - 1) * len(plain.words(one[-1][1])) for one in below if one)
        ends = ",".join(str(key) for key in sorted(keys) if len(conversations[key]) == len(node))
        rows.add((min(keys), len(node), min(members[node[:-1]]) if node else None, len(keys), len(children[node]),
                  sum(not children[one] for one in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def rows_of(conversations: dict[int, list[tuple[str | None, str | None]]]) -> list[tuple]:
    return [(key, 10 * k if k else None, *turn, 7, "x") for key, turns in conversations.items() for k, turn in enumerate(turns)]


def check(spark, conversations: dict) -> None:
    rows = rows_of(conversations)
    random.Random(1).shuffle(rows)
    keys = spark.createDataFrame([(key,) for key in conversations] + [(None,)], "conv_id bigint")
    found = shared_conversation_prefixes(spark.createDataFrame(rows, SCHEMA).repartition(3), keys).collect()
    plain_turns = {key: [(role or "", text or "") for role, text in turns] for key, turns in conversations.items()}
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == brute_force(plain_turns)


def test_trie_equals_brute_force(spark):
    draw = random.Random(4)
    conversations = {key: [(draw.choice(["user", "system"]), draw.choice(["a b", "c", "", "d e f"])) for _ in range(draw.randrange(7))]
                     for key in range(150)}
    # Copies, a prefix with a smaller and one with a larger key, nulls that equal empty texts, no turns.
    conversations |= {300: conversations[9], 200: conversations[9], 7: [("user", "z")], 8: [("user", "z"), ("user", "z")],
                      9: [("user", "z")], 10: [(None, None), ("", "")], 11: [("", ""), (None, None)], 12: []}
    check(spark, conversations)


def test_blocks_join_up(spark, monkeypatch):
    """Long conversations and end lists are cut into blocks; small blocks must not change the result."""
    monkeypatch.setattr(prefix_trie, "BLOCK", 3)
    monkeypatch.setattr(prefix_trie, "END_BLOCK", 4)
    long = [("user", f"word {k % 5}") for k in range(40)]
    check(spark, {key: long[:key * 7 % 41] for key in range(30)} | {50: long, 51: [*long[:20], ("user", "other")], 52: long})


@pytest.mark.parametrize("keys", [0, 2])
def test_without_turns(spark, keys):
    turns = spark.createDataFrame([(None, 1, "user", "no conversation", 1, "x")], SCHEMA)
    found = shared_conversation_prefixes(turns, spark.range(keys).toDF("conv_id")).collect()
    assert set(map(tuple, found)) == brute_force({key: [] for key in range(keys)})
