"""The trie of conversation openings against one built in plain Python. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from tickwright.llm.prefix_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, node string, depth int"


def _rows(conversations: dict[int, list[tuple]]) -> list[tuple]:
    return [(c, i, role, text, "own", 7) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def _plain_trie(conversations: dict[int, list[tuple]]) -> dict[tuple, tuple]:
    whole = {c: tuple((r or "", t or "") for r, t in turns) for c, turns in conversations.items()}
    members: dict[tuple, list[int]] = {}
    for c, turns in whole.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(c)
    children = {n: [m for m in members if m and m[:-1] == n] for n in members}
    sums: dict[tuple, tuple[int, int]] = {}
    for n in sorted(members, key=len, reverse=True):
        saved = (len(members[n]) - 1) * len(n[-1][1].split()) if n else 0
        sums[n] = (sum(sums[m][0] for m in children[n]) or 1, saved + sum(sums[m][1] for m in children[n]))
    return {
        (min(ids), len(n)): (
            min(members[n[:-1]]) if n else None,
            len(ids),
            len(children[n]),
            *sums[n],
            hashlib.sha256(",".join(str(c) for c in sorted(ids) if whole[c] == n).encode()).hexdigest(),
        )
        for n, ids in members.items()
    }


def _found(trie) -> dict[tuple, tuple]:
    return {tuple(r)[:2]: tuple(r)[2:] for r in trie.collect()}


def test_branching_conversations_match_a_plain_trie(spark):
    draw = random.Random(3)
    made = {c: [(draw.choice(["user", None]), draw.choice(["a b", "c", "", None])) for _ in range(draw.randint(1, 6))] for c in range(60)}
    made[60] = []
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    assert _found(conversation_trie(spark.createDataFrame(_rows(made), TURNS), ids)) == _plain_trie(made)


def test_a_long_unary_chain_needs_few_rounds(spark):
    made = {5: [("user", f"word {i}") for i in range(150)], 9: [("user", f"word {i}") for i in range(140)]}
    assert _found(conversation_trie(spark.createDataFrame(_rows(made), TURNS))) == _plain_trie(made)


def test_turns_are_ordered_and_repeated_ones_stay(spark):
    rows = [(1, 2, "user", "late", "x", 0), (1, None, "user", "first", "x", 0), (1, 2, "user", "late", "x", 0), (None, 0, "user", "lost", "x", 0)]
    made = {1: [("user", "first"), ("user", "late"), ("user", "late")]}
    assert _found(conversation_trie(spark.createDataFrame(rows, TURNS))) == _plain_trie(made)


@pytest.mark.parametrize("silent", [0, 2])
def test_no_turns_give_a_root_only_for_conversations(spark, silent):
    ids = spark.createDataFrame([(c,) for c in range(silent)], "conv_id long")
    trie = _found(conversation_trie(spark.createDataFrame([], TURNS), ids))
    assert trie == (_plain_trie({c: [] for c in range(silent)}) if silent else {})
