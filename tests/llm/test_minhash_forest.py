"""Shingle-overlap duplicates against all pairs compared in plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np

from tickwright.llm import minhash_forest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}
DOCS = "doc_id long, text string, name string, region int"


def _set(text: str | None) -> frozenset:
    words = WORD.findall((text or "").translate(LOWER))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def _plain_groups(docs: list[tuple]) -> dict[int, tuple]:
    sets = {d: _set(t) for d, t in docs}
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


def _edited(words: list[str], edits: int, draw: random.Random) -> str:
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"e{draw.random()}"
    return " ".join(words)


def _corpus() -> list[tuple]:
    draw = random.Random(11)
    texts = []
    for base in range(12):
        words = [f"B{base}w{i}" for i in range(draw.choice([60, 200, 600]))]
        texts += [_edited(words, draw.randint(0, len(words) // 40), draw) for _ in range(15)]
    texts += [None, "", " \t", "one two", "ONE  two", "One three", "x\x1cy z", "É a b c d", "é a b c d", "same line " * 400, "same line " * 900]
    draw.shuffle(texts)
    return list(enumerate(texts))


def _found(docs) -> dict[int, tuple]:
    return {r[0]: tuple(r)[1:] for r in docs.collect()}


def test_groups_match_all_pairs(spark):
    docs = _corpus()
    table = spark.createDataFrame([(*d, "own", 1) for d in docs], DOCS)
    assert _found(minhash_forest.near_duplicates(table)) == _plain_groups(docs)


def test_crowded_regions_are_cut_and_still_found(spark, monkeypatch):
    monkeypatch.setattr(minhash_forest, "FEW_SETS", 20)
    draw = random.Random(12)
    words = [f"w{i}" for i in range(300)]
    docs = [(i, _edited(words, draw.randint(0, 4), draw)) for i in range(150)]
    table = spark.createDataFrame([(*d, "own", 1) for d in docs], DOCS)
    assert _found(minhash_forest.near_duplicates(table, piece_shingles=10_000)) == _plain_groups(docs)


def test_partners_far_apart_in_a_crowded_region_are_found(spark, monkeypatch):
    monkeypatch.setattr(minhash_forest, "FEW_SETS", 2)
    draw = random.Random(13)
    common = [f"c{i}" for i in range(1000)]
    docs = []
    for pair in range(12):  # any two texts overlap by almost 85%, and the two of a pair by a little more
        for own in "ab":
            docs.append(" ".join(common + [f"p{pair}w{i}" for i in range(10)] + [f"p{pair}{own}{i}" for i in range(80)]))
    draw.shuffle(docs)
    docs = list(enumerate(docs))
    table = spark.createDataFrame([(*d, "own", 1) for d in docs], DOCS)
    assert _found(minhash_forest.near_duplicates(table, piece_shingles=3_300)) == _plain_groups(docs)


def test_links_at_the_limit_are_exact():
    whole = np.arange(1, 201, dtype=np.uint64) << np.uint64(55)
    sets = [whole, whole[:170], whole[:169], whole[100:]]
    groups = minhash_forest.linked_sets(sets, 85).tolist()
    assert len(set(groups[:3])) == 1 and groups[3] == 3
    assert len(set(minhash_forest.linked_sets([whole, whole[:169]], 85).tolist())) == 2


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    rows = [(4, "a b c d e f"), (4, "a b c d e f"), (None, "a b c d e f"), (2, "A b c d e f"), (9, None)]
    table = spark.createDataFrame([(*r, "own", 1) for r in rows], DOCS)
    found = sorted(tuple(r) for r in minhash_forest.near_duplicates(table).where("doc_id is not null").collect())
    assert found == [(2, 2, 2, True), (4, 2, 2, False), (4, 2, 2, False), (9, 0, 9, True)]
    assert [tuple(r) for r in minhash_forest.near_duplicates(table).where("doc_id is null").collect()] == [(None, 2, None, True)]
    assert minhash_forest.near_duplicates(table.limit(0)).collect() == []
