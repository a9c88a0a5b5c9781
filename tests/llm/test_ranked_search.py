"""Ranked search against scores worked out document by document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import uuid
from collections import Counter

import pytest

from tickwright.llm import ranked_search
from tickwright.session import new_work_path

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
DOCS = "doc_id long, text string, term string, m int"
ITEMS = "item_id long, text string, item string"


def _terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def _plain_search(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    counts = [(d, Counter(_terms(t))) for d, t in docs if d is not None]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked: dict[int, set[str]] = {}
    for item, text in items:
        if item is not None:
            asked.setdefault(item, set()).update(_terms(text))
    out = []
    for item, terms in asked.items():
        scored = []
        for doc, c in counts:
            m = 50 + 50 * c.total() * n_docs // max(n_terms, 1)
            weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in terms if c[t]}
            scored.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items()), doc))
        best = sorted(s for s in scored if s[0] < 0)[:top]
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)]
    return sorted(out)


def _search(spark, docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    path = new_work_path(spark, f"index-{uuid.uuid4().hex}")
    ranked_search.write_index(spark.createDataFrame([(*d, "own", 1) for d in docs], DOCS), path)
    found = ranked_search.search(spark, path, spark.createDataFrame([(*i, "own") for i in items], ITEMS), top)
    return sorted(tuple(r) for r in found.collect())


@pytest.fixture
def docs() -> list[tuple]:
    draw = random.Random(8)
    words = [f"w{int(draw.paretovariate(0.7))}" for _ in range(3000)] + ["É", "漢字", "x\x1cy", "A-b", "Wort", "1a"]
    made = [(d, " ".join(draw.choices(words, k=draw.choice([1, 5, 40, 300])))) for d in range(300)]
    odd = [(900, None), (901, ""), (902, " -,- "), (None, "w1 w2"), (7, "w1 w2 w3"), (7, "w1 w2 w3"), (903, "w1 " * 30_000)]
    return made + odd


def test_ranks_and_scores_match_a_plain_search(spark, docs):
    items = [(i, docs[i * 7][1]) for i in range(30)] + [(40, None), (41, "unheard"), (42, "W1 w1 É wort"), (42, "w2"), (None, "w1")]
    assert _search(spark, docs, items, 10) == _plain_search(docs, items, 10)


def test_segments_and_blocks_of_queries_change_nothing(spark, docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 3)
    items = [(i, docs[i * 11][1]) for i in range(8)]
    assert _search(spark, docs, items, 5) == _plain_search(docs, items, 5)
    texts = [(list(ids), texts.to_pylist()) for ids, texts in _segments_of(docs, 2000)]
    assert [i for ids, _ in texts for i in ids] == [d for d, _ in docs if d is not None] and len(texts) > 10


def _segments_of(docs: list[tuple], size: int):
    import pyarrow as pa

    rows = [(d, t) for d, t in docs if d is not None]
    batch = pa.RecordBatch.from_arrays([pa.array([d for d, _ in rows]), pa.array([t for _, t in rows])], ["doc_id", "text"])
    before, ranked_search.SEGMENT_BYTES = ranked_search.SEGMENT_BYTES, size
    try:
        return list(ranked_search._segments(iter([batch])))
    finally:
        ranked_search.SEGMENT_BYTES = before


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])])
def test_nothing_to_search_finds_nothing(spark, docs, items):
    assert _search(spark, docs, items, 5) == []
