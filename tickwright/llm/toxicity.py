"""Toxicity of documents from their nearest labelled examples.

A document is a TF-IDF vector over word beginnings and whole words that toxic
examples use far more than others do. Its score is a vote of the examples with the
highest cosine, weighted by it, and a curve fitted to labelled documents that took no
part in learning turns votes into probabilities. The examples are a sparse inverted index in blocks:
for each term a block keeps its greatest weight, so the search skips every block
that cannot hold a closer example and still finds the exact nearest ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGINNINGS = (4, 5, 6)  # bytes of a word that also count as a term
LEAST_EXAMPLES = 3  # toxic examples that must hold a term before it counts as evidence
BLOCK = 64
NEIGHBOURS = 15
DOUBT = 3.0  # weight of the vote of examples without any term
KEEP = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _plain(text: str | None) -> str:
    """Lower-case UTF-8 bytes, each as one character, with one space for every other sign and at both ends."""
    return f" {(text or '').lower().encode().translate(KEEP).decode('latin-1')} "


def _terms(text: str | None) -> set[str]:
    words = set(_plain(text).split(" ")) - {""}
    return {f" {w} " for w in words}.union(*({f" {w[:n]}" for w in words if len(w) > n} for n in BEGINNINGS))


def telling_terms(texts: list[str | None], toxic: np.ndarray) -> list[str]:
    """Terms of at least LEAST_EXAMPLES toxic examples that occur in those over ten times as often as in the others."""
    bad = Counter()
    for text in (t for t, y in zip(texts, toxic) if y):
        bad.update(_terms(text))
    bad = {t: n for t, n in bad.items() if n >= LEAST_EXAMPLES}
    good = Counter()
    for text in (t for t, y in zip(texts, toxic) if not y):
        good.update(_terms(text) & bad.keys())
    return sorted(t for t, n in bad.items() if n * max(1, (~toxic).sum()) > 10 * good[t] * toxic.sum())


def term_counts(docs: DataFrame, terms: list[str]) -> DataFrame:
    """How often each text holds each of ``terms``: (doc_id, terms, counts), with the terms' numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        search = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            search.add_word(term, number)
        search.make_automaton()
        for batch in batches:
            found = [Counter(n for _, n in search.iter(_plain(t.as_py()))) if terms else {} for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([list(c) for c in found], pa.list_(pa.int32())), pa.array([list(c.values()) for c in found], pa.list_(pa.int32()))],
                ["doc_id", "terms", "counts"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, terms array<int>, counts array<int>")


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one span after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class ExampleIndex:
    """Labelled examples in blocks. A cell holds the weights of one term in one block, and the greatest of them."""

    def __init__(self, vectors: pd.DataFrame, toxic: np.ndarray, rarity: np.ndarray):
        self.rarity = rarity
        sizes = np.array([len(t) for t in vectors["terms"]], dtype=np.int64)
        self.prior = float(toxic[sizes == 0].mean()) if (sizes == 0).any() else 0.0
        vectors, ids, toxic = vectors[sizes > 0], vectors["doc_id"].to_numpy()[sizes > 0], toxic[sizes > 0]
        held = [np.asarray(t, dtype=np.int64) for t in vectors["terms"]]
        weights = [self._weigh(t, np.asarray(c)).astype(np.float32) for t, c in zip(held, vectors["counts"])]
        order = np.lexsort((ids, [t[w.argmax()] for t, w in zip(held, weights)])) if len(ids) else np.arange(0)  # alike examples share blocks
        self.ids, self.toxic = ids[order], toxic[order]
        self.n_blocks = -(-len(order) // BLOCK)

        rows = np.repeat(np.arange(len(order)), sizes[sizes > 0][order])
        terms = np.concatenate([np.zeros(0, dtype=np.int64), *(held[i] for i in order)])
        by_cell = np.lexsort((rows, terms))
        self.rows, self.weights = rows[by_cell], np.concatenate([np.zeros(0, dtype=np.float32), *(weights[i] for i in order)])[by_cell]
        cells, self.starts = np.unique(terms[by_cell] * max(1, self.n_blocks) + self.rows // BLOCK, return_index=True)
        self.sizes = np.diff(np.append(self.starts, len(self.rows)))
        self.greatest = np.maximum.reduceat(self.weights, self.starts) if len(cells) else self.weights
        self.block = cells % max(1, self.n_blocks)
        self.first = np.searchsorted(cells, np.arange(len(rarity) + 1) * max(1, self.n_blocks))  # cell of each term

    def _weigh(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.rarity[terms]
        return weights / (np.linalg.norm(weights) or 1.0)

    def nearest(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the nearest examples; among equals, those earlier in the index."""
        sizes = self.first[terms + 1] - self.first[terms]
        cells, weights = _spans(self.first[terms], sizes), np.repeat(self._weigh(terms, counts), sizes)
        by_block = np.argsort(self.block[cells], kind="stable")
        cells, weights = cells[by_block], weights[by_block]
        bound = np.bincount(self.block[cells], weights * self.greatest[cells], self.n_blocks)
        ends = np.searchsorted(self.block[cells], np.arange(self.n_blocks + 1))
        rows, cosines = np.zeros(0, dtype=np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or (len(cosines) == NEIGHBOURS and bound[block] < cosines[-1] - 1e-6):
                break
            own = slice(ends[block], ends[block + 1])
            sizes = self.sizes[cells[own]]
            at = _spans(self.starts[cells[own]], sizes)
            here = np.bincount(self.rows[at] - block * BLOCK, np.repeat(weights[own], sizes) * self.weights[at], BLOCK)
            rows = np.concatenate((rows, block * BLOCK + np.arange(BLOCK)))
            cosines = np.concatenate((cosines, here))
            best = np.lexsort((rows, -cosines))[:NEIGHBOURS]
            rows, cosines = rows[best], cosines[best]
        return rows[cosines > 0], cosines[cosines > 0]

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
        """Weighted share of toxic neighbours, and their doc_ids as evidence."""
        if not len(terms) or not len(self.ids):
            return self.prior, []
        rows, cosines = self.nearest(terms, counts)
        votes = float(cosines @ self.toxic[rows]) + DOUBT * self.prior
        return min(1.0, votes / (float(cosines.sum()) + DOUBT)), self.ids[rows].tolist()


class Calibration:
    """A logistic curve from votes to the probability of being toxic; without both kinds of rows, votes stay as they are."""

    def __init__(self, votes: np.ndarray, toxic: np.ndarray, weights: np.ndarray):
        self.curve = None
        if toxic.all() or not toxic.any():
            return
        target = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))  # never quite certain
        rows, weights = np.column_stack((votes, np.ones(len(votes)))), weights / weights.sum()
        self.curve = np.zeros(2)

        def loss(curve: np.ndarray) -> float:
            z = rows @ curve
            return float(weights @ (np.logaddexp(0, z) - target * z))

        for _ in range(100):
            p = self._logistic(rows)
            bend = (rows.T * (weights * p * (1 - p))) @ rows + 1e-9 * np.eye(2)
            step = np.linalg.solve(bend, rows.T @ (weights * (p - target)))
            while np.abs(step).max() > 1e-6 and loss(self.curve - step) > loss(self.curve):
                step /= 2
            self.curve = self.curve - step

    def _logistic(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.curve, -50, 50)))

    def __call__(self, votes: np.ndarray) -> np.ndarray:
        return votes if self.curve is None else self._logistic(np.column_stack((votes, np.ones(len(votes)))))


def score_toxicity(docs: DataFrame, labels: DataFrame, examples: int = 6000) -> DataFrame:
    """Toxicity of every document: (doc_id, score from 0 to 1, evidence as the doc_ids of the nearest examples).

    ``labels`` has doc_id and toxic (0 or 1); at most about ``examples`` of them
    are used, up to half of them toxic. A fifth of those is kept aside to calibrate the
    score, with each kind counting as much as it does in ``labels``. How rare a term is, is counted over all
    documents. A text without any telling term, such as an empty or NULL one,
    gets the score that fits the share of toxic documents among examples without one.
    """
    marked = labels.select("doc_id", "toxic").where("toxic is not null and doc_id is not null").dropDuplicates(["doc_id"])
    sizes = {bool(r["toxic"]): r["count"] for r in marked.groupBy("toxic").count().collect()}
    shares = {y: min(1.0, examples / 2 / max(n, 1)) for y, n in sizes.items()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, shares.get(True, 0.0)).otherwise(shares.get(False, 0.0))
    drawn = marked.where(draw < share).limit(2 * examples)  # few enough to go to every task that reads texts
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").toPandas()
    sample = sample.drop_duplicates("doc_id").drop_duplicates("text").sort_values("doc_id")
    sample["aside"] = np.random.default_rng(5).random(len(sample)) < 0.2
    taught = sample[~sample["aside"]]
    toxic = taught["toxic"].to_numpy() == 1
    terms = telling_terms(taught["text"].tolist(), toxic) if toxic.any() else []

    counts = term_counts(docs, terms).checkpoint()
    total = counts.count()
    holding = {r["term"]: r["count"] for r in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    rarity = np.array([1 + np.log((1 + total) / (1 + holding.get(t, 0))) for t in range(len(terms))])
    wanted = docs.sparkSession.createDataFrame(pd.DataFrame({"doc_id": sample["doc_id"].astype("int64")}), "doc_id long")
    vectors = counts.join(F.broadcast(wanted), "doc_id").dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id")
    known = sample.set_index("doc_id").reindex(vectors["doc_id"])
    toxic, aside = known["toxic"].to_numpy() == 1, known["aside"].to_numpy(dtype=bool)
    index = ExampleIndex(vectors[~aside], toxic[~aside], rarity)
    votes = np.array([index.score(np.array(t, dtype=np.int64), np.array(c))[0] for t, c in zip(vectors["terms"][aside], vectors["counts"][aside])])
    calibrated = Calibration(votes, toxic[aside], np.where(toxic[aside], 1 / shares.get(True, 1), 1 / shares.get(False, 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            found = [index.score(np.array(t, dtype=np.int64), np.array(c)) for t, c in pairs]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(calibrated(np.array([s for s, _ in found], dtype=float))), pa.array([e for _, e in found], pa.list_(pa.int64()))],
                ["doc_id", "score", "evidence"],
            )

    return counts.mapInArrow(run, "doc_id long, score double, evidence array<long>")
