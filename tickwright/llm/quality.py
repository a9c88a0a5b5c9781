"""Quality rules for documents, and an isolation forest over what the rules measure.

Plain rules reject documents that are too short or repeat themselves. What they
measure also feeds a forest of random splits: a document that few splits set
apart from all others is unusual. Labelled documents decide from which score on
unusual means poor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_distinct")
STATISTICS = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
UPPER = bytes(range(65, 91))
MARKS = b"!?=_~^+\\/{}[]"
N_FEATURES = 7
SCORE_STEPS = 10_000


def _repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur more than once."""
    if len(words) < 4:
        return 0
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) > 2_000_000:  # keep the key of a triple within 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, counts = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[which] > 1)
    inside = np.zeros(len(words), dtype=bool)
    for k in range(3):
        inside[again + k] = True
    return int(inside.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The rule statistics of one text, in the order of COUNTS; a missing text has no words."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]

    def held(what: bytes) -> int:
        return len(data) - len(data.translate(None, what))

    return (
        len(words),
        len(text) - held(SPACE),
        held(SYMBOLS),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        held(UPPER),
        held(MARKS),
        len(set(words)),
    )


def rule_statistics(docs: DataFrame) -> DataFrame:
    """What the quality rules measure, for every text: doc_id and COUNTS."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([measure(t.as_py()) for t in batch.column(1)], dtype=np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T)], ["doc_id", *COUNTS])

    return docs.select("doc_id", "text").mapInArrow(run, STATISTICS)


def features(counts: np.ndarray) -> np.ndarray:
    """Shares that do not depend on a text's length, from rows of COUNTS."""
    words, chars, symbols, lines, repeats, upper, marks, distinct = counts.T.astype(float)
    words, chars = np.maximum(words, 1), np.maximum(chars, 1)
    return np.column_stack((chars / words, symbols / chars, lines / words, repeats / words, upper / chars, marks / chars, distinct / words**0.8))


class Deviation:
    """How far each feature lies outside the range from ``low`` to ``high``, above or below; 0 within it."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.low, self.high = np.asarray(low), np.asarray(high)
        self.width = np.maximum(self.high - self.low, 1e-3)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        beyond = (np.minimum(rows, self.low) - self.low + np.maximum(rows, self.high) - self.high) / self.width
        return np.sign(beyond) * np.log1p(np.abs(beyond))


class IsolationForest:
    """Random trees, each over a few random rows; the shorter a row's path through them, the more unusual it is.

    Splits are drawn from a range that is wider than the sample's by 1 at both ends,
    so they also set apart values that the sample lacks.
    """

    def __init__(self, sample: np.ndarray, trees: int = 200, rows: int = 256, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.depth = int(np.ceil(np.log2(max(2, min(rows, len(sample))))))
        size = (2 << self.depth) - 1
        self.column = np.full((trees, size), -1)
        self.limit = np.zeros((trees, size))
        self.length = np.zeros((trees, size))
        self.usual = self._usual(min(rows, len(sample)))
        for t in range(trees):
            own = sample[draw.choice(len(sample), min(rows, len(sample)), replace=False)]
            self._grow(draw, t, 0, 0, own)

    @staticmethod
    def _usual(n: int) -> float:
        """Mean path length of an unsuccessful search among n rows."""
        return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n

    def _grow(self, draw: np.random.Generator, tree: int, node: int, depth: int, own: np.ndarray) -> None:
        if len(own) < 2 or depth == self.depth:
            self.length[tree, node] = depth + self._usual(len(own))
            return
        column = draw.integers(own.shape[1])
        limit = draw.uniform(own[:, column].min() - 1, own[:, column].max() + 1)
        self.column[tree, node], self.limit[tree, node] = column, limit
        left = own[:, column] <= limit
        self._grow(draw, tree, 2 * node + 1, depth + 1, own[left])
        self._grow(draw, tree, 2 * node + 2, depth + 1, own[~left])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1: about 0.5 and below for usual rows, near 1 for rows that one split sets apart."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for column, limit, length in zip(self.column, self.limit, self.length):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                split = column[node]
                below = rows[every, split] <= limit[node]
                node = np.where(split < 0, node, 2 * node + 2 - below)
            total += length[node]
        return 2.0 ** (-total / len(self.column) / max(self.usual, 1e-9))


def calibrate(limits: np.ndarray, good: np.ndarray, poor: np.ndarray, lost: float = 0.01) -> float:
    """The limit that tells labelled documents apart best, losing at most a share ``lost`` of good ones.

    ``limits`` ascend; ``good`` and ``poor`` count the documents with scores up to each and above the one before.
    """
    if not good.sum() or not poor.sum():
        return float("inf")
    kept_good = np.cumsum(good) / good.sum()
    caught = 1 - np.cumsum(poor) / poor.sum()
    gain = np.where(kept_good >= 1 - lost, caught + kept_good, -1)
    return float(limits[gain.argmax()])


def usual_range(counts: DataFrame, outside: float = 0.001) -> Deviation | None:
    """The range of each feature that all but a share ``outside`` of the rows keep to at either end; None without rows."""

    @F.arrow_udf("array<double>")
    def shares(*columns: pa.Array) -> pa.Array:
        return pa.array(list(features(np.column_stack([c.to_numpy() for c in columns]))), pa.list_(pa.float64()))

    rows = counts.select(shares(*COUNTS).alias("f"))
    ends = [F.percentile_approx(F.col("f")[i], [outside, 1 - outside], 100_000) for i in range(N_FEATURES)]
    found = rows.agg(*ends).first()
    return None if found[0] is None else Deviation(*np.array(found).T)


def judge_quality(docs: DataFrame, labels: DataFrame, trees: int = 200, tree_rows: int = 256) -> DataFrame:
    """Rule statistics of every document with base_failed, an anomaly score, and whether to keep it.

    A document fails the base rules with fewer than 50 words, or with over half of
    its words in repeated three-word windows. ``labels`` has doc_id and quality (1
    is good). What is usual and from which score on unusual means poor is
    worked out from all labelled documents; without labels of both kinds only the
    base rules reject. An isolation forest grows each tree from ``tree_rows``
    random documents, drawn here from all that pass the base rules.
    """
    counts = rule_statistics(docs).checkpoint()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    passed = counts.where(~failed)
    marked = passed.join(labels.select("doc_id", "quality").where("quality is not null"), "doc_id")
    deviation = usual_range(marked.where("quality = 1")) or usual_range(passed)
    share = min(1.0, 1.1 * trees * tree_rows / max(passed.count(), 1))
    drawn = features(passed.sample(share, seed=3).select(*COUNTS).toPandas().to_numpy())
    forest = IsolationForest(deviation(drawn), trees, tree_rows) if len(drawn) else None

    @F.arrow_udf("double")
    def anomaly(*columns: pa.Array) -> pa.Array:
        rows = np.column_stack([c.to_numpy() for c in columns])
        return pa.array(forest.score(deviation(features(rows))) if forest else np.zeros(len(rows)))

    # Scores are counted in steps, so that any number of labelled documents gives a small table.
    step = F.ceil(anomaly(*COUNTS) * SCORE_STEPS).alias("step")
    scored = marked.select(step, (F.col("quality") == 1).cast("long").alias("good"))
    told = scored.groupBy("step").agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("poor")).orderBy("step").toPandas()
    limit = calibrate(told["step"].to_numpy() / SCORE_STEPS, told["good"].to_numpy(), told["poor"].to_numpy())
    judged = counts.withColumn("base_failed", failed).withColumn("anomaly", anomaly(*COUNTS))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.ceil(F.col("anomaly") * SCORE_STEPS) / SCORE_STEPS <= F.lit(limit)))
