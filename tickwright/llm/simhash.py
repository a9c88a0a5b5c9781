"""Near-duplicate documents by SimHash, found with vantage-point trees.

Two 64-bit fingerprints that differ in at most d bits differ in at most d/3 bits
in one of three slices of theirs. Each slice has a vantage-point tree, which
sends a fingerprint to one leaf by its Hamming distances to the tree's vantage
points. A search visits a branch only if the triangle bound lets the branch hold
something near enough, so most leaves are never visited. Leaves are the shards
in which pairs are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.graph import connected_components

SEED = 42
SLICES = ((0, 22), (22, 21), (43, 21))  # first bit and width
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
LEAF = 1000
SAMPLE = 60_000
TILE = 1 << 22


def shingles(text: str | None, words: int) -> list[bytes]:
    """Runs of ``words`` words joined by spaces; all words if there are fewer, nothing if there are none."""
    found = (text or "").encode().translate(LOWER).split()  # at ASCII white space only
    if not found:
        return []
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]).tolist()
    starts = [0, *ends[:-1]]
    return [line[a : b - 1] for a, b in zip(starts, ends[words - 1 :] or ends[-1:])]


def simhash(parts: list[bytes]) -> int:
    """Each bit is set if it is set in over half of the hashes of ``parts``."""
    total = np.zeros(64, dtype=np.int64)
    for at in range(0, len(parts), 65_536):
        hashes = np.array([xxhash.xxh64_intdigest(p, SEED) for p in parts[at : at + 65_536]], dtype=np.uint64)
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(parts), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """The fingerprint of every text: (doc_id, fingerprint), as a signed 64-bit integer; zero if it has no word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(shingles(t.as_py(), words)) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, dtype=np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


class VantageTree:
    """A complete tree over one slice of fingerprints, fitted to a sample of them."""

    def __init__(self, sample: np.ndarray, first: int, width: int, depth: int):
        self.first, self.mask, self.depth = np.uint64(first), np.uint64((1 << width) - 1), depth
        self.points = np.zeros((1 << depth) - 1, dtype=np.uint64)
        self.limits = np.zeros((1 << depth) - 1, dtype=np.int64)
        draw = np.random.default_rng(first)
        groups = [self.slice(sample)]
        for node in range(len(self.points)):
            own = groups[node]
            if len(own):
                self.points[node] = own[draw.integers(len(own))]
                away = np.bitwise_count(own ^ self.points[node]).astype(np.int64)
                ordered = np.sort(away)
                # Of the two limits next to the median, the one that halves the sample better.
                middle = ordered[len(own) // 2]
                self.limits[node] = min((middle, middle - 1), key=lambda m: abs(2 * np.searchsorted(ordered, m, "right") - len(own)))
                inner = away <= self.limits[node]
                groups += [own[inner], own[~inner]]
            else:
                groups += [own, own]
        self.sampled = np.array([len(g) for g in groups[-(1 << depth) :]])

    def slice(self, values: np.ndarray) -> np.ndarray:
        return (values >> self.first) & self.mask

    def visits(self, values: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row and leaf of each visit that a search within ``reach`` bits makes, and whether the row lives there."""
        own = self.slice(values)
        row, node, home = np.arange(len(values)), np.zeros(len(values), dtype=np.int64), np.ones(len(values), dtype=bool)
        for _ in range(self.depth):
            away = np.bitwise_count(own[row] ^ self.points[node]).astype(np.int64)
            inner, outer = away - reach <= self.limits[node], away + reach > self.limits[node]
            inside = away <= self.limits[node]
            row = np.concatenate((row[inner], row[outer]))
            home = np.concatenate(((home & inside)[inner], (home & ~inside)[outer]))
            node = np.concatenate((2 * node[inner] + 1, 2 * node[outer] + 2))
        return row, node - len(self.points), home


def _visits(trees: list[VantageTree], pieces: list[np.ndarray], reach: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, values = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            for number, (tree, split) in enumerate(zip(trees, pieces)):
                row, leaf, home = tree.visits(values, reach)
                lives = np.empty(len(values), dtype=np.int64)
                lives[row[home]] = leaf[home]
                # Either of two rows may find the other: leave it to the one that lives in the earlier leaf.
                keep = leaf >= lives[row]
                row, leaf, home = row[keep], leaf[keep], home[keep]
                # The rows of a crowded leaf are dealt to several pieces; each search visits all of them.
                of, step = _repeat(split[leaf])
                row, leaf, home = row[of], leaf[of], home[of]
                home = home & (ids[row] % split[leaf] == step)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf * len(trees) + number), pa.array(step), pa.array(ids[row]), pa.array(values[row].view(np.int64)), pa.array(home)],
                    ["leaf", "piece", "id", "fingerprint", "home"],
                )

    return run


def _repeat(times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    of = np.repeat(np.arange(len(times)), times)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(times) - times, times)


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of a[i] and b[i]; a label is the least index of a group."""
    while len(a):
        high, low = np.maximum(label[a], label[b]), np.minimum(label[a], label[b])
        apart = high != low
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while (label != (nearer := label[label])).any():
            label[:] = nearer


def _near(distance: int):
    """Links within one piece of a leaf: each row with the first of its group, never all pairs."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("home", ascending=False)
        ids, values = rows["id"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
        homes, label = int(rows["home"].sum()), np.arange(len(rows))
        wide = max(1, min(homes, 2048))
        for a in range(0, homes, wide):
            for b in range(a, len(rows), TILE // wide):
                some = values[a : min(a + wide, homes), None] ^ values[None, b : b + TILE // wide]
                i, j = np.nonzero(np.bitwise_count(some) <= distance)
                i, j = i + a, j + b
                _join(label, i[i < j], j[i < j])
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pd.DataFrame({"a": ids[linked], "b": ids[label[linked]]})

    return run


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all ids whose distinct fingerprints differ in ``distance`` bits or fewer.

    ``prints`` has id and fingerprint, each fingerprint once. Two ids within
    ``distance`` are connected by the links, though not always directly.
    """
    count = prints.count()
    depth = max(0, min(14, int(np.ceil(np.log2(max(count, 1) / LEAF)))))
    drawn = prints.select("fingerprint").sample(min(1.0, SAMPLE / max(count, 1)), seed=1).limit(2 * SAMPLE).toPandas()
    sample = drawn["fingerprint"].to_numpy(dtype=np.int64).view(np.uint64)
    trees = [VantageTree(sample, first, width, depth) for first, width in SLICES]
    weight = count / max(len(sample), 1)
    pieces = [np.maximum(1, np.ceil(t.sampled * weight / (8 * LEAF)).astype(np.int64)) for t in trees]
    visits = prints.select("id", "fingerprint").mapInArrow(
        _visits(trees, pieces, distance // len(SLICES)), "leaf long, piece long, id long, fingerprint long, home boolean"
    )
    return visits.groupBy("leaf", "piece").applyInPandas(_near(distance), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Every document's fingerprint and group: (doc_id, fingerprint, component_id).

    Documents whose fingerprints differ in ``distance`` bits or fewer are linked;
    ``component_id`` is the smallest doc_id that links lead to. Texts without a
    word have fingerprint zero and are linked like any other. A row without a
    doc_id has no component.
    """
    prints = fingerprints(docs, words).checkpoint()
    distinct = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id")).checkpoint()
    groups = connected_components(near_links(distinct, distance))
    found = distinct.join(groups, distinct["id"] == groups["vertex"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    rows = prints.join(found, "fingerprint", "left")
    return rows.select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
