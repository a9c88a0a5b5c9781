"""Context-triggered piecewise hashes: fingerprints that stay alike when parts of a text change.

A hash of the last seven bytes decides where a text is cut, so an edit moves only
the cuts near it. Each chunk gives one letter. The block size, twice the smallest
expected chunk, doubles with the text's length. A stretch that has no such hash, as
in lines repeated over and over, is cut at its least ones. A fingerprint holds the
letters for two neighbouring block sizes: ``block:letters:letters at twice the block``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
WINDOW = 7
LEAST_BLOCK = 3
LONGEST = 64
MULTIPLIER = 0x9E3779B97F4A7C15
PART = 1 << 20


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    def up(base: int) -> np.ndarray:
        out = np.full(PART, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return up(MULTIPLIER), up(pow(MULTIPLIER, -1, 1 << 64))


def _hashes(part: np.ndarray) -> np.ndarray:
    """A hash of the last seven bytes at every place."""
    part = part.astype(np.uint32)
    h = part.copy()
    for k in range(1, WINDOW):
        h[k:] += part[:-k] * np.uint32(pow(0x01000193, k, 1 << 32))
    h ^= h >> np.uint32(15)
    h *= np.uint32(0x2C1B3C6D)
    return h ^ (h >> np.uint32(12))


def _cuts(data: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Ends of chunks for a block size, and the window hash at each: a larger block keeps those with a smaller hash."""
    ends, hashes = [], []
    for at in range(0, len(data), PART):
        h = _hashes(data[max(0, at - WINDOW + 1) : at + PART])
        found = np.flatnonzero(h < np.uint32((1 << 32) // block - 1))
        found = found[found >= at - max(0, at - WINDOW + 1)]
        ends.append(found + max(0, at - WINDOW + 1) + 1)
        hashes.append(h[found])
    return np.concatenate(ends), np.concatenate(hashes)


def _filled(data: np.ndarray, ends: np.ndarray, block: int) -> np.ndarray:
    """``ends``, and more of them in every chunk of over eight blocks: at the least window hash between one and two blocks on."""
    edges = np.concatenate(([0], ends, [len(data)]))
    more = []
    for gap in np.flatnonzero(np.diff(edges) > 8 * block):
        at, stop = int(edges[gap]), int(edges[gap + 1])
        while stop - at > 2 * block:
            before = min(WINDOW - 1, at + block - 1)
            at += block + int(_hashes(data[at + block - 1 - before : at + 2 * block - 1])[before:].argmin())
            more.append(at)
    return np.union1d(ends, np.array(more, dtype=ends.dtype)) if more else ends


def _letters(data: np.ndarray, ends: np.ndarray) -> str:
    """One letter for the bytes of each chunk."""
    if not len(data):
        return ""
    starts = np.concatenate(([0], ends[ends < len(data)]))
    up, down = _powers()
    totals = np.zeros(len(starts), dtype=np.uint64)
    for at in range(0, len(data), PART):
        part = data[at : at + PART].astype(np.uint64) + np.uint64(1)
        first = max(0, int(np.searchsorted(starts, at, "right")) - 1)
        last = int(np.searchsorted(starts, at + len(part)))
        inside = np.maximum(starts[first:last] - at, 0)
        sums = np.add.reduceat(part * up[: len(part)], inside)
        # Count from the chunk's start, wherever it lies, so that equal chunks have equal sums.
        shift = down[inside]
        carried = np.array([pow(MULTIPLIER, int(max(0, at - starts[first])), 1 << 64)] + [1] * (last - first - 1), dtype=np.uint64)
        totals[first:last] += sums * shift * carried
    # Equal chunks in a row spell out eight letters, so that two texts of one repeated line each differ.
    places = np.arange(len(totals))
    new = np.concatenate(([True], totals[1:] != totals[:-1]))
    totals += ((places - np.maximum.accumulate(np.where(new, places, 0))) % 8).astype(np.uint64) * np.uint64(MULTIPLIER)
    totals ^= totals >> np.uint64(32)
    totals *= np.uint64(0xD6E8FEB86659FD93)
    return LETTERS[(totals >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def fingerprint(text: str | None) -> str:
    """The fingerprint of a text; an empty or missing one has no letters."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if not len(data):
        return f"{LEAST_BLOCK}::"
    block = LEAST_BLOCK
    while block * LONGEST < len(data):
        block *= 2
    least = max(LEAST_BLOCK, block // 8)  # chunks of at most eight such blocks give enough letters for any text
    ends, hashes = _cuts(data, least)

    def at(size: int) -> np.ndarray:
        return _filled(data, ends[hashes < (1 << 32) // size - 1], size)

    while block > least and len(at(block)) < LONGEST // 2:
        block //= 2
    return f"{block}:{_letters(data, at(block))}:{_letters(data, at(2 * block))}"


def _alike(a: Column, b: Column) -> Column:
    """One less the edits per letter; zero without seven letters in a row in common."""

    def runs(s: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(s) - 6, F.lit(1))), lambda i: F.substring(s, i, F.lit(7)))

    share = 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b))
    return F.when(a == b, 1.0).when(F.arrays_overlap(runs(a), runs(b)), share).otherwise(0.0)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1, by the edit distance of letters made at the same block size."""
    a, b = F.split(a, ":"), F.split(b, ":")
    x, y = a[0].cast("long"), b[0].cast("long")
    return (
        F.when(x == y, F.greatest(_alike(a[1], b[1]), F.when((a[2] != "") & (b[2] != "") & (a[1] != b[1]), _alike(a[2], b[2])).otherwise(0.0)))
        .when(x == 2 * y, _alike(a[1], b[2]))
        .when(y == 2 * x, _alike(a[2], b[1]))
        .otherwise(0.0)
    )


def _neighbours(docs: DataFrame, rows: int = 4000) -> DataFrame:
    """``docs`` dealt to ranges of doc_id; each range also borrows the row that follows its last one, downwards."""
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"))
    count = keyed.count()
    sample = keyed.select("key").sample(min(1.0, 100_000 / max(count, 1)), seed=1).toPandas()["key"].sort_values().to_numpy()
    parts = max(1, min(count // rows, len(sample) // 10))
    bounds = np.unique(sample[np.arange(1, parts) * len(sample) // parts]) if len(sample) else sample

    @F.arrow_udf("long")
    def part(key: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, key.to_numpy(), "right"))

    heads = keyed.select("key", part("key").alias("part")).groupBy("part").agg(F.max("key").alias("key")).orderBy("part").collect()
    # The greatest key of a range follows the least one of the range above; after the very last comes the first.
    after = {row.key: heads[(i + 1) % len(heads)].part for i, row in enumerate(heads)}

    @F.arrow_udf("array<struct<part: long, borrowed: boolean>>")
    def places(key: pa.Array) -> pa.Array:
        own = np.searchsorted(bounds, key.to_numpy(), "right").tolist()
        return pa.array(
            [[{"part": p, "borrowed": False}] + ([{"part": after[k], "borrowed": True}] if k in after else []) for k, p in zip(key.to_pylist(), own)],
            pa.list_(pa.struct([("part", pa.int64()), ("borrowed", pa.bool_())])),
        )

    dealt = keyed.withColumn("place", F.explode(places("key"))).select("place.*", "doc_id", "text", "key")
    return dealt.repartition("part").sortWithinPartitions("part", "borrowed", F.desc("key"), "text")


FINGERPRINTS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, next_fingerprint string"


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited copy and of the next document, by descending doc_id.

    The edited copy has the last half of its characters, rounded down, replaced by
    as many of the first characters of the next document. After the last document
    comes the first. A NULL text is empty; a row without a doc_id comes last.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        for batch in batches:
            out = []
            part, borrowed, ids, texts = (c.to_pylist() for c in batch.columns[:4])
            for row in zip(part, borrowed, ids, texts):
                text = row[3] or ""
                own = fingerprint(text)
                if held and held[0] == row[0] and not held[1]:
                    _, _, doc, before, print_before = held
                    half = len(before) // 2
                    edited = before[: len(before) - half] + text[:half]
                    digest = hashlib.sha256(edited.encode()).hexdigest()
                    out.append((doc, len(before), digest, print_before, fingerprint(edited), own))
                held = (row[0], row[1], row[2], text, own)
            if out:
                kinds = (pa.int64(), pa.int64(), *[pa.string()] * 4)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                    ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"],
                )

    return _neighbours(docs).select("part", "borrowed", "doc_id", "text").mapInArrow(run, FINGERPRINTS)
