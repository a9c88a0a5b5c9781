"""Removal of long byte strings that already occurred earlier in a corpus.

A byte goes if some string of ``length`` bytes that covers it also starts
earlier: in a document with a smaller id, or earlier in the same one.

Sorting every suffix of a large corpus would move many times its size. Equal
strings of ``length`` bytes, however, hold the same q-gram of least hash at the
same place, so it is enough to bucket suffixes at those places:

1. The windows of a document fall into runs that share their least q-gram. Each
   run goes to the bucket of that q-gram.
2. Buckets are refined by an identifier of all the text the run's windows span.
   A run that equals an earlier one is covered as a whole; a run alone in its
   bucket repeats nothing.
3. Runs of buckets that hold several texts are cut into blocks of eight windows.
   A block goes to the bucket of the bytes that all its windows share, and the few
   bytes on either side tell its windows apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.llm.columns import unused_name

GRAM = 32
BLOCK = 8
PIECE = 1 << 18  # window starts handled at a time; bounds memory for very long texts
MULTIPLIER = 0x9E3779B97F4A7C15 | 1
RUNS = "bucket long, text_id long, doc_id long, place long, start long, stop long"
BLOCKS = "shared long, before long, after long, doc_id long, origin long, first int, last int"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Grams:
    """Hashes of all q-grams of a text, from prefix sums of a polynomial modulo 2**64."""

    def __init__(self, gram: int, length: int):
        self.gram, self.span = gram, length - gram + 1
        size = PIECE + length
        self.up = _powers(MULTIPLIER, size + 1)
        self.down = _powers(pow(MULTIPLIER, -1, 1 << 64), size + 1)

    def runs(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Of a text of at least ``length`` bytes: q-gram hash, its place, first and last+1 window start of each run."""
        n = len(data)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:n], out=sums[1:])
        hashes = (sums[self.gram:] - sums[: -self.gram]) * self.down[: n - self.gram + 1]
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        # Hash above, place below: the least key is the leftmost least q-gram.
        keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= self.span:
            keys = np.minimum(keys[:-width], keys[width:])
            width *= 2
        if rest := self.span - width:
            keys = np.minimum(keys[:-rest], keys[rest:])
        place = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        return hashes[place[first]], place[first], first, np.append(first[1:], len(place))


def _runs(length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = _Grams(gram, length)
        for batch in batches:
            found: list[tuple[np.ndarray, ...]] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = (text.as_py() or "").encode()
                for at in range(0, len(data) - length + 1, PIECE):
                    part = data[at : at + PIECE + length - 1]
                    bucket, place, first, last = grams.runs(np.frombuffer(part, np.uint8))
                    spans = zip(first.tolist(), (last + (length - 1)).tolist(), (place - first).tolist())
                    ids = np.array([xxhash.xxh3_64_intdigest(part[a:b], c) for a, b, c in spans], dtype=np.uint64)
                    found.append((bucket, ids, np.full(len(ids), doc), place + at, first + at, last + at))
            if found:
                yield _first_here(*map(np.concatenate, zip(*found)))

    return run


def _first_here(bucket, ids, doc, place, start, stop) -> pa.RecordBatch:
    """Runs of one batch; those that repeat an earlier one of the batch are merged and have no text_id."""
    order = np.lexsort((start, doc, ids))
    a, b = order[:-1], order[1:]
    head = np.concatenate(([True], ids[b] != ids[a]))
    leader = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
    again = np.zeros(len(order), dtype=bool)
    again[order] = (doc[order] != doc[leader]) | (start[order] != start[leader])
    own = ~again
    i = np.flatnonzero(again)
    if len(i):  # runs of a document stand next to each other, so covered stretches are neighbours
        new = np.concatenate(([True], (np.diff(i) > 1) | (doc[i[1:]] != doc[i[:-1]]) | (start[i[1:]] != stop[i[:-1]])))
        heads = np.flatnonzero(new)
        tails = np.append(heads[1:], len(i)) - 1
        merged_doc, merged_start, merged_stop = doc[i[heads]], start[i[heads]], stop[i[tails]]
    else:
        merged_doc = merged_start = merged_stop = np.array([], dtype=np.int64)
    k = len(merged_doc)
    spread = merged_doc.astype(np.uint64) * np.uint64(MULTIPLIER) + merged_start.astype(np.uint64)
    text_id = pa.array(np.concatenate((ids[own].view(np.int64), np.zeros(k, np.int64))), mask=np.arange(own.sum() + k) >= own.sum())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate((bucket[own], spread)).view(np.int64)),
            text_id,
            pa.array(np.concatenate((doc[own], merged_doc)).astype(np.int64)),
            pa.array(np.concatenate((place[own], merged_start)).astype(np.int64)),
            pa.array(np.concatenate((start[own], merged_start)).astype(np.int64)),
            pa.array(np.concatenate((stop[own], merged_stop)).astype(np.int64)),
        ],
        ["bucket", "text_id", "doc_id", "place", "start", "stop"],
    )


def _blocks(length: int):
    """Blocks of the windows of a document's runs: the bytes that all share, and those before and after."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[np.ndarray, ...]] = []
            for doc, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                place, start, stop = (runs.values.field(i).to_numpy() for i in range(3))
                head = (start - place) // BLOCK
                count = (stop - 1 - place) // BLOCK - head + 1
                run_of = np.repeat(np.arange(len(place)), count)
                step = np.arange(len(run_of)) - np.repeat(np.cumsum(count) - count, count)
                origin = place[run_of] + (head[run_of] + step) * BLOCK
                data = text.as_py().encode()
                side = np.frombuffer(bytes(BLOCK) + data + bytes(2 * BLOCK), np.uint8)
                before = sum(side[origin + BLOCK + k].astype(np.int64) << 8 * k for k in range(BLOCK - 1))
                after = sum(side[np.minimum(origin + BLOCK + length + k, len(side) - 1)].astype(np.int64) << 8 * k for k in range(BLOCK - 1))
                shared = [xxhash.xxh3_64_intdigest(data[o + BLOCK - 1 : o + length]) for o in origin.tolist()]
                found.append(
                    (
                        np.array(shared, dtype=np.uint64).view(np.int64),
                        before,
                        after,
                        np.full(len(origin), doc),
                        origin,
                        np.maximum(start[run_of] - origin, 0).astype(np.int32),
                        np.minimum(stop[run_of] - 1 - origin, BLOCK - 1).astype(np.int32),
                    )
                )
            if found:
                columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["shared", "before", "after", "doc_id", "origin", "first", "last"])

    return run


def repeated_windows(docs: DataFrame, length: int = 100) -> DataFrame:
    """Starts of ``length``-byte strings that also start earlier: (doc_id, start, stop), ``stop`` excluded.

    ``docs`` has doc_id and text; rows without either have none. Rows that repeat
    a doc_id must repeat its text and do not count as earlier than each other.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    runs = docs.mapInArrow(_runs(length, GRAM), RUNS)
    bucket = Window.partitionBy("bucket")
    same = Window.partitionBy("bucket", "text_id").orderBy("doc_id", "start")
    runs = (
        runs.withColumn("mixed", F.min("text_id").over(bucket) != F.max("text_id").over(bucket))
        .withColumn("covered", F.isnull("text_id") | (F.rank().over(same) > 1))
        .where("mixed or covered")
        .select("doc_id", "place", "start", "stop", "covered")
        .checkpoint()
    )
    covered = runs.where("covered").select("doc_id", "start", "stop")

    open_runs = runs.where("not covered").groupBy("doc_id").agg(F.collect_set(F.struct("place", "start", "stop")).alias("runs"))
    blocks = docs.join(open_runs, "doc_id").select("doc_id", "text", "runs").mapInArrow(_blocks(length), BLOCKS)
    window = F.expr("explode(sequence(first, last))").alias("i")
    windows = (
        blocks.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("shared")))
        .where("n > 1")
        .select("shared", "before", "after", "doc_id", "origin", window)
        .select(
            "shared",
            "i",
            F.expr("shiftrightunsigned(before, 8 * i)").alias("before"),
            F.expr("after & (shiftleft(1L, 8 * i) - 1)").alias("after"),
            "doc_id",
            (F.col("origin") + F.col("i")).alias("start"),
        )
    )
    same = Window.partitionBy("shared", "i", "before", "after").orderBy("doc_id", "start")
    single = windows.withColumn("place_in_line", F.rank().over(same)).where("place_in_line > 1")
    return covered.unionByName(single.select("doc_id", "start", (F.col("start") + 1).alias("stop")))


def _cut(length: int, characters: bool):
    kind = "struct<kept: binary, n_bytes: long, n_removed: long, n_spans: long>"

    @F.arrow_udf(kind)
    def cut(text: pa.Array, windows: pa.Array) -> pa.Array:
        out = []
        for t, w in zip(text, windows):
            data = (t.as_py() or "").encode()
            if not w.is_valid:
                out.append((data, len(data), 0, 0))
                continue
            change = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(change, w.values.field(0).to_numpy(), 1)
            np.add.at(change, w.values.field(1).to_numpy() + (length - 1), -1)
            gone = np.cumsum(change[:-1]) > 0
            if characters:
                first = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
                whole = np.logical_and.reduceat(gone, first)
                gone = np.repeat(whole, np.diff(np.append(first, len(data))))
            spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            out.append((kept, len(data), len(data) - len(kept), spans))
        kept, *counts = zip(*out) if out else ((),) * 4
        arrays = [pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in counts)]
        return pa.StructArray.from_arrays(arrays, ["kept", "n_bytes", "n_removed", "n_spans"])

    return cut


def remove_repeats(docs: DataFrame, length: int = 100, characters: bool = False) -> DataFrame:
    """``docs`` with what is left of each text, in UTF-8, as ``kept``, and n_bytes, n_removed and n_spans.

    ``n_spans`` counts the removed stretches. With ``characters``, a character of
    several bytes stays unless all of them repeat, so ``kept`` is valid text. A NULL text counts as empty; a row
    without doc_id keeps its text and is no copy of any other. Columns that
    already have these names are replaced.
    """
    known = docs.where("doc_id is not null")
    found, left = unused_name(docs, "windows"), unused_name(docs, "cut")
    windows = repeated_windows(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias(found))
    nothing = F.lit(None).cast(windows.schema[found].dataType)
    rows = known.join(windows, "doc_id", "left").unionByName(docs.where("doc_id is null").withColumn(found, nothing))
    rows = rows.withColumn(left, _cut(length, characters)("text", found))
    names = ("kept", "n_bytes", "n_removed", "n_spans")
    return rows.withColumns({n: F.col(left)[n] for n in names}).drop(left, found)
