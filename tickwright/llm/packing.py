"""Packing documents into training sequences of fixed length, with as few sequences as possible.

Only the histogram of piece lengths takes part in the optimisation, so its size
does not depend on the corpus. The configuration linear program asks how often to
use each pattern of lengths that fits into a sequence. Multiplicative weights
find a price for each length; a knapsack table over those prices finds the
patterns worth using. Rounding then uses each pattern as often as the lengths
that are left allow. Towards the end only odd lengths are left; best fit places as
few of the last pieces as it takes to save sequences. Afterwards every piece takes its place by its rank among
the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.llm.word_tokens import encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
ROUNDS = 60
STEP = 0.1
RANK_GROUPS = 64
SWITCHES = 32
ALIKE = 0.01  # patterns whose prices differ by less than this share of a sequence count as equal


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int = 1) -> DataFrame:
    """Each document's ids, end id included, cut into pieces of at most ``capacity``: their sizes and CRC-32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json, end_id).encode
        for batch in batches:
            rows = [
                (doc, k, at, len(ids[at : at + capacity]), zlib.crc32(ids[at : at + capacity]))
                for doc, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1)))
                for k, at in enumerate(range(0, len(ids), capacity))
            ]
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"]
                )

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def _knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Greatest total price of lengths that fit into each room from 0 to ``capacity``, any length any number of times."""
    best = np.zeros(capacity + 1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(int(lengths[0]) if len(lengths) else capacity + 1, capacity + 1):
        n = fitting[room]
        best[room] = max(best[room - 1], (best[room - lengths[:n]] + prices[:n]).max())
    return best


def _pattern(first: int, lengths: np.ndarray, prices: np.ndarray, left: np.ndarray, best: np.ndarray, capacity: int) -> dict[int, int]:
    """The dearest pattern that holds length number ``first`` and uses no length more often than is left."""
    uses = {first: 1}
    room = capacity - int(lengths[first])
    while n := int(np.searchsorted(lengths, room, "right")):
        worth = best[room - lengths[:n]] + prices[:n]
        worth[left[:n] <= 0] = -1
        for i, used in uses.items():
            if i < n and used >= left[i]:
                worth[i] = -1
        i = int(np.flatnonzero(worth >= worth.max() - ALIKE)[-1])  # of almost equals the longest: short pieces fill gaps later
        if worth[i] < 0:
            break
        uses[i] = uses.get(i, 0) + 1
        room -= int(lengths[i])
    return uses


def solve_patterns(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns that together hold ``counts`` pieces of each length: (times used, {length: pieces in it})."""
    order = np.argsort(lengths)
    lengths, left = np.asarray(lengths, dtype=np.int64)[order], np.asarray(counts, dtype=np.int64)[order].copy()
    if not len(lengths):
        return []
    demand = left / left.sum()
    weights = lengths / capacity
    average = np.zeros(len(lengths))
    for _ in range(ROUNDS):
        prices = weights / _knapsack(lengths, weights, capacity)[-1]  # now no pattern is worth more than one sequence
        average += prices
        best = _knapsack(lengths, prices, capacity)
        # What the dearest patterns hold, each drawn as often as the length it was found for is in demand.
        held = np.zeros(len(lengths))
        for first in np.unique(np.searchsorted(np.cumsum(demand), np.linspace(0.01, 0.99, 25))):
            uses = _pattern(int(first), lengths, prices, left, best, capacity)
            held[list(uses)] += list(uses.values())
        short = demand - held / held.sum()
        weights = weights * np.exp(STEP * np.clip(short / np.maximum(demand, held / held.sum()), -1, 1))
    prices = average / ROUNDS

    found: list[tuple[int, dict[int, int]]] = []
    tokens = int(lengths @ left)
    stages: list[tuple[int, np.ndarray]] = []  # patterns found so far and pieces left, every 1/SWITCHES of the tokens
    stale = 0
    while left.any():
        if stale == 0:
            live = np.flatnonzero(left)
            part, cost, rest, stale = lengths[live], prices[live], left[live], 200
            best = _knapsack(part, cost, capacity)
        stale -= 1
        if int(lengths @ left) * SWITCHES <= tokens * (SWITCHES - len(stages)):
            stages.append((len(found), left.copy()))
        first = int(np.flatnonzero(rest)[-1])
        uses = _pattern(first, part, cost, rest, best, capacity)
        times = min(int(rest[i]) // n for i, n in uses.items())
        for i, n in uses.items():
            rest[i] -= times * n
        left[live] = rest
        found.append((times, {int(part[i]): n for i, n in uses.items()}))
    least, best_found = -(-tokens // capacity), found
    for done, rest in reversed(stages):
        if _sequences(best_found) == least:
            break
        best_found = min(best_found, found[:done] + best_fit(lengths, rest, capacity), key=_sequences)
    return best_found


def _sequences(patterns: list[tuple[int, dict[int, int]]]) -> int:
    return sum(times for times, _ in patterns)


def best_fit(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Longest pieces first, each into the tightest room; sequences filled alike are handled together."""
    rooms: list[list[tuple[int, dict[int, int]]]] = [[] for _ in range(capacity + 1)]
    open_rooms = np.zeros(capacity + 1, dtype=bool)
    for length, count in zip(lengths[::-1].tolist(), counts[::-1].tolist()):
        while count:
            room = length + int(open_rooms[length:].argmax())
            if open_rooms[room]:
                times, uses = rooms[room].pop()
            else:
                room, times, uses = capacity, -(-count // (capacity // length)), {}
            used = min(count, times)
            if used < times:
                rooms[room].append((times - used, uses))
            open_rooms[room] = bool(rooms[room])
            rooms[room - length].append((used, {**uses, length: uses.get(length, 0) + 1}))
            open_rooms[room - length] = True
            count -= used
    return [group for groups in rooms for group in groups]


def _places(patterns: list[tuple[int, dict[int, int]]]) -> dict[int, np.ndarray]:
    """By length, a row for each pattern that holds it: rank of its first piece, first sequence, pieces in each, offset."""
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for times, uses in patterns:
        offset = 0
        for length, n in uses.items():
            rows.setdefault(length, []).append((taken.get(length, 0), sequence, n, offset))
            taken[length] = taken.get(length, 0) + times * n
            offset += n * length
        sequence += times
    return {length: np.array(r) for length, r in rows.items()}


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the sequence each goes to, ``sequence_id``, and its ``offset`` there.

    ``pieces`` has doc_id, piece and length, from 1 to ``capacity``. Sequences
    are numbered from 0 and have no gaps.
    """
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).cast("int")
    pieces = pieces.withColumn("_group", group)
    counts = pieces.groupBy("length", "_group").count().toPandas()  # at most capacity * RANK_GROUPS rows
    counts = counts.sort_values(["length", "_group"])
    totals = counts.groupby("length")["count"].sum()
    places = _places(solve_patterns(totals.index.to_numpy(), totals.to_numpy(), capacity))
    before = counts.groupby("length")["count"].cumsum() - counts["count"]
    base = dict(zip(zip(counts["length"], counts["_group"]), before))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, group: pa.Array, rank: pa.Array) -> pa.Array:
        sizes = length.to_numpy()
        ranks = rank.to_numpy() - 1 + np.array([base[k] for k in zip(sizes.tolist(), group.to_pylist())], dtype=np.int64)
        sequence, offset = np.empty((2, len(sizes)), dtype=np.int64)
        for size in np.unique(sizes).tolist():
            own, table = sizes == size, places[size]
            row = table[np.searchsorted(table[:, 0], ranks[own], "right") - 1]
            nth = ranks[own] - row[:, 0]
            sequence[own] = row[:, 1] + nth // row[:, 2]
            offset[own] = row[:, 3] + nth % row[:, 2] * size
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    rank = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")).cast("long")
    placed = pieces.withColumn("_rank", rank).withColumn("_place", place("length", "_group", "_rank"))
    return placed.withColumns({n: F.col("_place")[n] for n in ("sequence_id", "offset")}).drop("_group", "_rank", "_place")


def packed_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every document's pieces with their place: (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    A NULL or empty text is its end id alone. Only documents of more than
    ``capacity`` ids are cut.
    """
    return pack(token_pieces(docs, tokenizer_json, capacity, end_id).checkpoint(), capacity)
