"""Volatility over many time ranges at once, for every symbol, keeping each range's most volatile symbols."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEPS = ("k", "bad", "mean", "m2")
FOUND = "request_id long, symbol string, partial boolean, volatility double, n_rows long, k long, bad long, fn long, mean double, m2 double"
FOUND_NAMES = [c.split()[0] for c in FOUND.split(", ")]


def _running(weight: np.ndarray, mean: np.ndarray, m2: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count, mean and squared deviations of each row's first elements, up to every element."""
    total = np.cumsum(weight, axis=1)
    average = np.cumsum(weight * mean, axis=1) / np.maximum(total, 1)
    before = np.empty_like(average)
    before[:, 1:] = average[:, :-1]
    first = total == weight
    before[first] = average[first]
    return total, average, np.cumsum(m2 + weight * (mean - before) * (mean - average), axis=1)


def range_moments(weight: np.ndarray, mean: np.ndarray, m2: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count, mean and squared deviations of the elements ``first`` to ``last`` (inclusive), for every such range.

    A range is cut at the roundest position within it. Left and right of the cut
    it is the end and the start of an aligned block, whose running moments are
    shared by all ranges cut at this size. Nothing is subtracted, so an extreme
    element outside a range leaves no trace in it.
    """
    out = tuple(np.zeros(len(first)) for _ in range(3))
    size = np.frexp((first ^ last).astype(float))[1]
    for bits in np.unique(size):
        of = np.flatnonzero(size == bits)
        lo, hi = first[of], last[of]
        if bits == 0:
            for o, column in zip(out, (weight, mean, m2)):
                o[of] = column[lo]
            continue
        half = 1 << int(bits - 1)
        blocks = [np.pad(c, (0, -len(c) % half)).reshape(-1, half) for c in (weight, mean, m2)]
        right = [c.reshape(-1)[hi] for c in _running(*blocks)]
        left = [c[:, ::-1].reshape(-1)[lo] for c in _running(*[c[:, ::-1] for c in blocks])]
        n = left[0] + right[0]
        share = right[0] / np.maximum(n, 1)
        apart = right[1] - left[1]
        out[0][of] = n
        out[1][of] = left[1] + apart * share
        out[2][of] = left[2] + right[2] + apart * apart * left[0] * share
    return out


def _pieces(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Sorted rows, cut where a key changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches(([held[-1].slice(held[-1].num_rows - 1)] if held else []) + [batch])
        changed = np.zeros(rows.num_rows - 1, dtype=bool)
        for key in keys:
            c = rows[key].combine_chunks()
            changed |= pc.fill_null(pc.not_equal(c[1:], c[:-1]), True).to_numpy(zero_copy_only=False) & ~(
                c[1:].is_null().to_numpy(zero_copy_only=False) & c[:-1].is_null().to_numpy(zero_copy_only=False)
            )
        at = 0
        for cut in (np.flatnonzero(changed) + (0 if held else 1)).tolist():
            if cut > at:
                held.append(batch.slice(at, cut - at))
            yield pa.Table.from_batches(held)
            held, at = [], cut
        held.append(batch.slice(at))
    if held:
        yield pa.Table.from_batches(held)


class _Best:
    """The ``k`` most volatile symbols of every range; symbols come in order, so the first of equals stays ahead."""

    def __init__(self, ranges: pa.Table, k: int):
        self.ids = ranges["request_id"].to_numpy()
        self.start, self.stop = ranges["at"].to_numpy(), ranges["stop"].to_numpy()
        self.score = np.full((k, len(self.ids)), -np.inf)
        self.place = np.zeros((k, len(self.ids)), dtype=np.int64)
        self.names: list[str] = []

    def take(self, name: str, of: np.ndarray, score: np.ndarray) -> None:
        better = score > self.score[-1, of]
        of, score = of[better], score[better]
        all_scores = np.vstack((self.score[:, of], score))
        all_places = np.vstack((self.place[:, of], np.full(len(of), len(self.names))))
        order = np.argsort(-all_scores, axis=0, kind="stable")[:-1]
        self.score[:, of] = np.take_along_axis(all_scores, order, axis=0)
        self.place[:, of] = np.take_along_axis(all_places, order, axis=0)
        self.names.append(name)

    def rows(self) -> Iterator[pa.RecordBatch]:
        names = pa.array(self.names, pa.string())
        for score, place in zip(self.score, self.place):
            of = np.flatnonzero(score > -np.inf)
            value = np.where(np.isinf(score[of]), np.nan, score[of])
            yield _found(self.ids[of], names.take(pa.array(place[of])), False, pa.array(value, mask=score[of] < 0))


def _found(ids: np.ndarray, symbols: pa.Array, partial: bool, volatility: pa.Array, *moments: np.ndarray) -> pa.RecordBatch:
    counts = [pa.array(m.astype(np.int64)) for m in moments[:4]] or [pa.nulls(len(ids), pa.int64())] * 4
    rest = [pa.array(m) for m in moments[4:]] or [pa.nulls(len(ids), pa.float64())] * 2
    return pa.RecordBatch.from_arrays([pa.array(ids), symbols, pa.array(np.full(len(ids), partial)), volatility, *counts, *rest], FOUND_NAMES)


def most_volatile(k: int):
    """Ranges, then the steps of one symbol after another, sorted → each range's ``k`` most volatile symbols.

    Of a symbol whose series is split between tasks, the moments of each piece are given instead.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for rows in _pieces(batches, ["_task", "symbol", "_seg"]):
            name = rows["symbol"][0].as_py()
            if name is None:
                if best is not None:
                    yield from best.rows()
                best = _Best(rows, k)
                continue
            if best is None or best.ids.size == 0:
                continue
            at = rows["at"].to_numpy()
            first = np.searchsorted(at, best.start, "left")
            last = np.searchsorted(at, best.stop, "right") - 1
            of = np.flatnonzero(last >= first)
            first, last = first[of], last[of]
            count, bad, mean, m2 = (rows[c].to_numpy() for c in STEPS)
            n, average, spread = range_moments((count - bad).astype(float), mean, m2, first, last)
            counts, bads = (np.concatenate(([0], np.cumsum(c))) for c in (count, bad))
            known, wrong = counts[last + 1] - counts[first], bads[last + 1] - bads[first]
            if rows["_hot"][0].as_py():
                symbols = pa.array([name], pa.string()).take(pa.array(np.zeros(len(of), dtype=np.int64)))
                yield _found(best.ids[of], symbols, True, pa.nulls(len(of), pa.float64()), last - first + 1, known, wrong, n, average, spread)
                continue
            deviation = np.sqrt(spread / np.maximum(known - 1, 1))
            best.take(name, of, np.where(known < 2, -1.0, np.where(wrong > 0, np.inf, deviation)))
        if best is not None:
            yield from best.rows()

    return run
