"""Byte-level BPE as Spark expressions, with the ids that merging a whole text would give.

A word begins as one token for each byte. A fold merges the neighbouring pair of
lowest rank until no pair is known; ranks come from a hash table held in two
literal arrays. Corpora repeat their words, so frequent ones are merged once and
then looked up; the others are merged in the row of their document. A word of
thousands of bytes would cost its square in a fold, so very long ones keep their
pairs in a heap instead.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FACTOR = 1_540_483_477  # below 2**31, so a 32-bit key times it fits into a signed 64-bit integer
GROUPS = 1 << 16
LONG_WORD = 200  # bytes
TEXT_BYTES = 1 << 22

# How texts are cut into words before their bytes are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OTHER, LETTER, NUMBER, SPACE = range(4)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point, as SPLIT_PATTERN tells them apart."""
    classes = np.zeros(0x110000, dtype=np.uint8)
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    every = "".join(map(chr, points))
    for number, of_class in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(of_class, every):
            classes[points[run.start()] : points[run.end() - 1] + 1] = number
    classes[0xD800:0xE000] = OTHER
    return classes


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Text number and dictionary code of every match of SPLIT_PATTERN in ``texts``, in order, and the dictionary.

    Works on all texts at once. A word starts where the class of characters
    changes; a single space goes with the word after it, and what other white
    space there is splits before its last character.
    """
    whole = "".join(texts.fill_null("").to_pylist())
    points = np.frombuffer(whole.encode("utf-32-le"), "<u4")
    sizes = pc.utf8_length(texts.fill_null("")).to_numpy(zero_copy_only=False).astype(np.int64)
    opens = np.zeros(len(points) + 1, dtype=bool)  # where a text begins, or the last one ends
    opens[np.cumsum(sizes)] = True
    opens[0] = True
    kind = _classes()[points]
    starts = opens.copy()
    starts[1:-1] |= kind[1:] != kind[:-1]
    after_space = 1 + np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~opens[1:-1])
    starts[after_space - 1] = True
    starts[after_space] = points[after_space - 1] != 32
    quotes = np.flatnonzero(points == 39)
    quotes = quotes[starts[quotes]].tolist()  # not within a run of signs, nor after a space
    for at in quotes:
        ending = whole[at + 1 : at + 3]
        size = 2 if ending in ("re", "ve", "ll") else 1 if ending[:1] in ("s", "t", "m", "d") else 0
        if size and not opens[at + 1 : at + 1 + size].any():
            starts[at + 1] = False
            starts[at + 1 + size] = True
    first = np.flatnonzero(starts)
    data = whole.encode()
    if len(data) == len(points):
        place = np.arange(len(points) + 1)
    else:  # where each character's first byte is
        place = np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80), len(data))
    first = first[: np.searchsorted(first, len(points))]
    offsets = np.append(place[first], place[-1])
    words = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data))
    coded = words.dictionary_encode()
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(first, np.append(0, np.cumsum(sizes)))))
    return text, coded.indices.to_numpy(), coded.dictionary


def _pieces(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Stretches of about TEXT_BYTES; a longer text is one of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + TEXT_BYTES)))
        yield at, to
        at = to


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word, with its known pairs in a heap by rank and place."""
    parts = [word[i : i + 1] for i in range(len(word))]
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    heap = []

    def offer(left: int) -> None:
        if 0 <= left and after[left] < len(parts):
            both = parts[left] + parts[after[left]]
            if both in ranks:
                heapq.heappush(heap, (ranks[both], left, both))

    for left in range(len(parts)):
        offer(left)
    while heap:
        _, left, both = heapq.heappop(heap)
        right = after[left] if parts[left] else len(parts)
        if right == len(parts) or parts[left] + parts[right] != both:
            continue  # one of the two has been merged meanwhile
        parts[left], parts[right] = both, b""
        after[left] = after[right]
        if after[left] < len(parts):
            before[after[left]] = left
        offer(left)
        offer(before[left])
    return [ranks[p] for p in parts if p]


def read_ranks(lines: str) -> dict[bytes, int]:
    """Tokens and their ids from the lines of a rank file: base64 and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines.splitlines() if line)}


def _pair_keys(ranks: dict[bytes, int]) -> np.ndarray:
    """Every pair of tokens that is a token itself, as first << 32 | second << 16 | both."""
    found = [
        ranks[token[:cut]] << 32 | ranks[token[cut:]] << 16 | rank
        for token, rank in ranks.items()
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    return np.array(sorted(found), dtype=np.int64)


def _hash_table(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots without collisions, and by how much each group of keys is shifted to reach them."""
    size = 1 << int(np.ceil(np.log2(max(2, 1.5 * len(entries)))))
    mixed = (entries >> 16) * FACTOR
    group, base = (mixed >> 14) % GROUPS, (mixed >> 28) % size
    slots, shifts = np.full(size, -1, dtype=np.int64), np.zeros(GROUPS, dtype=np.int64)
    order = np.argsort(group, kind="stable")
    own = np.split(order, np.flatnonzero(np.diff(group[order])) + 1)
    for members in sorted(own, key=len, reverse=True):
        at = base[members]
        if len(np.unique(at)) < len(at):
            raise ValueError("two pairs of one group share a slot; use another FACTOR")
        shift = 0
        while (slots[(at + shift) % size] >= 0).any():
            shift += 1
        slots[(at + shift) % size], shifts[group[members[0]]] = entries[members], shift
    return slots, shifts


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with value computed once."""
    return F.transform(F.array(value), use)[0]


def merger(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[..., DataFrame]:
    """A function that replaces the byte tokens of words, array<long>, in a column by their final tokens.

    The hash table enters the plan as a one-row subquery: every task holds it once,
    and descriptions of the plan stay short. ``nested`` columns hold an array of words.
    """
    slots, shifts = _hash_table(_pair_keys(ranks))
    table = pa.table({"slots": pa.array([slots], pa.list_(pa.int64())), "shifts": pa.array([shifts], pa.list_(pa.int64()))})
    row = spark.createDataFrame(table).select(F.struct("slots", "shifts"))
    size = len(slots)

    def entry(known: Column, key: Column) -> Column:
        mixed = key * FACTOR
        shift = known["shifts"][F.shiftright(mixed, 14).bitwiseAND(GROUPS - 1).cast("int")]
        return known["slots"][(F.shiftright(mixed, 28) + shift).bitwiseAND(size - 1).cast("int")]

    def joined(known: Column, a: Column, b: Column) -> Column:
        def look_up(key: Column) -> Column:
            return _let(entry(known, key), lambda e: F.when(F.shiftright(e, 16) == key, e.bitwiseAND(65_535)))

        return F.when(b.isNotNull(), _let(a * 65_536 + b, look_up))

    def step(known: Column, state: Column) -> Column:
        tokens, pairs = state["tokens"], state["pairs"]

        def merge(lowest: Column) -> Column:
            def at(place: Column) -> Column:
                end = F.size(tokens)
                left = F.when(place > 1, F.array(joined(known, F.get(tokens, place - 2), lowest))).otherwise(F.slice(pairs, 1, 0))
                right = F.when(place + 1 < end, F.array(joined(known, lowest, F.get(tokens, place + 1)))).otherwise(F.slice(pairs, 1, 0))
                return F.struct(
                    F.concat(F.slice(tokens, F.lit(1), place - 1), F.array(lowest), F.slice(tokens, place + 2, end)).alias("tokens"),
                    F.concat(F.slice(pairs, F.lit(1), F.greatest(place - 2, F.lit(0))), left, right, F.slice(pairs, place + 2, end)).alias("pairs"),
                )

            return F.when(lowest.isNull(), state).otherwise(_let(F.array_position(pairs, lowest).cast("int"), at))

        return _let(F.array_min(pairs), merge)

    def fold(known: Column, word: Column) -> Column:
        # A merge changes two pairs only; all others keep the rank they were found with.
        following = F.slice(word, 2, F.size(word))
        pairs = F.slice(F.zip_with(word, following, lambda a, b: joined(known, a, b)), F.lit(1), F.size(word) - 1)
        start = F.struct(word.alias("tokens"), pairs.alias("pairs"))
        merged = F.aggregate(F.sequence(F.lit(2), F.size(word)), start, lambda state, _: step(known, state))
        return F.when(F.size(word) < 2, word).otherwise(merged["tokens"])

    def merge(words: DataFrame, column: str, nested: bool = False) -> DataFrame:
        def use(known: Column) -> Column:
            return F.transform(column, lambda word: fold(known, word)) if nested else fold(known, F.col(column))

        # Functions with lambdas take no subquery directly, but they do take a column that is one.
        return words.withColumn("_ranks", row.scalar()).withColumn(column, _let(F.col("_ranks"), use)).drop("_ranks")

    return merge


def _commonest(words: DataFrame, most: int) -> DataFrame:
    """About the ``most`` rows with the highest n, without sorting them."""
    step = F.floor(F.log2("n") * 16)
    left = most
    for row in words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # at most 1008 rows
        if row["count"] > left:
            drawn = F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < 1_000_000 * left / row["count"]
            return words.where((step > row["step"]) | ((step == row["step"]) & drawn))
        left -= row["count"]
    return words


def encode(docs: DataFrame, ranks: dict[bytes, int], frequent: int = 600_000) -> DataFrame:
    """Every text encoded and decoded again: (doc_id, n_tokens, ids_sha256, decoded_sha256).

    Each match of SPLIT_PATTERN is a word of its own. About the ``frequent`` commonest of
    the words that occur more than once are merged once for all documents. A NULL text is empty. ``ids_sha256`` is over
    little-endian unsigned 32-bit ids.
    """
    merge = merger(docs.sparkSession, ranks)
    first = np.array([ranks[bytes([b])] for b in range(256)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in _pieces(batch.column(0)):
                _, code, words = split_words(batch.column(0)[at:to])
                short = pc.less_equal(pc.binary_length(words), LONG_WORD)
                n = pa.array(np.bincount(code, minlength=len(words)))
                yield pa.RecordBatch.from_arrays([words.filter(short).cast(pa.string()), n.filter(short)], ["word", "n"])

    def byte_lists(words: pa.Array) -> pa.Array:
        """The byte tokens of each word."""
        words = pa.concat_arrays([words.cast(pa.large_binary())])
        _, offsets, data = words.buffers()
        ends = np.frombuffer(offsets, np.int64)[: len(words) + 1]
        tokens = first[np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]]
        return pa.ListArray.from_arrays(pa.array((ends - ends[0]).astype(np.int32)), pa.array(tokens))

    @F.arrow_udf("array<long>")
    def byte_tokens(word: pa.Array) -> pa.Array:
        return byte_lists(word)

    words = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    common = _commonest(words.where("n > 1").checkpoint(), frequent).select("word", byte_tokens("word").alias("tokens"))
    merged = merge(common, "tokens").select("word", F.col("tokens").cast("array<int>")).toArrow().combine_chunks()
    lists = pa.concat_arrays(merged["tokens"].chunks or [pa.array([], pa.list_(pa.int32()))])
    known_words = pa.concat_arrays([pa.array([], pa.large_string()), *merged["word"].cast(pa.large_string()).chunks])
    known_ends = lists.offsets.to_numpy()
    known = docs.sparkSession.sparkContext.broadcast((known_words, known_ends, lists.values.to_numpy().astype("<u4")))  # about ``frequent`` words

    def rare_of(text: np.ndarray, code: np.ndarray, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words are merged in their row, each once for a text and in order; and the places of the others in ``known``."""
        place = pc.fill_null(pc.index_in(words, value_set=known.value[0]), -1).to_numpy(zero_copy_only=False)
        short = pc.less_equal(pc.binary_length(words), LONG_WORD).to_numpy(zero_copy_only=False)
        own = np.flatnonzero(((place < 0) & short)[code])
        pair, first_use = np.unique(text[own] * len(words) + code[own], return_index=True)
        return own, pair[np.argsort(first_use)], place

    def fixed_ids(words: pa.Array, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words that are not merged in their row, one after another, and how many each has."""
        _, ends, ids = known.value
        sizes = np.where(place < 0, 0, ends[place + 1] - ends[place]).astype(np.int64)
        found = _gather(ids, ends[place].astype(np.int64), sizes)
        long = np.flatnonzero(pc.greater(pc.binary_length(words), LONG_WORD).to_numpy(zero_copy_only=False))
        if len(long):
            merged = [np.array(merge_long_word(words[int(i)].as_py().encode(), ranks), "<u4") for i in long]
            before = (np.cumsum(sizes) - sizes)[long]
            parts = [part for own, part in zip(merged, np.split(found, before)[1:]) for part in (own, part)]
            found = np.concatenate((found[: before[0]], *parts))
            sizes[long] = [len(m) for m in merged]
        return found, sizes

    @F.arrow_udf("array<array<long>>")
    def rare_words(text: pa.Array) -> pa.Array:
        out = []
        for at, to in _pieces(text):
            of, code, words = split_words(text[at:to])
            _, pairs, _ = rare_of(of, code, words)
            counts = np.bincount(pairs // max(len(words), 1), minlength=to - at)
            lists = byte_lists(words.take(pa.array(pairs % max(len(words), 1))))
            out.append(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), lists))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.list_(pa.int64())))

    tokens = sorted(ranks, key=ranks.get)
    token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
    token_place = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    token_size = np.zeros_like(token_place)
    numbers = np.array([ranks[t] for t in tokens])
    token_size[numbers] = [len(t) for t in tokens]
    token_place[numbers] = np.cumsum(token_size[numbers]) - token_size[numbers]

    def digests(texts: pa.Array, merged: pa.Array) -> Iterator[tuple[int, str, str]]:
        text, code, words = split_words(texts)
        own, pairs, place = rare_of(text, code, words)
        lists = merged.flatten()
        lengths = np.diff(lists.offsets.to_numpy())
        fixed, fixed_sizes = fixed_ids(words, place)
        ids = np.concatenate((fixed, lists.flatten().to_numpy().astype("<u4")))
        sizes = np.concatenate((fixed_sizes, lengths))
        use = code.astype(np.int64)
        order = np.argsort(pairs)
        use[own] = len(words) + order[np.searchsorted(pairs[order], text[own] * len(words) + code[own])]
        found = _gather(ids, (np.cumsum(sizes) - sizes)[use], sizes[use])
        decoded = _gather(token_bytes, token_place[found], token_size[found])
        n = np.bincount(text, weights=sizes[use], minlength=len(texts)).astype(np.int64)
        ends = np.cumsum(n)
        byte_ends = np.append(0, np.cumsum(token_size[found]))
        for end, size in zip(ends.tolist(), n.tolist()):
            piece = decoded[byte_ends[end - size] : byte_ends[end]]
            yield size, hashlib.sha256(found[end - size : end]).hexdigest(), hashlib.sha256(piece).hexdigest()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in _pieces(batch.column(1)):
                rows = digests(batch.column(1)[at:to], batch.column(2)[at:to])
                columns = [batch.column(0)[at:to], *map(pa.array, zip(*rows))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    marked = docs.select("doc_id", "text", rare_words("text").alias("rare"))
    return merge(marked, "rare", nested=True).mapInArrow(finish, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` at ``starts``, one after another."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
