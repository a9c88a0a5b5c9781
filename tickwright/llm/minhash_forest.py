"""Near-duplicate documents by the overlap of their word shingles, found with an LSH forest.

Each tree of the forest is a sorted order of all shingle sets by the set's
minimum hashes. Two sets with similarity s agree on the first k hashes of a tree
with probability s**k, so sets that share a prefix there are candidates. Most
regions of an order hold one or two sets, and a prefix of two hashes is enough.
A crowded region is cut deeper, between neighbours with the longest common
prefixes, until a task can hold a piece. That links most of a crowd. Sets of the
region that are still in different groups are then compared across its pieces,
block by block, so no pair that shares a region is left out.

Within a region links are confirmed on the full sets. Equal sets are one from
the start, and a set is not compared with one it is already linked to, so large
groups of copies cost no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.graph import connected_components

TREES = 12
PREFIX = 2  # minimum hashes that two sets must share at the top of a tree
DEPTH = 4  # minimum hashes that order a tree
PIECE_SHINGLES = 4_000_000  # what one task compares at a time,
FEW_SETS = 50  # unless it is no more than this many sets
TEXT_BYTES = 1 << 23
BROADCAST_IDS = 1_000_000  # eight bytes each
BINS = 256

_draw = np.random.default_rng(20)
_ODD = _draw.integers(0, 1 << 63, TREES * DEPTH + 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDERS, _PLACES = _ODD[: TREES * DEPTH], _ODD[TREES * DEPTH :]


def _mixed(x: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.

    A text with fewer than ``words`` words is one shingle, one without words has none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + TEXT_BYTES)))
        yield from _shingle_sets(texts[at:to], words)
        at = to


def _shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    coded = split.flatten().dictionary_encode()
    distinct = coded.dictionary.cast(pa.large_binary()).to_pylist()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in distinct], dtype=np.uint64)
    code = coded.indices.to_numpy()
    kept = np.array([len(w) > 0 for w in distinct], dtype=bool)[code]
    word = hashes[code[kept]]
    sizes = np.bincount(np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))[kept], minlength=len(texts))
    places = np.resize(_PLACES, words)
    runs = np.zeros(max(len(word) - words + 1, 0), dtype=np.uint64)
    for i, place in enumerate(places):
        runs += word[i : i + len(runs)] * place
    runs = _mixed(runs)
    for end, n in zip(np.cumsum(sizes).tolist(), sizes.tolist()):
        if n >= words:
            yield np.unique(runs[end - n : end - words + 1])
        elif n:
            yield _mixed((word[end - n : end] * places[:n]).sum(keepdims=True) + np.uint64(n))
        else:
            yield np.zeros(0, dtype=np.uint64)


def _minimum_hashes(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_ORDERS), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (_ORDERS[:, None] * shingles[None, at : at + 4096]).min(axis=1), out=least)
    return least


def _name(shingles: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def _signatures(words: int):
    """Per document: its set's name and size, and its minimum hashes, tree by tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes, hashes = [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                names.append(_name(shingles))
                sizes.append(len(shingles))
                hashes.append(_minimum_hashes(shingles))
            flat = np.concatenate(hashes).view(np.int64)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(flat), len(_ORDERS)).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.binary()), pa.array(sizes, pa.int64()), lists], ["doc_id", "name", "n_shingles", "hashes"]
            )

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), words):
                yield pa.RecordBatch.from_pydict({"name": [_name(shingles)], "shingles": [shingles.tobytes()]})

    return run


def linked_sets(sets: list[np.ndarray], percent: int, groups: list | None = None) -> np.ndarray:
    """For each set the number of one in its group; sets whose overlap is ``percent`` or more of their union are linked.

    Sets with equal ``groups`` are linked from the start.
    """
    label = np.arange(len(sets))
    by_size = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    if groups is not None:
        first: dict = {}
        label = np.array([first.setdefault(groups[i], at) for at, i in enumerate(by_size)])
    sizes = np.array([len(sets[i]) for i in by_size])
    _, flat = np.unique(np.concatenate([sets[i] for i in by_size]), return_inverse=True)
    codes = np.split(flat, np.cumsum(sizes)[:-1])
    mark = np.zeros(flat.max() + 1, dtype=bool)
    bins = _bins([sets[i] for i in by_size]) if len(sets) > 32 else None
    least = percent / 100
    for i, own in enumerate(codes[:-1]):
        last = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
        near = i + 1 + np.flatnonzero(label[i + 1 : last] != label[i])
        if bins is not None and len(near):
            # An estimate from one byte per bin, with a margin of five deviations, spares most comparisons.
            used = ((bins[i] > 0) | (bins[near] > 0)).sum(axis=1)
            same = ((bins[i] == bins[near]) & (bins[i] > 0)).sum(axis=1)
            near = near[same >= least * used - 5 * np.sqrt(least * (1 - least) * used)]
        if not len(near):
            continue
        mark[own] = True
        starts = np.cumsum(sizes[near]) - sizes[near]
        common = np.add.reduceat(mark[np.concatenate([codes[j] for j in near])], starts, dtype=np.int64)
        mark[own] = False
        found = near[100 * common >= percent * (sizes[i] + sizes[near] - common)]
        if len(found):
            label[np.isin(label, label[found])] = label[i]
    out = np.empty(len(sets), dtype=np.int64)
    out[by_size] = np.array(by_size)[label]
    return out


def _bins(sets: list[np.ndarray]) -> np.ndarray:
    """The hash range in equal bins: one byte of the smallest hash in each, zero for an empty bin."""
    edges = np.arange(BINS, dtype=np.uint64) << np.uint64(56)
    out = np.zeros((len(sets), BINS), dtype=np.uint8)
    for row, shingles in zip(out, sets):
        first = np.searchsorted(shingles, edges)
        filled = np.diff(first, append=len(shingles)) > 0
        row[filled] = shingles[first[filled]] % np.uint64(255) + np.uint64(1)
    return out


def _links(percent: int):
    def run(rows: pa.Table) -> pa.Table:
        names = rows["name"].to_pylist()
        groups = rows["component"].to_pylist() if "component" in rows.column_names else None
        label = linked_sets([np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()], percent, groups)
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": pa.array([names[i] for i in linked], pa.binary()), "b": pa.array([names[label[i]] for i in linked], pa.binary())})

    return run


def _regions(distinct: DataFrame, piece_shingles: int) -> tuple[DataFrame, DataFrame | None]:
    """Which sets to compare with each other: (region, piece, name), for every tree; and the sets of crowded regions, if any."""
    trees = F.array(
        *[
            F.struct(
                F.xxhash64(F.lit(t), *[F.col("hashes")[t * DEPTH + k] for k in range(PREFIX)]).alias("region"),
                F.slice("hashes", t * DEPTH + PREFIX + 1, DEPTH - PREFIX).alias("rest"),
            )
            for t in range(TREES)
        ]
    )
    rows = distinct.select("name", "n_shingles", F.explode(trees).alias("at")).select("name", "n_shingles", "at.*")
    sizes = rows.groupBy("region").agg(F.count(F.lit(1)).alias("sets"), F.sum("n_shingles").alias("shingles")).where("sets > 1")
    rows = rows.join(sizes, "region").checkpoint()
    crowd = (F.col("shingles") > piece_shingles) & (F.col("sets") > FEW_SETS)
    whole = rows.where(~crowd).select("region", F.lit(0).alias("piece"), "name")
    crowded = rows.where(crowd)
    total = crowded.agg(F.sum("n_shingles")).first()[0] or 0
    if not total:
        return whole, None
    # Ranges of the sorted order, so that a piece holds sets with long common prefixes.
    pieces = crowded.repartitionByRange(int(total // piece_shingles) + 1, "region", "rest", "name")
    pieces = pieces.select("region", F.spark_partition_id().alias("piece"), "name")
    return whole.unionByName(pieces), crowded.select("region", "name", "n_shingles")


def _blocks(rows: DataFrame, block_shingles: int) -> DataFrame:
    """Rows with the ``block`` of their region that they fall into; a block holds sets of similar size."""
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    dealt = rows.repartitionByRange(int(total // block_shingles) + 1, "region", "n_shingles", "name")
    return dealt.withColumn("block", F.spark_partition_id()).checkpoint()


def _across_pieces(crowded: DataFrame, groups: DataFrame, percent: int, piece_shingles: int) -> DataFrame:
    """What is left to compare in crowded regions: (region, piece, name, component).

    Only links between different groups matter. So each set outside its region's
    largest group is compared with all sets of the region that are of a size to
    be linked, and a region that has become one group is done.
    """
    found = groups.select(F.col("vertex").alias("name"), "component")
    members = crowded.join(found, "name", "left").withColumn("component", F.coalesce("component", "name")).checkpoint()
    sizes = members.groupBy("region", "component").agg(F.sum("n_shingles").alias("n"))
    largest = sizes.groupBy("region").agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count(F.lit(1)).alias("groups"))
    members = members.join(largest.where("groups > 1"), "region")
    every = _blocks(members, piece_shingles // 2)
    apart = _blocks(members.where("component != largest"), piece_shingles // 2)
    ranges = [F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most")]
    a, b = apart.groupBy("region", "block").agg(*ranges).alias("a"), every.groupBy("region", "block").agg(*ranges).alias("b")
    alike = (F.col("a.most") * 100 >= F.col("b.least") * percent) & (F.col("b.most") * 100 >= F.col("a.least") * percent)
    pairs = a.join(b, (F.col("a.region") == F.col("b.region")) & alike).select(
        "a.region", F.col("a.block").alias("_a"), F.col("b.block").alias("_b"), F.xxhash64("a.block", "b.block").alias("piece")
    ).checkpoint()
    sides = [
        rows.join(pairs.withColumnRenamed(side, "block"), ["region", "block"]).select("region", "piece", "name", "component")
        for rows, side in ((apart, "_a"), (every, "_b"))
    ]
    return sides[0].unionByName(sides[1]).distinct()


def _linked_in_pieces(texts: DataFrame, distinct: DataFrame, pieces: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between the sets of each piece of a region."""
    pieces = pieces.checkpoint()
    # Only sets that share a region are built again from a text.
    sources = distinct.join(pieces.select("name").distinct(), "name").select(F.col("first").alias("doc_id")).checkpoint()
    sources = F.broadcast(sources) if sources.count() <= BROADCAST_IDS else sources
    sets = texts.join(sources, "doc_id", "left_semi").select("text").mapInArrow(_sets(words), "name binary, shingles binary")
    return pieces.join(sets.dropDuplicates(["name"]), "name").groupBy("region", "piece").applyInArrow(_links(percent), "a binary, b binary")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 85, piece_shingles: int = PIECE_SHINGLES) -> DataFrame:
    """Every document with its group of near duplicates: (doc_id, n_shingles, component_id, kept).

    A document's set holds its distinct runs of ``words`` words, with A-Z in
    lower case; with fewer words, all of them as one. Two documents are linked
    if their sets share at least ``percent`` hundredths of their union.
    ``component_id`` is the smallest doc_id that links lead to, and the document
    with that id is kept. Texts without a word are linked with nothing, and so
    are rows without a doc_id, which have no component and are kept.

    A link at exactly 85% is missed with a probability of (1 - 0.85**2)**12,
    under one in a million, and closer ones less often. A region of more than
    ``piece_shingles`` shingles is compared in pieces of that size. Its work grows
    with the square of its size only where its sets are not linked.
    """
    texts = docs.select("doc_id", "text")
    signed = texts.mapInArrow(_signatures(words), "doc_id long, name binary, n_shingles long, hashes array<long>").checkpoint()
    named = signed.where("doc_id is not null and name is not null")
    distinct = named.groupBy("name").agg(
        F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("hashes").alias("hashes")
    ).checkpoint()
    regions, crowded = _regions(distinct, piece_shingles)
    links = _linked_in_pieces(texts, distinct, regions, words, percent)
    groups = connected_components(links)
    if crowded is not None:
        groups = groups.checkpoint()
        across = _linked_in_pieces(texts, distinct, _across_pieces(crowded, groups, percent, piece_shingles), words, percent)
        groups = connected_components(groups.select(F.col("vertex").alias("a"), F.col("component").alias("b")).unionByName(across))
    groups = groups.withColumnRenamed("vertex", "name")
    linked = distinct.select("name", "first").join(groups, "name")
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    found = distinct.select("name", "first").join(linked.join(smallest, "component").select("name", "component_id"), "name", "left")
    found = found.select("name", F.coalesce("component_id", "first").alias("component_id"))
    rows = signed.select("doc_id", "name", "n_shingles").join(found, "name", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return rows.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
