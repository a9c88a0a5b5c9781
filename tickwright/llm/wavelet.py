"""Token ids of a corpus as wavelet matrices.

A shard holds the ids of neighbouring documents as one plane of bits for each
binary digit of an id, highest first. Within a plane the ids keep the order of
the plane above, with those whose bit was 0 moved before those whose bit was 1.
With counts of set bits at regular places, one compressed value then answers
which token stands at a place, how often a token occurs before it, and where.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.llm.word_tokens import encoder

SHARD_TOKENS = 1 << 21
BLOCK = 512  # bits between two stored counts


class WaveletMatrix:
    """Ids with access, counting and lookup; ``planes`` are packed bits, highest digit first."""

    def __init__(self, length: int, planes: list[np.ndarray]):
        self.length, self.planes = length, planes
        self.ranks, self.zeros = [], []
        for plane in planes:
            padded = np.zeros(-(-(length + 1) // BLOCK) * BLOCK // 8, dtype=np.uint8)
            padded[: len(plane)] = plane
            each = np.bitwise_count(padded.view(np.uint64)).reshape(-1, BLOCK // 64).sum(axis=1, dtype=np.int64)
            self.ranks.append(np.concatenate(([0], np.cumsum(each))))
            self.zeros.append(length - int(self.ranks[-1][-1]))

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        digits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids = ids.astype(np.uint16 if digits <= 16 else np.uint32)
        planes = []
        for digit in range(digits - 1, -1, -1):
            bits = (ids & ids.dtype.type(1 << digit)) != 0
            planes.append(np.packbits(bits))
            ids = np.concatenate((ids[~bits], ids[bits]))
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        pack = zstandard.ZstdCompressor(level=1).compress
        parts = [pack(p.tobytes()) for p in self.planes]
        return struct.pack(f"<QI{len(parts)}I", self.length, len(parts), *map(len, parts)) + b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        length, n = struct.unpack_from("<QI", data)
        sizes = struct.unpack_from(f"<{n}I", data, 12)
        ends = 12 + 4 * n + np.cumsum(sizes)
        unpack = zstandard.ZstdDecompressor().decompress
        return cls(length, [np.frombuffer(unpack(data[e - s : e]), np.uint8) for s, e in zip(sizes, ends.tolist())])

    def _ones(self, level: int, end: int) -> int:
        """Set bits of a plane before ``end``."""
        block = end // BLOCK
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : end // 8 + 1], count=end - block * BLOCK) if end % BLOCK else ()
        return int(self.ranks[level][block]) + int(np.sum(bits, dtype=np.int64))

    def __getitem__(self, place: int) -> int:
        """The id at a place."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[place // 8]) >> (7 - place % 8) & 1
            ones = self._ones(level, place)
            place = self.zeros[level] + ones if bit else place - ones
            value = 2 * value + bit
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a token before ``end`` lie below the last plane."""
        if token >> len(self.planes):
            return 0, 0
        start = 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often a token occurs before ``end``."""
        a, b = self._range(token, self.length if end is None else end)
        return b - a

    def find(self, token: int) -> np.ndarray:
        """Every place of a token, ascending."""
        places = np.arange(*self._range(token, self.length))
        for level in range(len(self.planes) - 1, -1, -1):
            if not len(places):
                break
            bits = np.unpackbits(self.planes[level], count=self.length)
            if token >> (len(self.planes) - 1 - level) & 1:
                places = np.flatnonzero(bits)[places - self.zeros[level]]
            else:
                places = np.flatnonzero(bits == 0)[places]
        return places

    def ids(self) -> np.ndarray:
        """All ids, in order."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        out = np.zeros(self.length, dtype=kind)
        for digit, plane in enumerate(reversed(self.planes)):
            bits = np.unpackbits(plane, count=self.length).view(bool)
            above = np.empty_like(out)
            zeros = self.length - int(np.count_nonzero(bits))
            above[~bits] = out[:zeros]
            above[bits] = out[zeros:] | kind(1 << digit)
            out = above
        return out


def write_shards(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 1) -> None:
    """Write the ids of every document, an end id after each, in ascending order of doc_id.

    ``path`` becomes a Parquet table with one row for each shard: its number, its
    documents and how many ids each has, and the wavelet matrix of all those ids.
    A NULL text is empty; documents without a doc_id come first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json, end_id).encode
        names, texts, size = [], [], 0
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                names.append(doc)
                texts.append(ids)
                size += len(ids)
                if size >= SHARD_TOKENS:
                    yield _shard(names, texts)
                    names, texts, size = [], [], 0
        if names:
            yield _shard(names, texts)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInArrow(run, "doc_ids array<long>, lengths array<long>, matrix binary")
    shards.withColumn("shard", F.monotonically_increasing_id()).write.option("compression", "none").parquet(path)


def _shard(names: list[int | None], texts: list[np.ndarray]) -> pa.RecordBatch:
    matrix = WaveletMatrix.of(np.concatenate(texts)).to_bytes()
    return pa.RecordBatch.from_arrays(
        [pa.array([names], pa.list_(pa.int64())), pa.array([[len(t) for t in texts]], pa.list_(pa.int64())), pa.array([matrix], pa.binary())],
        ["doc_ids", "lengths", "matrix"],
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place among all ids and its ids: (doc_id, start, n_tokens, ids_crc32)."""
    shards = spark.read.parquet(path)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    # One small row for each shard, so the running sum over all of them is short.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", size.alias("n")).select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix.from_bytes(row["matrix"]).ids()
                ends = np.cumsum(row["lengths"]).tolist()
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip([0, *ends], ends)]
                starts = np.array([0, *ends[:-1]], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(ends), pa.int64()), pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())],
                    ["shard", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    found = shards.select("shard", "doc_ids", "lengths", "matrix").mapInArrow(
        run, "shard long, doc_id long, start long, n_tokens long, ids_crc32 long"
    )
    return found.join(starts, "shard").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")
