"""Token ids in wavelet matrix files.

A wavelet matrix keeps a sequence of ids as one bit-plane per binary digit,
highest first. Each plane is in the order that sorting by the digits above it
gives. Ranks on the planes give the id at a position, how often an id occurs
before a position, and where its k-th occurrence is, without a copy of the ids.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.llm.bpe import tokenizer_file
from tracklake.llm.chunks import LibraryEncoder
from tracklake.llm.common import LAST_ID, read_raw, saved, slices, whole_rows

SHARD_TOKENS = 1 << 20
ENCODED_BYTES = 8 << 20  # text encoded in one go, unless one text is longer
HEADER = struct.Struct("<4sQB")  # magic, number of ids, number of planes
PLANE = struct.Struct("<QI")  # zeros in the plane, compressed size
MAGIC = b"WVM1"
BLOCK = 512  # bits between stored ranks


class WaveletMatrix:
    """A sequence of ids below 2**32 with rank and select."""

    def __init__(self, size: int, zeros: list[int], planes: list[np.ndarray]):
        self.size, self.zeros, self.planes = size, zeros, planes
        self._ranks: dict[int, np.ndarray] = {}

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(ids.max(initial=0)).bit_length())
        now = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        zeros, planes = [], []
        for level in reversed(range(levels)):
            ones = (now & now.dtype.type(1 << level)) != 0
            planes.append(np.packbits(ones, bitorder="little"))
            low = np.flatnonzero(~ones)
            zeros.append(len(low))
            now = np.concatenate((now[low], now[np.flatnonzero(ones)]))
        return cls(len(ids), zeros, planes)

    def to_bytes(self) -> bytes:
        pack = zstandard.ZstdCompressor(level=1).compress
        parts = [HEADER.pack(MAGIC, self.size, len(self.planes))]
        for zeros, plane in zip(self.zeros, self.planes):
            data = pack(plane.tobytes())
            parts += [PLANE.pack(zeros, len(data)), data]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, file: bytes) -> WaveletMatrix:
        magic, size, levels = HEADER.unpack_from(file)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix file")
        at, zeros, planes = HEADER.size, [], []
        unpack = zstandard.ZstdDecompressor().decompress
        for _ in range(levels):
            count, length = PLANE.unpack_from(file, at)
            at += PLANE.size
            zeros.append(count)
            planes.append(np.frombuffer(unpack(file[at:at + length]) if length else b"", dtype=np.uint8))
            at += length
        return cls(size, zeros, planes)

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first `end` bits of a plane."""
        plane = self.planes[level]
        if level not in self._ranks:
            counts = np.bitwise_count(np.pad(plane, (0, -len(plane) % (BLOCK // 8)))).reshape(-1, BLOCK // 8)
            self._ranks[level] = np.concatenate(([0], np.cumsum(counts.sum(axis=1, dtype=np.int64))))
        block = end // BLOCK
        ones = int(self._ranks[level][block]) + int(np.bitwise_count(plane[block * BLOCK // 8:end // 8]).sum())
        return ones + (int(plane[end // 8]) & (1 << end % 8) - 1).bit_count() if end % 8 else ones

    def access(self, position: int) -> int:
        """The id at a position."""
        if not 0 <= position < self.size:
            raise IndexError(position)
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit = int(self.planes[level][position // 8]) >> position % 8 & 1
            ones = self._ones(level, position)
            position = zeros + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def rank(self, value: int, end: int) -> int:
        """How often an id occurs before a position."""
        begin, end = self._range(value, end)
        return end - begin

    def count(self, value: int) -> int:
        return self.rank(value, self.size)

    def _range(self, value: int, end: int) -> tuple[int, int]:
        begin, levels = 0, len(self.zeros)
        if value >> levels:
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            b, e = self._ones(level, begin), self._ones(level, end)
            begin, end = (zeros + b, zeros + e) if value >> levels - 1 - level & 1 else (begin - b, end - e)
        return begin, end

    def select(self, value: int, k: int) -> int:
        """Position of the k-th occurrence of an id, counted from 0."""
        begin, end = self._range(value, self.size)
        if not 0 <= k < end - begin:
            raise IndexError(k)
        position = begin + k
        for level in reversed(range(len(self.zeros))):
            zeros = self.zeros[level]
            one = position >= zeros
            wanted = position - zeros + 1 if one else position + 1
            low, high = 0, self.size  # the shortest prefix that holds as many such bits
            while low < high:
                middle = (low + high) // 2
                ones = self._ones(level, middle)
                if (ones if one else middle - ones) < wanted:
                    low = middle + 1
                else:
                    high = middle
            position = low - 1
        return position

    def ids(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane up."""
        now = np.zeros(self.size, dtype=np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for level in reversed(range(len(self.zeros))):
            ones = np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)
            before = np.empty_like(now)
            before[np.flatnonzero(~ones)] = now[:self.zeros[level]]
            before[np.flatnonzero(ones)] = now[self.zeros[level]:] | now.dtype.type(1 << len(self.zeros) - 1 - level)
            now = before
        return now.astype(np.uint32)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> LibraryEncoder:
    """The library's encoder, kept by a worker process from task to task."""
    return LibraryEncoder(definition)


SHARDS = "part int, shard int, n_tokens long, docs array<long>, sizes array<long>, file binary"


def write_shards(docs: DataFrame, definition: str, end_id: int = 0, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode all documents in ascending doc_id order into wavelet matrix files, one per row.

    Files hold whole documents, each followed by `end_id`, up to `shard_tokens`
    ids or one document. (part, shard) gives their order; docs and sizes list
    the documents in a file. The rows are stored as Parquet in the shared work
    folder, so any store that Spark reads can hold them. A null text counts as
    empty, a null id as the largest; rows that repeat an id each have a place.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, shard = _encoder(shared.value).encode, TaskContext.get().partitionId(), 0
        end = np.uint32(end_id).tobytes()
        ids, keys, sizes, total = [], [], [], 0

        def row():
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), dtype=np.uint32))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()), "n_tokens": [total],
                "docs": pa.array([keys], pa.list_(pa.int64())), "sizes": pa.array([sizes], pa.list_(pa.int64())),
                "file": [matrix.to_bytes()]})

        for batch in batches:
            for first, texts in slices(batch, limit=ENCODED_BYTES):
                for doc, data in zip(batch.column("doc").slice(first, len(texts)).to_pylist(), encode(texts)):
                    n = len(data) // 4 + 1
                    if total and total + n > shard_tokens:
                        yield row()
                        ids, keys, sizes, total, shard = [], [], [], 0, shard + 1
                    ids += [data, end]
                    keys.append(doc)
                    sizes.append(n)
                    total += n
        if total:
            yield row()

    rows = whole_rows(docs.select("doc_id", "text")).select("doc", "tag", "text")
    return saved(rows.repartitionByRange("doc", "tag").sortWithinPartitions("doc", "tag").mapInArrow(run, SHARDS), "shards")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, shard, docs, sizes, file in zip(*(batch.column(c) for c in ("part", "shard", "docs", "sizes", "file"))):
            ids = WaveletMatrix.from_bytes(file.as_py()).ids()
            sizes = sizes.values.to_numpy()
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays([
                pa.array([part.as_py()] * len(sizes), pa.int32()), pa.array([shard.as_py()] * len(sizes), pa.int32()),
                docs.values, pa.array(ends - sizes), pa.array(sizes),
                pa.array([zlib.crc32(ids[e - n:e]) for e, n in zip(ends.tolist(), sizes.tolist())], pa.int64()),
            ], names=["part", "shard", "doc", "offset", "n_tokens", "ids_crc32"])


def read_documents(shards: DataFrame) -> DataFrame:
    """Each document's place in the token stream, as read back from the files.

    Returns doc_id, start (ids before it), n_tokens (with the end id) and
    ids_crc32, the checksum of its ids as little-endian 32-bit integers.
    """
    # Running totals in two steps: over the few partitions, then over the files of each.
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("base"))
    files = shards.select("part", "shard", F.coalesce(
        F.sum("n_tokens").over(before.partitionBy("part").orderBy("shard")), F.lit(0)).alias("inner")).join(parts, "part")
    docs = shards.select("part", "shard", "docs", "sizes", "file").mapInArrow(
        _read, "part int, shard int, doc long, offset long, n_tokens long, ids_crc32 long")
    return docs.join(files, ["part", "shard"]).select(
        F.nullif("doc", F.lit(LAST_ID)).alias("doc_id"), (F.col("base") + F.col("inner") + F.col("offset")).alias("start"),
        "n_tokens", "ids_crc32")


def document_places(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and tell where each one lies in the stream."""
    return read_documents(write_shards(read_raw(spark, root, "documents"), tokenizer_file()))
