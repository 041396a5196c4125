"""Near duplicates by SimHash.

Fingerprints that differ in at most `distance` of their 64 bits are linked.
The bits are split into blocks; two linked fingerprints agree on all but
`distance` of the blocks (pigeonhole), so fingerprints are joined on every
such choice of blocks and then verified by counting the bits that differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.common import LAST_ID, read_raw, saved, slices, unpacked, whole_rows
from tracklake.llm.components import components

SHINGLE = 3
DISTANCE = 3
BLOCKS = 6
SEED = 42


def fingerprints(texts: list[bytes], shingle: int = SHINGLE) -> np.ndarray:
    """One 64-bit SimHash for each text, 0 for a text without words."""
    hashes: list[int] = []
    counts = []
    for text in texts:
        words = text.lower().split()  # on bytes, only A-Z and ASCII white space count
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64)
        starts = [0, *ends[:-1].tolist()]
        n = max(1, len(words) - shingle + 1) if words else 0
        stops = (ends[-n:] - 1).tolist() if n else []
        hashes += [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops)]
        counts.append(n)
    out = np.zeros(len(texts), dtype=np.uint64)
    counts = np.array(counts)
    some = np.flatnonzero(counts)
    if len(some):
        bits = np.unpackbits(np.array(hashes, dtype=np.uint64).view(np.uint8).reshape(-1, 8), axis=1)
        first = (np.cumsum(counts) - counts)[some]
        ones = np.add.reduceat(bits, first, axis=0, dtype=np.int64)
        out[some] = np.packbits(2 * ones > counts[some, None], axis=1).view(np.uint64)[:, 0]
    return out


def _fingerprint_rows(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch):
                part = batch.slice(row, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("doc"), part.column("tag"),
                     pa.array(fingerprints(texts, shingle).view(np.int64))],
                    names=["doc_id", "doc", "tag", "fp"])
    return run


def block_masks(distance: int = DISTANCE, blocks: int = BLOCKS) -> list[int]:
    """Bit masks, as signed longs, of each choice of blocks that linked fingerprints may agree on."""
    edges = np.linspace(0, 64, blocks + 1).round().astype(int).tolist()
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    sums = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in sums]


def _reach(values: np.ndarray, distance: int) -> list[tuple[int, np.ndarray]]:
    """Group fingerprints by reachability: the first of each group, and its other members.

    Each value is compared only with those that nothing has reached yet.
    """
    found = []
    rest = values
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        reached, todo = [], [root]
        while todo and len(rest):
            near = np.bitwise_count(rest ^ todo.pop()) <= distance
            if near.any():
                reached.append(rest[near])
                todo.extend(rest[near])
                rest = rest[~near]
        if reached:
            found.append((root, np.concatenate(reached)))
    return found


def _verify(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["choice", "block", "fp"]
        left = [np.zeros(0, dtype=np.int64)] * 3
        pending: list[list[np.ndarray]] = []

        def links(choice, block, fp):
            new = np.flatnonzero(np.concatenate(([True], (np.diff(choice) != 0) | (np.diff(block) != 0))))
            sizes = np.diff(np.concatenate((new, [len(fp)])))
            fp = fp.view(np.uint64)
            at = new[sizes == 2]
            at = at[np.bitwise_count(fp[at] ^ fp[at + 1]) <= distance]
            a, b = [fp[at]], [fp[at + 1]]
            for start, size in zip(new[sizes > 2], sizes[sizes > 2]):
                for root, members in _reach(fp[start:start + size], distance):
                    a.append(np.full(len(members), root))
                    b.append(members)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], names=["a", "b"])

        for batch in batches:
            columns = [batch.column(c).to_numpy() for c in names]
            if not len(columns[0]):
                continue
            if len(left[0]) and (left[0][0], left[1][0]) == (columns[0][-1], columns[1][-1]):
                pending.append(columns)  # the open group fills the whole batch
                continue
            columns = [np.concatenate([x, *(p[k] for p in pending), columns[k]]) for k, x in enumerate(left)]
            pending = []
            last = (columns[0] == columns[0][-1]) & (columns[1] == columns[1][-1])
            cut = len(last) - int(last.sum())
            left = [c[cut:] for c in columns]
            if cut:
                yield links(*(c[:cut] for c in columns))
        left = [np.concatenate([x, *(p[k] for p in pending)]) for k, x in enumerate(left)]
        if len(left[0]):
            yield links(*left)
    return run


def near_links(prints: DataFrame, distance: int = DISTANCE, blocks: int = BLOCKS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints `fp` within `distance` bits.

    Within a block, members link to the first that reaches them, so a block of
    n fingerprints gives fewer than n links.
    """
    keys = F.array(*[F.struct(F.lit(i).cast("long").alias("choice"), F.col("fp").bitwiseAND(F.lit(m)).alias("block"))
                     for i, m in enumerate(block_masks(distance, blocks))])
    return (prints.select("fp", F.explode(keys).alias("key")).select("key.choice", "key.block", "fp")
            .repartition("choice", "block").sortWithinPartitions("choice", "block", "fp")
            .mapInArrow(_verify(distance), "a long, b long"))


def grouped(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Every row's doc_id, fingerprint fp, and the smallest fingerprint `label` of its component."""
    rows = docs.select(F.col("row.doc_id").cast("long").alias("doc_id"), "doc", "tag", "text")
    prints = saved(rows.mapInArrow(_fingerprint_rows(shingle), "doc_id long, doc long, tag long, fp long"), "prints")
    found = components(near_links(prints.select("fp").distinct(), distance))
    return prints.join(found.select(F.col("a").alias("fp"), F.col("b").alias("label")), "fp", "left") \
        .withColumn("label", F.coalesce("label", "fp"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row.

    component_id is the smallest doc_id among all documents that links of at
    most `distance` bits reach. Null and empty texts have fingerprint zero and
    link like others. Rows without an id get a component_id too, null only if
    no row of their component has an id. Repeated rows stay.
    """
    rows = grouped(whole_rows(docs), shingle, distance)
    first = rows.groupBy("label").agg(F.min("doc").alias("first"))
    return rows.join(first, "label").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.nullif("first", F.lit(LAST_ID)).alias("component_id"))


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The documents, one of each group of near duplicates: that with the smallest doc_id."""
    rows = whole_rows(docs)
    chosen = (grouped(rows, shingle, distance).groupBy("label")
              .agg(F.min(F.struct("doc", "tag")).alias("first")).select("first.doc", "first.tag"))
    return unpacked(rows.join(saved(chosen, "chosen"), ["doc", "tag"]).dropDuplicates(["doc", "tag"]), [])


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return near_duplicates(read_raw(spark, root, "documents").select("doc_id", "text"))
