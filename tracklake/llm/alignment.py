"""Alignment of the token sequences that two tokenizers give for the same text.

Tokens of both sides are linked where they share bytes. An inverted index holds
the documents of every linked pair of ids as compressed bitmaps: one for each
binary digit of how often the pair is linked in a document. Merged over all
documents, the bitmaps give a pair's links and documents; read the other way,
they return each pair's count to its documents.

Both tokenizers always cut before white space that follows another character,
so texts are aligned piece by piece, and each distinct piece only once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklake.llm.bpe import codec_for, tokenizer_file
from tracklake.llm.common import read_raw, saved

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # of the byte-level vocabulary
# Unicode's White_Space. Some sentencepiece models join a carriage return to what stands before it.
SPACE, BREAK = (rf"\t-\x0c{cr} \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000" for cr in (r"\r", ""))
CHUNK = re.compile(rf"[{SPACE}]*[^{SPACE}]+(?:\r[{SPACE}]*[^{SPACE}]*)*|[{SPACE}]+")
GAP = re.compile(rf"(?<=[^{SPACE}])[{BREAK}]")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
PIECE_CHARS = 1 << 20  # text that is aligned in one go
BLOCK_CHARS = 1 << 24  # text whose documents share bitmaps
BLOCK_DOCS = 1 << 16
HELD_LINKS = 1 << 22  # links kept before equal ones are counted together
JOINED = 50  # new chunks that are encoded as one text
CACHED_CHUNKS = 800_000  # distinct chunks that a worker keeps aligned; the result doesn't depend on it
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class ChunkAligner:
    """Aligns chunks of text and keeps, for each, its counts, its groups as text and its linked pairs."""

    def __init__(self, byte_level: str, pieces: bytes):
        codec = codec_for(byte_level)
        self.a_bytes = codec.bytes
        ranks = {b: i for i, b in enumerate(codec.bytes) if b and i not in codec.special.values()}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes.fromhex(m[1]) if (m := BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode()
                        for p in names]
        if any(GAP.search(p.replace("▁", " ")) for p in names):
            raise ValueError("a piece goes on after white space, so texts can't be cut there")
        # Every id as text, followed by what stands between ids within a group, and after the last.
        self.names = [f"{i}{c}" for size, ends in ((len(codec.bytes), ",|"), (len(names), ",;")) for i in range(size) for c in ends]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        self.b_size = len(names)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []  # '' where the tokens of a chunk don't spell it
        self.counts = np.zeros((0, len(COUNTS)), dtype=np.int64)
        self.starts = np.zeros(0, dtype=np.int64)
        self.pairs = np.zeros(0, dtype=np.int64)

    def _b_ids(self, chunks: list[str]) -> list[list[int]]:
        """The library puts a blank before each text: take the chunk's own away, or drop the piece of the added one."""
        own = [c[0] == " " for c in chunks]
        ids = self.b.encode([c[1:] if o else c for c, o in zip(chunks, own)], num_threads=1)
        # A lone blank is an empty text without its own, and gets no piece; two blanks stand for it and the added one.
        return [(i if len(c) > 1 else [self.b.piece_to_id("▁")]) if o else i[1:] for c, i, o in zip(chunks, ids, own)]

    def learn(self, chunks: list[str]) -> None:
        """Align chunks that aren't known yet, many in one text where the sides spell it."""
        single = [c for c in chunks if c[0] != " " or c[-1].isspace()]
        plain = sorted(set(chunks).difference(single))
        texts = ["".join(plain[i:i + JOINED]) for i in range(0, len(plain), JOINED)]
        done, sides = [], []
        for i, text, b in zip(range(0, len(plain), JOINED), texts, self.b.encode([t[1:] for t in texts], num_threads=1)):
            part = plain[i:i + JOINED]
            if b"".join(map(self.b_bytes.__getitem__, b)) == text.encode():
                done += part
                sides.append((self.a.encode_ordinary(text), b))
            else:
                single += part
        unspelt = []
        for c, b in zip(single, self._b_ids(single)):
            if b"".join(map(self.b_bytes.__getitem__, b)) == c.encode():
                done.append(c)
                sides.append((self.a.encode_ordinary(c), b))
            else:
                unspelt.append(c)
        self._append(unspelt, np.zeros((len(unspelt), len(COUNTS)), dtype=np.int64), self.pairs[:0], [""] * len(unspelt))
        if done:
            a, b = (np.concatenate([np.array(ids[side], dtype=np.int64) for ids in sides]) for side in (0, 1))
            self._append(done, *self._align(a, b, np.cumsum([len(c.encode()) for c in done])))

    def _append(self, chunks: list[str], counts: np.ndarray, pairs: np.ndarray, groups: list[str]) -> None:
        self.known.update(zip(chunks, range(len(self.groups), len(self.groups) + len(chunks))))
        links = counts[:, 3]
        self.starts = np.concatenate((self.starts, len(self.pairs) + np.cumsum(links) - links))
        self.counts = np.concatenate((self.counts, counts))
        self.pairs = np.concatenate((self.pairs, pairs))
        self.groups += groups

    def _align(self, a: np.ndarray, b: np.ndarray, chunk_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Counts, linked pairs and groups of chunks, from the ids of both sides and the byte where each chunk ends."""
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        # Between two neighbouring ends of either side, one token of each shares the bytes.
        ends = np.union1d(a_ends, b_ends)
        pairs = a[np.searchsorted(a_ends, ends)] * self.b_size + b[np.searchsorted(b_ends, ends)]
        a_last, b_last = np.isin(a_ends, b_ends, assume_unique=True), np.isin(b_ends, a_ends, assume_unique=True)
        a_stop, b_stop = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1  # of each group
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + np.repeat(np.append(0, b_stop[:-1]), np.diff(a_stop, prepend=0))] = 2 * a + a_last
        order[np.arange(len(b)) + np.repeat(a_stop, np.diff(b_stop, prepend=0))] = 2 * (b + len(self.a_bytes)) + b_last
        words = list(map(self.names.__getitem__, order.tolist()))
        upto = np.column_stack([np.searchsorted(e, chunk_ends) + 1 for e in (a_ends, b_ends, a_ends[a_stop - 1], ends)])
        cuts = [0, *(upto[:, 0] + upto[:, 1]).tolist()]
        return np.diff(upto, axis=0, prepend=0), pairs, ["".join(words[s:e]) for s, e in zip(cuts, cuts[1:])]

    def links_of(self, entries: np.ndarray) -> np.ndarray:
        """Linked pairs of a row of chunks, in order."""
        n = self.counts[entries, 3]
        return self.pairs[np.repeat(self.starts[entries] - (np.cumsum(n) - n), n) + np.arange(n.sum())]


def _pieces(text: str, size: int) -> Iterator[str]:
    """Cut a text before white space, into pieces of this size or a word more."""
    at = 0
    while len(text) - at > size and (gap := GAP.search(text, at + size)):
        yield text[at:gap.start()]
        at = gap.start()
    yield text[at:]


class Block:
    """Documents whose links are put into bitmaps together."""

    def __init__(self, held_links: int):
        self.held_links = held_links
        self.rows, self.counts, self.digests, self.chars = [], [], [], 0
        self.keys, self.times, self.waiting = np.zeros(0, np.int64), np.zeros(0, np.int64), []
        self.held = 0

    def add(self, aligner: ChunkAligner, row: pa.Scalar, pieces: list[list[str]]) -> None:
        digest, counts = hashlib.sha256(), np.zeros(len(COUNTS), dtype=np.int64)
        links = []
        for place, chunks in enumerate(pieces):
            entries = list(map(aligner.known.__getitem__, chunks))
            at = np.array(entries)
            found = aligner.counts[at]
            if not found[:, 0].all():
                counts, links, pieces = np.zeros(len(COUNTS), dtype=np.int64), [], []
                break
            groups = "".join(map(aligner.groups.__getitem__, entries)).encode()
            digest.update(groups if place < len(pieces) - 1 else groups[:-1])
            counts += found.sum(axis=0)
            links.append(aligner.links_of(at) << 16 | len(self.rows))
        self.rows.append(row)
        self.counts.append(counts)
        self.digests.append(digest.hexdigest() if pieces else "")
        self.waiting += links
        self.held += sum(map(len, links))
        if self.held > self.held_links:
            self.settle()

    def settle(self) -> None:
        new = np.sort(np.concatenate([self.keys[:0], *self.waiting]))
        first = np.flatnonzero(np.diff(new, prepend=-1))
        keys = np.concatenate((self.keys, new[first]))
        times = np.concatenate((self.times, np.diff(first, append=len(new))))
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.diff(keys[order], prepend=-1))
        self.keys = keys[order][first]
        self.times = np.add.reduceat(times[order], first) if len(first) else times
        self.waiting, self.held = [], 0

    def documents(self) -> dict[str, pa.Array]:
        counts = np.array(self.counts).reshape(-1, len(COUNTS))
        return {"row": pa.array(self.rows), "doc": pa.array(np.arange(len(self.rows)), pa.int32()),
                **{c: pa.array(counts[:, i]) for i, c in enumerate(COUNTS)}, "groups_sha256": pa.array(self.digests, pa.string())}

    def postings(self) -> Iterator[dict[str, pa.Array]]:
        """Bitmaps of the documents of each pair, one for each binary digit of how often they link it."""
        self.settle()
        pairs, docs = self.keys >> 16, (self.keys & 0xFFFF).astype(np.uint16)
        n_docs = np.diff(np.append(np.flatnonzero(np.diff(pairs, prepend=-1)), len(pairs)))
        distinct = pairs[np.flatnonzero(np.diff(pairs, prepend=-1))]
        for plane in range(int(self.times.max(initial=0)).bit_length()):
            on = np.flatnonzero(self.times >> plane & 1)
            first = np.flatnonzero(np.diff(pairs[on], prepend=-1))
            size = np.diff(np.append(first, len(on)))
            members, of = docs[on], pairs[on][first]
            width = -(-len(self.rows) // 8)
            dense = size * 2 > width
            data = [members[f:f + n].tobytes() if not d else _bitmap(members[f:f + n], width)
                    for f, n, d in zip(first.tolist(), size.tolist(), dense.tolist())]
            yield {"pair": pa.array(of), "plane": pa.array(np.full(len(of), plane), pa.int32()), "n": pa.array(size),
                   "n_docs": pa.array(n_docs[np.searchsorted(distinct, of)]),
                   "dense": pa.array(dense), "members": pa.array(data, pa.binary())}


def _bitmap(members: np.ndarray, width: int) -> bytes:
    bits = np.zeros(width * 8, dtype=bool)
    bits[members] = True
    return np.packbits(bits, bitorder="little").tobytes()


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> ChunkAligner:
    """The aligner of this worker process, kept from task to task."""
    return ChunkAligner(byte_level, pieces)


def _index_task(shared, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number, block = _aligner(*shared.value), TaskContext.get().partitionId() << 32, Block(HELD_LINKS)

        def rows(columns: dict[str, pa.Array]) -> pa.RecordBatch:
            n = len(next(iter(columns.values())))
            columns = {"block": pa.array(np.full(n, number)), **columns}
            return pa.RecordBatch.from_arrays(
                [columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

        def finished() -> Iterator[pa.RecordBatch]:
            yield rows(block.documents())
            yield from map(rows, block.postings())

        def add(waiting: list) -> None:
            if len(aligner.known) > CACHED_CHUNKS:
                aligner.forget()
            aligner.learn([c for c in set().union(*[p for _, pieces in waiting for p in pieces]) if c not in aligner.known])
            for row, pieces in waiting:
                block.add(aligner, row, pieces)

        for batch in batches:
            waiting, chars = [], 0
            for row, text in zip(batch.column("row"), batch.column("text")):
                text = text.as_py()
                waiting.append((row, [CHUNK.findall(p) for p in _pieces(" " + text, PIECE_CHARS)] if text else []))
                chars += len(text)
                block.chars += len(text)
                full = block.chars > BLOCK_CHARS or len(block.rows) + len(waiting) == BLOCK_DOCS
                if full or chars > PIECE_CHARS:
                    add(waiting)
                    waiting, chars = [], 0
                if full:
                    yield from finished()
                    number, block = number + 1, Block(HELD_LINKS)
            add(waiting)
        if block.rows:
            yield from finished()
    return run


def indexed(docs: DataFrame, byte_level: str, pieces: bytes) -> tuple[DataFrame, DataFrame]:
    """Align all documents; return them with their counts, and the inverted index of linked pairs.

    `byte_level` is the content of a byte-level vocabulary file (side a),
    `pieces` that of a sentencepiece model (side b). A document's block and doc
    name it in the index. The index has one row per block, pair and plane: the
    pair's documents whose number of links has that binary digit set.
    """
    added = ["block", "doc", *COUNTS, "groups_sha256"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in [*added, "text"]]).alias("row"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    schema = (f"row {rows.schema['row'].dataType.simpleString()}, block long, doc int, "
              + "".join(f"{c} long, " for c in COUNTS)
              + "groups_sha256 string, pair long, plane int, n long, n_docs long, dense boolean, members binary")
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))
    task = _index_task(shared, to_arrow_schema(StructType.fromDDL(schema)))
    both = saved(rows.mapInArrow(task, schema), "aligned")
    return (both.where("pair is null").select("row.*", *added),
            both.where("pair is not null").select("block", "pair", "plane", "n", "n_docs", "dense", "members"))


def pair_counts(postings: DataFrame, b_size: int) -> DataFrame:
    """Links and documents of each pair of ids, and whether no other pair of its id b has more links.

    `b_size` is the number of ids of side b. A pair's documents are those in
    any of its planes; n_docs counts them by block, beside every plane.
    """
    blocks = postings.groupBy("pair", "block").agg(F.expr("sum(shiftleft(n, plane))").alias("links"), F.max("n_docs").alias("docs"))
    pairs = blocks.groupBy("pair").agg(F.sum("links").alias("links"), F.sum("docs").alias("docs"))
    pairs = pairs.select("pair", F.expr(f"pair div {b_size}").alias("a"), (F.col("pair") % b_size).alias("b"), "links", "docs")
    return pairs.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def _returned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the links of each document, weighted with the counts of their pairs."""
    now, sums = None, np.zeros((2, BLOCK_DOCS), dtype=np.int64)

    def total() -> pa.RecordBatch:
        docs = np.flatnonzero(sums[0])
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), now)), pa.array(docs, pa.int32()),
                                           *map(pa.array, sums[:, docs])], names=["block", "doc", "count_sum", "n_best"])

    for batch in batches:
        blocks = batch.column("block").to_numpy()
        edges = np.flatnonzero(np.diff(blocks)) + 1
        for begin, end in zip([0, *edges], [*edges, len(blocks)]):
            if blocks[begin] != now:
                if now is not None:
                    yield total()
                now, sums = blocks[begin], np.zeros_like(sums)
            part = batch.slice(begin, end - begin)
            plane, links = part.column("plane").to_numpy(), part.column("links").to_numpy()
            best, dense = (part.column(c).to_numpy(zero_copy_only=False) for c in ("best", "dense"))
            lists = part.column("members").filter(pa.array(~dense))
            n = np.diff(np.frombuffer(lists.buffers()[1], np.int32)[lists.offset:lists.offset + len(lists) + 1]) // 2
            docs = np.frombuffer(b"".join(lists.to_pylist()), dtype=np.uint16)
            for weights, out in zip((links << plane, best.astype(np.int64) << plane), sums):
                np.add.at(out, docs, np.repeat(weights[~dense], n))
                for i in np.flatnonzero(dense):
                    bits = np.unpackbits(np.frombuffer(part.column("members")[i].as_py(), np.uint8), bitorder="little")
                    out[:len(bits)] += bits * weights[i]
    if now is not None:
        yield total()


def aligned(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """All rows and columns but text, with the alignment of each document's tokens.

    Adds n_a and n_b (tokens), n_groups (smallest runs of tokens that end
    together on both sides), n_links (pairs of tokens that share bytes), n_best
    (links whose pair of ids is the most frequent of its id b in all documents,
    ties included), count_sum (links of all documents with the same pair of
    ids, summed over the document's links) and groups_sha256, the digest of
    ``a1,a2|b1;a3|b2``. A blank is put before each text. A text that is null or
    empty, or that the tokens of one side don't spell, has zeros and ''. Input
    columns named like an added one are replaced.
    """
    documents, postings = indexed(docs, byte_level, pieces)
    size = sentencepiece.SentencePieceProcessor(model_proto=pieces).get_piece_size()
    counts = saved(pair_counts(postings, size).select("pair", "links", "best"), "pairs")
    # Both sides of each join grow with the corpus, so neither is ever broadcast.
    sums = (postings.join(counts.hint("merge"), "pair").select("block", "plane", "links", "best", "dense", "members")
            .repartition("block").sortWithinPartitions("block")
            .mapInArrow(_returned, "block long, doc int, count_sum long, n_best long"))
    totals = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    names = [c for c in documents.columns if c not in ("block", "doc", "groups_sha256", "n_best", "count_sum")]
    return documents.join(sums.hint("merge"), ["block", "doc"], "left").select(*names, *totals, "groups_sha256")


def piece_model(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """Read a sentencepiece model; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Align two tokenizers over every document."""
    docs = read_raw(spark, root, "documents").select("doc_id", "text")
    return aligned(docs, tokenizer_file(), piece_model())
