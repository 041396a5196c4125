"""Log-probabilities of texts under a trigram model learnt from the corpus itself.

Texts become blocks of word codes once. Blocks and the parts of the model then
exchange distinct keys, packed and sorted, never single words: each block asks
for the totals of its words, then sends its trigrams to the parts of the model.
A part learns from all of them, keeps them in a trie, and answers each block.
All trigrams with one middle word share a part; those of very frequent middle
words are split by the word before. What follows such a word is first added up
over its shares, so that splitting it changes no probability.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklake.llm import rolling
from tracklake.llm.common import read_raw, saved, slices
from tracklake.llm.ngram_trie import SLICE, Counts, NgramTrie, quantised, restored

START, END = 1, 2  # codes of what stands before and after every text
BLOCK_WORDS = 1 << 20  # words of a block, before the text that fills it
TEXT_BYTES = 1 << 20  # a longer text is cut between words
PART_WORDS = 1 << 20  # words of a part of the model, on average
LEAST_WORDS = 1 << 18  # words worth a task of their own
WORD_BITS = 21  # a block has fewer distinct words than 2**21
DISCOUNT = 0.75  # taken from every count, for words not seen in its place
BLOCKS = "row {row}, block long, doc int, homes array<long>, docs array<int>, sizes array<int>, learn array<boolean>, words binary, stream binary"
SPACES = np.array([32, 9, 10, 11, 12, 13])


def packed(values: np.ndarray) -> bytes:
    """Whole numbers as compressed byte-planes; ascending ones as their differences."""
    values = values.astype(np.uint64)
    rising = bool((values[1:] >= values[:-1]).all())
    if rising:
        values = np.diff(values, prepend=np.uint64(0))
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width, rising]) + zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[2:]), np.uint8).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    values[:, :data[0]] = planes.T
    values = values.view("<u8").ravel()
    return np.cumsum(values, dtype=np.uint64) if data[1] else values


def _lower() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def _streams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word codes of whole texts, each between two starts and an end, and the length of each stream."""
    data = _lower()[np.frombuffer(b"\n".join(texts), dtype=np.uint8)]
    starts, _, codes = rolling.word_codes(data)
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    n = np.bincount(text, minlength=len(texts)) + 3
    stream = np.full(n.sum(), START, dtype=np.uint64)
    stream[np.arange(len(codes)) + 3 * text + 2] = codes
    stream[np.cumsum(n) - 1] = END
    return stream, n


def _cut(text: bytes, size: int) -> Iterator[bytes]:
    """Cut a text at white space, into parts of this size or a word more."""
    at, data = 0, np.frombuffer(text, dtype=np.uint8)
    while len(text) - at > size:
        end = at + size
        while end < len(text) and not (gaps := np.flatnonzero(np.isin(data[end:end + 65536], SPACES))).size:
            end += 65536
        if end >= len(text):
            break
        yield text[at:end + gaps[0]]
        at = end + int(gaps[0])
    yield text[at:]


def _block_task(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, doc = TaskContext.get().partitionId() << 32, 0
        waiting: list[tuple] = []

        def rows(n: int, **columns) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

        def finished() -> pa.RecordBatch:
            homes, docs, sizes, learn, streams = zip(*waiting)
            words, stream = np.unique(np.concatenate(streams), return_inverse=True)
            values = [np.concatenate(x) for x in (homes, docs, sizes, learn)]
            return rows(1, block=[block], words=[packed(words)], stream=[packed(stream)],
                        **{k: [v] for k, v in zip(("homes", "docs", "sizes", "learn"), values)})

        home = block
        for batch in batches:
            learns = batch.column("learn").to_numpy(zero_copy_only=False)
            first = doc
            yield rows(batch.num_rows, row=batch.column("row"), block=np.full(batch.num_rows, home),
                       doc=first + np.arange(batch.num_rows))
            doc += batch.num_rows
            for row, texts in slices(batch):
                learn = learns[row:row + len(texts)]
                if len(texts) == 1 and len(texts[0]) > TEXT_BYTES:
                    lead = np.full(2, START, dtype=np.uint64)
                    parts = list(_cut(texts[0], TEXT_BYTES))
                    for part in parts:
                        stream = np.concatenate((lead, _streams([part])[0][2:]))
                        stream = stream if part is parts[-1] else stream[:-1]
                        lead = stream[-2:]
                        waiting.append(([home], [first + row], [len(stream)], learn, stream))
                        if sum(len(w[-1]) for w in waiting) > BLOCK_WORDS:
                            yield finished()
                            block, waiting = block + 1, []
                    continue
                stream, sizes = _streams(texts)
                waiting.append((np.full(len(texts), home), first + row + np.arange(len(texts)), sizes, learn, stream))
                if sum(len(w[-1]) for w in waiting) > BLOCK_WORDS:
                    yield finished()
                    block, waiting = block + 1, []
        if waiting:
            yield finished()
    return run


class Block:
    """The texts of a block, as places in its list of distinct words."""

    def __init__(self, sizes: np.ndarray, learn: np.ndarray, stream: bytes):
        self.sizes, self.stream = sizes, unpacked(stream).astype(np.int64)
        lead = np.cumsum(sizes) - sizes
        self.is_token = np.ones(len(self.stream), dtype=bool)
        self.is_token[lead] = self.is_token[lead + 1] = False
        self.learnt = np.repeat(learn, sizes)

    def trigrams(self) -> tuple[np.ndarray, ...]:
        """Distinct trigrams (middle, first and last word), how often learnt texts have them, and which one each token ends."""
        at = np.flatnonzero(self.is_token)
        keys = (self.stream[at - 1] << 2 * WORD_BITS) | (self.stream[at - 2] << WORD_BITS) | self.stream[at]
        distinct, which = np.unique(keys, return_inverse=True)
        low = (1 << WORD_BITS) - 1
        return (distinct >> 2 * WORD_BITS, distinct >> WORD_BITS & low, distinct & low,
                np.bincount(which, weights=self.learnt[at], minlength=len(distinct)), which)


def _binaries(batch, name: str) -> list:
    return [x.as_py() for x in batch.column(name)]


def _ask_for_words(parts: int):
    """Each block's distinct words by part, with how often learnt texts have them, and all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, number in enumerate(batch.column("block").to_pylist()):
                block, words = _block(batch, i), unpacked(batch.column("words")[i].as_py())
                uses = np.bincount(block.stream, minlength=len(words))
                learnt = np.bincount(block.stream[block.is_token & block.learnt], minlength=len(words))
                edges = np.searchsorted(_part_of(words, parts), np.arange(parts + 1)).tolist()
                spans = [(p, s, e) for p, (s, e) in enumerate(zip(edges, edges[1:])) if e > s]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([p for p, _, _ in spans], pa.int32()), "block": [number] * len(spans),
                    **{k: [packed(v[s:e]) for _, s, e in spans] for k, v in (("words", words), ("uses", uses), ("learnt", learnt))}})
    return run


def _part_of(words: np.ndarray, parts: int) -> np.ndarray:
    """Part of each word, ascending with its code."""
    return ((words >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _block(batch: pa.RecordBatch, i: int) -> Block:
    return Block(*(batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("sizes", "learn")),
                 batch.column("stream")[i].as_py())


def _count_words(frequent: int):
    """Number the words of a part, and tell each block their numbers and totals."""
    def run(table: pa.Table) -> pa.Table:
        asked = [unpacked(w) for w in _binaries(table, "words")]
        words, which = np.unique(np.concatenate(asked), return_inverse=True)
        uses, learnt = (np.bincount(which, weights=np.concatenate([unpacked(x) for x in _binaries(table, c)])).astype(np.int64)
                        for c in ("uses", "learnt"))
        hot = np.flatnonzero(uses > frequent)
        answers = np.split(which, np.cumsum([len(a) for a in asked])[:-1])
        n = table.num_rows
        first = np.arange(n) == 0
        return pa.table({
            "part": table.column("part"), "block": table.column("block"), "numbers": [packed(a) for a in answers],
            "totals": [packed(learnt[a]) for a in answers], "size": pa.array(np.where(first, len(words), 0)),
            "known": pa.array(np.where(first, (learnt > 0).sum(), 0)), "tokens": pa.array(np.where(first, learnt.sum(), 0)),
            "frequent": pa.array([hot.tolist() if f else [] for f in first], pa.list_(pa.int64())),
            "shares": pa.array([(uses[hot] // frequent + 1).tolist() if f else [] for f in first], pa.list_(pa.int64()))})
    return run


COUNTED = ("part int, block long, numbers binary, totals binary, size long, known long, tokens long, "
           "frequent array<long>, shares array<long>")


TRIGRAMS = "part int, block long, middle binary, first binary, last binary, times binary"


class Router:
    """Numbers words over all parts, and finds the part of the model that a trigram belongs to."""

    def __init__(self, offsets: dict[int, int], words: int, shares: dict[int, int], parts: int):
        self.offsets, self.words, self.parts = offsets, words, parts
        self.frequent = np.array(sorted(shares), dtype=np.int64)
        self.shares = np.array([shares[w] for w in sorted(shares)], dtype=np.uint64)

    def numbers(self, answers: list[dict]) -> np.ndarray:
        return np.concatenate([unpacked(a["numbers"]).astype(np.int64) + self.offsets[a["part"]] for a in answers])

    def route(self, middle: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The middle word's key, which tells the shares of a frequent word apart, and its part."""
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, middle), len(self.frequent) - 1)
            hot = np.flatnonzero(self.frequent[at] == middle)
            share = rolling.mix(first[hot].astype(np.uint64)) % self.shares[at[hot]]
            middle = middle.copy()
            middle[hot] += self.words * share.astype(np.int64)
        return middle, (rolling.mix(middle.astype(np.uint64) + np.uint64(1)) % np.uint64(self.parts)).astype(np.int64)

    def is_frequent(self, middle: np.ndarray) -> np.ndarray:
        return np.isin(middle % self.words, self.frequent)

    def pairs(self, middle: np.ndarray, last: np.ndarray) -> np.ndarray:
        """One number for a frequent middle word, whatever its share, and the word after it."""
        return np.searchsorted(self.frequent, middle % self.words) * self.words + last


def _send_trigrams(shared, frequent_only: bool = False):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        router = shared.value
        for batch in batches:
            for i, number in enumerate(batch.column("block").to_pylist()):
                numbers = router.numbers(batch.column("answers")[i].as_py())
                middle, first, last, times, _ = _block(batch, i).trigrams()
                middle, first, last = numbers[middle], numbers[first], numbers[last]
                if frequent_only:
                    middle, first, last, times = (x[router.is_frequent(middle)] for x in (middle, first, last, times))
                middle, part = router.route(middle, first)
                order = np.argsort(part, kind="stable")
                edges = np.searchsorted(part[order], np.arange(router.parts + 1)).tolist()
                spans = [(p, order[s:e]) for p, (s, e) in enumerate(zip(edges, edges[1:])) if e > s]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([p for p, _ in spans], pa.int32()), "block": [number] * len(spans),
                    **{k: [packed(v[at]) for _, at in spans]
                       for k, v in (("middle", middle), ("first", first), ("last", last), ("times", times))}})
    return run


def _order(middle: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    heads = np.unique(middle)
    bits = int(max(first.max(), last.max())).bit_length()
    if len(heads).bit_length() + 2 * bits < 64:  # one number holds all three
        return np.argsort((np.searchsorted(heads, middle) << 2 * bits) | (first << bits) | last, kind="stable")
    return np.lexsort((last, first, middle))


def _merged(table: pa.Table) -> tuple[tuple[np.ndarray, ...], list[np.ndarray]]:
    """Distinct trigrams of a part with how often learnt texts have them, and the places of those each block asked for."""
    parts = [[unpacked(x).astype(np.int64) for x in _binaries(table, c)] for c in ("middle", "first", "last", "times")]
    sizes = [len(x) for x in parts[0]]
    middle, first, last, times = (np.concatenate(p) for p in parts)
    del parts
    order = _order(middle, first, last)
    middle, first, last = middle[order], first[order], last[order]
    new = (np.diff(middle, prepend=-1) != 0) | (np.diff(first, prepend=-1) != 0) | (np.diff(last, prepend=-1) != 0)
    times = np.add.reduceat(times[order], np.flatnonzero(new))
    which = np.empty(len(order), dtype=np.int64)
    which[order] = np.cumsum(new) - 1
    return (middle[new], first[new], last[new], times), np.split(which, np.cumsum(sizes)[:-1])


def _ask_for_pairs(shared):
    """A part's pairs of a frequent word and the next one, each with the number of words seen before it there."""
    def run(table: pa.Table) -> pa.Table:
        router = shared.value
        (middle, _, last, times), _ = _merged(table)
        pairs, which = np.unique(router.pairs(middle, last), return_inverse=True)
        before = np.bincount(which, weights=times > 0).astype(np.int64)
        home = (rolling.mix(pairs.astype(np.uint64)) % np.uint64(router.parts)).astype(np.int64)
        order = np.argsort(home, kind="stable")
        edges = np.searchsorted(home[order], np.arange(router.parts + 1)).tolist()
        spans = [(h, order[s:e]) for h, (s, e) in enumerate(zip(edges, edges[1:])) if e > s]
        return pa.table({"home": pa.array([h for h, _ in spans], pa.int32()),
                         "part": pa.array([table.column("part")[0].as_py()] * len(spans), pa.int32()),
                         "pairs": [packed(pairs[at]) for _, at in spans], "before": [packed(before[at]) for _, at in spans]})
    return run


def _count_pairs(words: int):
    """Add up what the parts know of each pair, tell them, and sum up each frequent word."""
    def run(table: pa.Table) -> pa.Table:
        asked = [unpacked(x).astype(np.int64) for x in _binaries(table, "pairs")]
        pairs, which = np.unique(np.concatenate(asked), return_inverse=True)
        before = np.bincount(which, weights=np.concatenate([unpacked(x) for x in _binaries(table, "before")])).astype(np.int64)
        heads, owner = np.unique(pairs // words, return_inverse=True)
        sums = {"heads": heads, "seen": np.bincount(owner, weights=before).astype(np.int64),
                "kinds": np.bincount(owner, weights=before > 0).astype(np.int64)}
        answers = np.split(which, np.cumsum([len(a) for a in asked])[:-1])
        return pa.table({
            "part": table.column("part"), "pairs": table.column("pairs"), "before": [packed(before[a]) for a in answers],
            **{k: pa.array([v.tolist() if i == 0 else [] for i in range(table.num_rows)], pa.list_(pa.int64())) for k, v in sums.items()}})
    return run


PAIRS = "part int, pairs binary, before binary, heads array<long>, seen array<long>, kinds array<long>"


def _answer_trigrams(shared, seen_after: np.ndarray, kinds_after: np.ndarray, discount: float):
    """Learn one part of the model from all blocks, and answer each block in the order that it asked.

    For each frequent word, `seen_after` and `kinds_after` have the number of
    pairs of words seen around it, and of words seen after it.
    """
    def run(table: pa.Table, counted: pa.Table) -> pa.Table:
        router = shared.value
        (middle, first, last, times), asked = _merged(table)
        pairs, before = (np.concatenate([np.zeros(0, np.int64), *[unpacked(x).astype(np.int64) for x in _binaries(counted, c)]])
                         for c in ("pairs", "before"))
        order = np.argsort(pairs)
        pairs, before = pairs[order], before[order]

        def with_pairs(at: slice, explained: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            hot = np.flatnonzero(router.is_frequent(middle[at]))
            if len(hot):
                pair = router.pairs(middle[at][hot], last[at][hot])
                n, seen, kinds = before[np.searchsorted(pairs, pair)], seen_after[pair // router.words], kinds_after[pair // router.words]
                follows = np.where(n > 0, (n - discount) / np.maximum(seen, 1), 0.0)
                rest = np.where(seen > 0, discount * kinds / np.maximum(seen, 1), 1.0)
                explained[hot] += left[hot] * restored(quantised(follows))
                left[hot] *= restored(quantised(rest))
            return quantised(explained), quantised(left)

        pieces = [slice(at, at + SLICE) for at in range(0, len(middle), SLICE)]
        seen = times > 0
        if seen.any():
            with tempfile.TemporaryDirectory() as folder:
                trie = NgramTrie.write(os.path.join(folder, "trigrams"), Counts(*(x[seen] for x in (middle, first, last, times))),
                                       router.words, discount, router.is_frequent)
                replies = [with_pairs(at, *trie.query(middle[at], first[at], last[at])) for at in pieces]
        else:
            replies = [with_pairs(at, np.zeros(len(middle[at])), np.ones(len(middle[at]))) for at in pieces]
        explained, left = map(np.concatenate, zip(*replies))
        return pa.table({"part": table.column("part"), "block": table.column("block"),
                         "explained": [packed(explained[a]) for a in asked], "left": [packed(left[a]) for a in asked]})
    return run


def _score(shared, known: int, tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        router = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                block, answers = _block(batch, i), batch.column("answers")[i].as_py()
                numbers = router.numbers(answers)
                totals = np.concatenate([unpacked(a["totals"]) for a in answers]).astype(np.int64)
                middle, first, last, _, which = block.trigrams()
                order = np.argsort(router.route(numbers[middle], numbers[first])[1], kind="stable")
                explained, left = (np.zeros(len(order)) for _ in range(2))
                replies = batch.column("replies")[i].as_py()
                for out, name in ((explained, "explained"), (left, "left")):
                    out[order] = np.concatenate([restored(unpacked(r[name])) for r in replies])
                own = (totals + 1) / (tokens + known + 1)
                at = np.flatnonzero(block.is_token)
                text = np.repeat(np.arange(len(block.sizes)), block.sizes)[at]
                word = block.stream[at]
                scores = np.log10(np.minimum(explained + left * own[last], 1.0))[which]
                sums = [np.bincount(text, weights=w, minlength=len(block.sizes))
                        for w in (np.ones(len(at)), totals[word] > 0, np.log10(own)[word], scores)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("homes")[i].values, batch.column("docs")[i].values]
                    + [pa.array(s.astype(np.int64)) for s in sums[:2]] + [pa.array(s) for s in sums[2:]],
                    names=["block", "doc", "n_tokens", "n_known", "base_score", "score"])
    return run


def scored(docs: DataFrame, learn: Column, discount: float = DISCOUNT) -> DataFrame:
    """All rows and columns but text, with the log10 probability of each text.

    The model learns from the rows where `learn` is true (null: false). Letters
    A-Z count as a-z; tokens are the words between ASCII white space, then one
    end. Adds n_tokens, n_known (tokens that learnt texts have), train_tokens
    (all tokens of learnt texts), base_score (add-one word frequencies alone)
    and score (interpolated Kneser-Ney trigrams over these). A text that is
    null or empty has only its end. Rows that repeat are scored and counted each
    time. Input columns named like an added one are replaced.
    """
    spark = docs.sparkSession
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in [*added, "text"]], F.lit(0).alias("_")).alias("row"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    schema = BLOCKS.format(row=rows.schema["row"].dataType.simpleString())
    everything = saved(rows.mapInArrow(_block_task(to_arrow_schema(StructType.fromDDL(schema))), schema), "word-blocks")
    documents = everything.where("row is not null").select("row", "block", "doc")
    blocks = everything.where("stream is not null").drop("row", "doc")
    n = blocks.agg(F.sum(F.expr("aggregate(sizes, 0L, (a, x) -> a + x)"))).first()[0] or 0
    tasks = 3 * spark.sparkContext.defaultParallelism
    parts = max(1, -(-n // PART_WORDS), min(-(-n // LEAST_WORDS), tasks))

    counted = saved(blocks.mapInArrow(_ask_for_words(parts), "part int, block long, words binary, uses binary, learnt binary")
                    .groupBy("part").applyInArrow(_count_words(PART_WORDS // 2), COUNTED), "words")
    # One row for each part of the vocabulary; at most n / (PART_WORDS / 2) words are frequent.
    heads = counted.where("size > 0").select("part", "size", "known", "tokens", "frequent", "shares").orderBy("part").collect()
    sizes = np.cumsum([0, *[h.size for h in heads]]).tolist()
    offsets = {h.part: at for h, at in zip(heads, sizes)}
    shares = {w + offsets[h.part]: s for h in heads for w, s in zip(h.frequent, h.shares)}
    known, tokens = (sum(h[c] for h in heads) for c in ("known", "tokens"))
    router = spark.sparkContext.broadcast(Router(offsets, sizes[-1], shares, parts))

    answers = counted.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "numbers", "totals"))).alias("answers"))
    asking = blocks.drop("words").join(answers, "block")
    seen, kinds = (np.zeros(len(shares), dtype=np.int64) for _ in range(2))
    pairs = spark.createDataFrame([], PAIRS)
    if shares:
        pairs = saved(asking.mapInArrow(_send_trigrams(router, frequent_only=True), TRIGRAMS)
                      .groupBy("part").applyInArrow(_ask_for_pairs(router), "home int, part int, pairs binary, before binary")
                      .groupBy("home").applyInArrow(_count_pairs(sizes[-1]), PAIRS), "pairs")
        for s in (pairs.select(F.explode(F.arrays_zip("heads", "seen", "kinds")).alias("s")).groupBy("s.heads")
                  .agg(F.sum("s.seen").alias("seen"), F.sum("s.kinds").alias("kinds")).collect()):  # one row for each frequent word
            seen[s.heads], kinds[s.heads] = s.seen, s.kinds
    replies = saved(asking.mapInArrow(_send_trigrams(router), TRIGRAMS).groupBy("part")
                    .cogroup(pairs.select("part", "pairs", "before").groupBy("part"))
                    .applyInArrow(_answer_trigrams(router, seen, kinds, discount), "part int, block long, explained binary, left binary"),
                    "replies")
    replies = replies.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "explained", "left"))).alias("replies"))
    sums = (asking.join(replies, "block").mapInArrow(
        _score(router, known, tokens), "block long, doc int, n_tokens long, n_known long, base_score double, score double")
        .groupBy("block", "doc").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]))
    return (documents.join(sums, ["block", "doc"]).withColumn("train_tokens", F.lit(tokens).cast("long"))
            .select("row.*", *added).drop("_"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is left out of learning, by its id alone; one without an id is."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(True))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by a model of those that aren't held out."""
    docs = read_raw(spark, root, "documents").select("doc_id", "text")
    out = held_out(F.col("doc_id"))
    return scored(docs.select("doc_id", out.alias("held_out"), "text"), ~out)
