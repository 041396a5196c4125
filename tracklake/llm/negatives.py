"""Hard negatives for training embedding models.

For an anchor and one of its nearest rows of the same label (a positive), hard
negatives are the nearest rows of other labels whose score lies in a window
below that of the positive. Both searches are threshold joins: rows are indexed
by dimension, without the trailing dimensions whose norm is too small to lift a
row over the threshold. Partial scores are summed over the index, rows that the
left-out dimensions can't save are dropped, and the rest is scored in full. The
threshold of an anchor starts high and falls until its windows are full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.llm.common import saved

SCALE = 256  # a component x becomes floor(SCALE * x)
ANCHORS = 4096  # anchors that a task searches for at once
STRIPE_ROWS = 4_000_000  # rows that a task looks through for them, at most on average
LEAST_ROWS = 512  # rows worth a task of their own
STEP = 0.6  # factor between one threshold and the next
LOWEST = 0.05  # share of the highest possible score below which all rows are looked at
GROUP = 8  # dimensions whose postings are summed in one product
PIECE = 512  # anchors whose partial scores are held at once
FOUND = "anchor long, target long, target_score long, other long, score long"


def _tail_norms(x: np.ndarray) -> np.ndarray:
    """Norm of each row from every dimension on, and 0 behind the last."""
    squares = np.cumsum(x[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.pad(squares, ((0, 0), (0, 1))))


class PostingIndex:
    """Rows by dimension, for inner products of at least `share` times the norm of the other vector."""

    def __init__(self, rows: np.ndarray, tails: np.ndarray, share: float):
        size = rows.shape[1]
        depth = (tails[:, :size] >= share).sum(axis=1)
        self.order = np.argsort(-depth, kind="stable")  # so each dimension's postings are a prefix
        self.depth = depth[self.order]
        self.left = tails[self.order, self.depth]
        indexed = rows[self.order]
        outside = np.arange(size) >= self.depth[:, None]
        self.rest = np.where(outside, indexed, 0)
        indexed[outside] = 0
        self.postings = []
        for d in range(0, size, GROUP):
            n = int(np.searchsorted(-self.depth, -d))
            self.postings.append((slice(d, d + GROUP), n, indexed[:n, d:d + GROUP].T.copy()))

    def at_least(self, vectors: np.ndarray, tails: np.ndarray, least: np.ndarray,
                 allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs (vector, row, score) that reach a vector's threshold, of those allowed."""
        scores = np.zeros((len(vectors), len(self.order)))
        for dims, n, values in self.postings:
            scores[:, :n] += vectors[:, dims] @ values
        bound = tails[:, self.depth] * self.left
        reach = scores + bound * (1 + 1e-9) >= least[:, None]
        i, j = np.nonzero(reach & allowed[:, self.order])
        score = scores[i, j]
        open_pairs = np.flatnonzero(self.left[j] > 0)
        for s in range(0, len(open_pairs), 1 << 18):
            at = open_pairs[s:s + (1 << 18)]
            score[at] += np.einsum("ij,ij->i", vectors[i[at]], self.rest[j[at]])
        sure = score >= least[i]
        return i[sure], self.order[j[sure]], score[sure]


class Search:
    """The best `k` rows of each window of a block of anchors, over rows that come in batches."""

    def __init__(self, anchors: pa.Table, k: int, same_label: bool):
        self.k, self.same = k, same_label
        self.ids, self.labels = (anchors.column(c).to_numpy() for c in ("id", "label"))
        self.codes = _matrix(anchors.column("codes").combine_chunks(), len(self.ids))
        self.tails = _tail_norms(self.codes)
        windows = anchors.column("windows").combine_chunks()
        counts = np.diff(windows.offsets.to_numpy())
        fields = [windows.flatten().field(c).to_numpy() for c in ("target", "score", "low", "high")]
        self.owner = np.repeat(np.arange(len(self.ids)), counts)
        self.target, self.target_score, self.low, self.high = fields
        self.floor = self.low.astype(float)  # what a row must reach to count in a window
        self.full = np.zeros(len(self.owner), dtype=bool)
        self.found = [np.zeros(0, dtype=np.int64) for _ in range(3)]  # window, row id, score

    def _least(self, values: np.ndarray) -> np.ndarray:
        """Smallest value among the windows of each anchor."""
        out = np.full(len(self.ids), np.inf)
        np.minimum.at(out, self.owner, values)
        return out

    def _keep(self, window: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        window, ids, scores = (np.concatenate(p) for p in zip(self.found, (window, ids, scores)))
        order = np.lexsort((ids, -scores, window))
        window, ids, scores = window[order], ids[order], scores[order]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        last = place == self.k - 1
        self.full[window[last]] = True
        self.floor[window[last]] = scores[last]
        best = place < self.k
        self.found = [window[best], ids[best], scores[best]]

    def look_through(self, ids: np.ndarray, labels: np.ndarray, codes: np.ndarray) -> None:
        tails = _tail_norms(codes)
        norms = self.tails[:, 0]
        highest = np.zeros(len(self.ids))
        np.maximum.at(highest, self.owner, self.high.astype(float))
        highest = np.minimum(norms * tails[:, 0].max(initial=0) + 1, highest)
        seen = np.full(len(self.ids), np.inf)  # rows from this score on are counted already
        active = np.flatnonzero(np.isfinite(self._least(self.floor)))
        level = 1.0
        while len(active):
            level = level * STEP if level * STEP >= LOWEST else -np.inf
            floor, filled = self._least(self.floor), self._least(self.full) > 0
            least = np.where(filled, floor, np.maximum(floor, highest * level if level > 0 else -np.inf))
            with np.errstate(divide="ignore", invalid="ignore"):
                share = np.where(norms[active] > 0, least[active] / norms[active], -np.inf).min()
            index = PostingIndex(codes, tails, share)
            hits = []
            for s in range(0, len(active), PIECE):
                at = active[s:s + PIECE]
                allowed = (self.labels[at][:, None] == labels) == self.same
                i, j, score = index.at_least(self.codes[at], self.tails[at], least[at], allowed)
                new = (score < seen[at[i]]) & (ids[j] != self.ids[at[i]])
                hits.append((at[i[new]], j[new], score[new]))
            self._add(*(np.concatenate(h) for h in zip(*hits)), ids)
            seen[active] = least[active]
            active = active[least[active] > self._least(self.floor)[active]]

    def _add(self, anchor: np.ndarray, row: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Put each scored row into the windows of its anchor that it fits."""
        first, last = (np.searchsorted(self.owner, anchor, side=s) for s in ("left", "right"))
        parts = []
        for w in range(int((last - first).max(initial=0))):
            window = np.minimum(first + w, len(self.owner) - 1)
            fits = (first + w < last) & (score >= self.floor[window]) & (score <= self.high[window])
            parts.append((window[fits], ids[row[fits]], score[fits].astype(np.int64)))
        if parts:
            self._keep(*(np.concatenate(p) for p in zip(*parts)))

    def result(self) -> pa.RecordBatch:
        window, ids, scores = self.found
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (self.ids[self.owner[window]], self.target[window], self.target_score[window], ids, scores)],
            names=["anchor", "target", "target_score", "other", "score"])


def _matrix(codes: pa.ListArray, n: int) -> np.ndarray:
    return codes.flatten().to_numpy().reshape(n, -1).astype(float) if n else np.zeros((0, 0))


def _search_task(k: int, same_label: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, anchors, search = None, [], None
        for batch in batches:
            keys = batch.column("key").to_numpy()
            kinds = batch.column("windows").is_valid().to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(keys) != 0) | (np.diff(kinds.view(np.int8)) != 0)) + 1
            for a, b in zip([0, *edges], [*edges, len(keys)]):
                part = batch.slice(a, b - a)
                if keys[a] != key:
                    if search:
                        yield search.result()
                    key, anchors, search = keys[a], [], None
                if kinds[a]:
                    anchors.append(part)
                elif anchors:
                    search = search or Search(pa.Table.from_batches(anchors), k, same_label)
                    search.look_through(part.column("id").to_numpy(), part.column("label").to_numpy(),
                                        _matrix(part.column("codes"), part.num_rows))
        if search:
            yield search.result()
    return run


def best_in_windows(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The `k` best rows of each window: of the anchor's label, or of all others.

    `anchors` has id, label, codes and windows (target, score, low, high);
    `rows` has id, label and codes. Higher scores come first, then smaller ids.
    A block of anchors meets the rows in stripes; each task streams one stripe
    and returns at most k rows for each window.
    """
    n, m = rows.count(), anchors.count()
    tasks = 3 * rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-m // ANCHORS))
    stripes = max(1, -(-n // STRIPE_ROWS), min(-(-n // LEAST_ROWS), -(-tasks // blocks)))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    stripe = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(stripes))
    queries = anchors.select(
        F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe"), block.alias("block"), "id", "label", "codes", "windows")
    searched = rows.select(
        stripe.alias("stripe"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "label", "codes",
        F.lit(None).cast(anchors.schema["windows"].dataType).alias("windows"))
    both = queries.union(searched).select(
        (F.col("block") * stripes + F.col("stripe")).alias("key"), "id", "label", "codes", "windows")
    found = (both.repartition(blocks * stripes, "key").sortWithinPartitions("key", F.col("windows").isNull())
             .mapInArrow(_search_task(k, same_label), FOUND))
    order = Window.partitionBy("anchor", "target").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable_rows(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Rows with an id, a label and only finite components, as id, label, codes and anchor.

    Vectors shorter than the longest are filled up with zeros. Of several rows
    with one id, the one with the smallest label, then vector, counts.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    codes = F.transform(value, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & value.isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("id"),
                    F.struct(F.col("label").cast("long").alias("label"), codes.alias("codes"), is_anchor.alias("anchor")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    rows = saved(rows, "vectors")
    longest = rows.agg(F.max(F.size("codes"))).first()[0] or 0
    filled = F.concat("codes", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("codes")))
    return rows.withColumn("codes", filled)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """Hard negatives of every anchor and positive.

    `vectors` has vec_id, embedding and an integer label; `is_anchor` tells
    which rows are anchors. An anchor's positives are the `positives` rows of
    its label with the highest scores. Its negatives are the best `negatives`
    rows of other labels that score `low` to `high` per cent of a positive's
    score. A score is the inner product of the vectors in whole numbers (see
    SCALE), exact below 2**53. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score; a pair without negatives
    has no rows. Other columns are ignored; see ``usable_rows`` for odd rows.
    """
    rows = usable_rows(vectors, is_anchor)
    anchors = rows.where("anchor").select("id", "label", "codes")
    rows = rows.select("id", "label", "codes")
    lowest, highest = -(1 << 62), 1 << 62
    everything = F.array(F.struct(F.lit(0).cast("long").alias("target"), F.lit(0).cast("long").alias("score"),
                                  F.lit(lowest).alias("low"), F.lit(highest).alias("high")))
    near = best_in_windows(anchors.withColumn("windows", everything), rows, positives, same_label=True)
    score = F.col("score")
    window = F.struct(F.col("other").alias("target"), "score",
                      F.expr(f"(score * {low} + 99) div 100").alias("low"), F.expr(f"score * {high} div 100").alias("high"))
    windows = saved(near.where(score >= 0).groupBy(F.col("anchor").alias("id")).agg(F.collect_list(window).alias("windows")), "positives")
    found = best_in_windows(anchors.join(windows, "id"), rows, negatives, same_label=False)
    return found.select(F.col("anchor").alias("anchor_id"), F.col("target").alias("positive_id"), "rank",
                        F.col("other").alias("negative_id"), F.col("target_score").alias("positive_score"),
                        F.col("score").alias("negative_score"))
