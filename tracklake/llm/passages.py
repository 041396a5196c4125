"""Arrow functions that find anchors in texts and the passages around them.

They work on words or on bytes: a `split` function turns some texts into the
prefix sums of their symbols and the number of the text that each symbol is in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from tracklake.llm import rolling
from tracklake.llm.common import slices

Split = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

SEEDS = "anchor long, context long, doc long, tag long, first int, last int"
WINDOWS = "anchor long, passage long, doc long, tag long, first int, last int"


def words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums over the words of all texts, and the index of each word's text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    starts, _, codes = rolling.word_codes(data)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return rolling.prefix_sums(codes), np.searchsorted(ends, starts, side="right")


def bytes_(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums over the bytes of all texts, and the index of each byte's text."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    return rolling.prefix_sums(rolling.byte_codes()[data]), np.repeat(np.arange(len(texts)), [len(t) for t in texts])


def seed_rows(split: Split, length: int, gram: int):
    """Rows SEEDS: each anchor's gram and its context, which spans all passages that chose it.

    first and last are the starts of those passages, counted within their text.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, tags = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "tag"))
            for row, texts in slices(batch):
                sums, text = split(texts)
                valid = np.zeros(len(text), dtype=bool)
                if len(text) >= length:
                    valid[: len(text) - length + 1] = text[: len(text) - length + 1] == text[length - 1 :]
                at, first, last = rolling.anchors(sums, valid, length, gram)
                if not len(at):
                    continue
                begin = np.searchsorted(text, text[at])
                yield pa.RecordBatch.from_arrays([
                    pa.array(rolling.window_hashes(sums, at, at + gram).view(np.int64)),
                    pa.array(rolling.window_hashes(sums, first, last + length).view(np.int64)),
                    pa.array(docs[row + text[at]]), pa.array(tags[row + text[at]]),
                    pa.array((first - begin).astype(np.int32)), pa.array((last - begin).astype(np.int32)),
                ], names=["anchor", "context", "doc", "tag", "first", "last"])
    return find


def passage_rows(split: Split, length: int):
    """Rows WINDOWS: each passage of the column seeds (anchor, first, last) on its own."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, tags, seeds = (batch.column(c) for c in ("doc", "tag", "seeds"))
            for row, texts in slices(batch):
                sums, text = split(texts)
                part = seeds.slice(row, len(texts))
                flat = part.flatten()
                anchor, first, last = (flat.field(k).to_numpy(zero_copy_only=False) for k in range(3))
                owner = np.repeat(np.arange(len(texts)), part.value_lengths().to_numpy(zero_copy_only=False))
                count = last - first + 1
                owner, anchor = np.repeat(owner, count), np.repeat(anchor, count)
                start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
                at = np.searchsorted(text, owner) + start
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchor),
                    pa.array(rolling.window_hashes(sums, at, at + length).view(np.int64)),
                    docs.take(pa.array(row + owner)), tags.take(pa.array(row + owner)),
                    pa.array(start.astype(np.int32)), pa.array(start.astype(np.int32)),
                ], names=["anchor", "passage", "doc", "tag", "first", "last"])
    return extend
