"""Token ids of many texts from the `tokenizers` library, which sees a repeated chunk only once while it is kept."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

KEPT_CHUNKS = 1_000_000  # distinct chunks that a worker keeps encoded; the result doesn't depend on it
JOINED = 16  # chunks given to the library in one string
BATCH = 2_000  # strings in one call of the library
BLANK = 0x20
_NARROW = np.array([chr(b).isspace() for b in range(128)] + [False] * 128)
_WIDE = [int.from_bytes(c.encode()) for c in map(chr, range(128, 0x10000)) if c.isspace()]


def white_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to white space."""
    white = _NARROW[data]
    lead = np.flatnonzero((data == 0xC2) | (data - np.uint8(0xE1) < 3))  # all wide white space starts so
    if len(lead):
        last = len(data) - 1
        two = data[lead].astype(np.int32) << 8 | data[np.minimum(lead + 1, last)]
        three = two << 8 | data[np.minimum(lead + 2, last)]
        pairs, triples = lead[np.isin(two, _WIDE)], lead[np.isin(three, _WIDE)]
        for at in (pairs, pairs + 1, triples, triples + 1, triples + 2):
            white[at] = True
    return white


def cut(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """All texts in chunks, and where each text starts and ends among them.

    Texts are cut before single blanks between other characters, where no
    token can span the cut.
    """
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    ends = np.cumsum([0, *map(len, texts)])
    white = white_bytes(data)
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-2] = (data[1:-1] == BLANK) & ~white[:-2] & ~white[2:]
    edge[ends[1:] - 1] = False  # a blank at the end of a text is no gap, whatever the next text starts with
    edge[ends] = True
    starts = np.flatnonzero(edge)
    chunks = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(joined)])
    return chunks, np.searchsorted(starts, ends)


class LibraryEncoder:
    """Encodes texts as the library does, without special tokens added around them.

    Keeps the chunks of the latest texts with their ids, in Arrow arrays that
    take a few dozen bytes for each.
    """

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        size = 1 + max(self.library.get_vocab().values(), default=0)
        self.opens = np.array([(self.library.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self.chunks = self.ids = pa.array([], pa.large_binary())

    def __call__(self, texts: list[str]) -> list[bytes]:
        return self.encode([t.encode() for t in texts])

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text as 32-bit integers."""
        chunks, ends = cut(texts)
        chunks = chunks.dictionary_encode()
        place = pc.index_in(chunks.dictionary, value_set=self.chunks)
        unseen = place.is_null()
        new = chunks.dictionary.filter(unseen)
        if len(self.chunks) + len(new) > KEPT_CHUNKS:
            used = place.drop_null()
            self.chunks, self.ids = self.chunks.take(used), self.ids.take(used)
            place = pc.index_in(chunks.dictionary, value_set=self.chunks)
        unseen = unseen.to_numpy(zero_copy_only=False)
        place = place.fill_null(0).to_numpy().astype(np.int64)
        place[unseen] = len(self.chunks) + np.arange(len(new))
        self.chunks = pa.concat_arrays([self.chunks, new])
        self.ids = pa.concat_arrays([self.ids, self._encode(new)])
        found = self.ids.take(pa.array(place[chunks.indices.to_numpy()]))
        at = np.frombuffer(found.buffers()[1], np.int64)[ends].tolist() if len(found) else [0] * len(ends)
        data = memoryview(found.buffers()[2] or b"")
        return [bytes(data[a:z]) for a, z in zip(at, at[1:])]

    def _encode(self, chunks: pa.Array) -> pa.Array:
        """The ids of each chunk.

        Chunks whose only blank is the one they start with go to the library many
        at a time; the tokens that open with a blank tell them apart.
        """
        if not len(chunks):
            return chunks
        starts = np.frombuffer(chunks.buffers()[1], np.int64)[:len(chunks) + 1]
        data = np.frombuffer(chunks.buffers()[2], np.uint8)[:starts[-1]]
        white = white_bytes(data)
        blanks = np.add.reduceat(data == BLANK, starts[:-1], dtype=np.int64)
        plain = (blanks == 1) & (data[starts[:-1]] == BLANK) & (np.diff(starts) > 1) & ~white[starts[1:] - 1]
        plain[plain] = ~white[starts[:-1][plain] + 1]
        order = np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain)))
        words = chunks.filter(pa.array(plain))
        ids = self._joined(words) if len(words) else words
        if ids is None:
            ids = self._apart(words)
        ids = pa.concat_arrays([ids, self._apart(chunks.filter(pa.array(~plain)))])
        return ids.take(pa.array(np.argsort(order)))

    def _joined(self, words: pa.Array) -> pa.Array | None:
        starts = np.frombuffer(words.buffers()[1], np.int64)[:len(words) + 1]
        at = np.append(starts[:-1:JOINED], starts[-1]).tolist()
        data = memoryview(words.buffers()[2])
        ids = np.concatenate(self._library([str(data[a:z], "utf-8") for a, z in zip(at, at[1:])]))
        first = np.flatnonzero(self.opens[ids])
        if len(first) != len(words) or first[0]:
            return None  # this vocabulary marks blanks in another way
        return _split(ids, np.append(first, len(ids)))

    def _apart(self, chunks: pa.Array) -> pa.Array:
        ids = self._library([c.decode() for c in chunks.to_pylist()])
        return _split(np.concatenate([np.zeros(0, np.uint32), *ids]), np.cumsum([0, *map(len, ids)]))

    def _library(self, strings: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for i in range(0, len(strings), BATCH)
                for e in self.library.encode_batch_fast(strings[i:i + BATCH], add_special_tokens=False)]


def _split(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(4 * ends), pa.py_buffer(ids)])
