"""A trigram model in compact, memory-mapped levels.

Sorted whole numbers are kept in Elias-Fano form: the low bits side by side, the
high bits as gaps in a row of bits, about two bits a number more than the
information needs. All look-ups take arrays and answer them together.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

SLICE = 1 << 17  # numbers worked on at once, where each needs much room
STEP = 1e-3  # probabilities are kept as multiples of this in log10, in 16 bits; 0 stands for none


def quantised(p: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        q = np.round(-np.log10(np.maximum(p, 0)) / STEP) + 1
    return np.where(p > 0, np.clip(q, 1, 65535), 0).astype(np.uint16)


def restored(q: np.ndarray) -> np.ndarray:
    return np.where(q > 0, 10.0 ** (-STEP * (q.astype(float) - 1)), 0.0)


class EliasFano:
    """An ascending sequence of whole numbers."""

    def __init__(self, size: int, low_bits: int, high: np.ndarray, low: np.ndarray):
        self.size, self.low_bits, self.high, self.low = size, low_bits, high, low
        self.ones = np.concatenate(([0], np.cumsum(np.bitwise_count(high), dtype=np.int64)))
        self.zeros = np.arange(len(self.ones)) * 64 - self.ones
        # Low bits may start at any bit, so they are read through overlapping 8-byte words.
        self.windows = np.ndarray((len(low) - 7,), dtype="<u8", buffer=low, strides=(1,))

    @staticmethod
    def encode(values: np.ndarray) -> tuple[int, int, np.ndarray, np.ndarray]:
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = min(48, max(0, (top // max(n, 1)).bit_length() - 1))
        high = np.zeros(-(-(n + (top >> low_bits) + 2) // 64) * 64, dtype=bool)
        high[(values >> low_bits) + np.arange(n)] = True
        low = [np.zeros(0, dtype=np.uint8)]
        for at in range(0, n, SLICE):  # a whole number of bytes, but for the last
            part = values[at:at + SLICE]
            bits = np.empty((len(part), low_bits), dtype=bool)
            for b in range(low_bits):
                bits[:, b] = part >> b & 1
            low.append(np.packbits(bits.ravel(), bitorder="little"))
        low = np.pad(np.concatenate(low), (0, 8))
        return n, low_bits, np.packbits(high, bitorder="little").view("<u8"), low

    def _select(self, before: np.ndarray, k: np.ndarray, flip: bool) -> np.ndarray:
        """Place of the k-th one (with `flip`, zero); `before` counts those before each word."""
        at = np.searchsorted(before, k, side="right") - 1
        word = self.high[at]
        word, rest, place = ~word if flip else word, k - before[at], at * 64
        for width in (32, 16, 8, 4, 2, 1):
            n = np.bitwise_count(word & np.uint64((1 << width) - 1))
            up = rest >= n
            rest = rest - n * up
            shift = up * np.uint64(width)
            word, place = word >> shift, place + shift.astype(np.int64)
        return place

    def _low(self, i: np.ndarray) -> np.ndarray:
        bit = i * self.low_bits
        return (self.windows[bit >> 3] >> (bit & 7).astype(np.uint64)).astype(np.int64) & ((1 << self.low_bits) - 1)

    def at(self, i: np.ndarray) -> np.ndarray:
        """The numbers at these places."""
        return (self._select(self.ones, i, False) - i) << self.low_bits | self._low(i)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Place of each value; -1 where it is absent."""
        high, low = values >> self.low_bits, values & ((1 << self.low_bits) - 1)
        inside = (values >= 0) & (high < self.zeros[-1])
        high = np.where(inside, high, 0)
        first = np.where(high > 0, self._select(self.zeros, np.maximum(high - 1, 0), True) - high + 1, 0)
        end = last = self._select(self.zeros, high, True) - high
        open_ = np.flatnonzero(first < end)
        end = end.copy()
        while len(open_):
            middle = (first[open_] + end[open_]) // 2
            less = self._low(middle) < low[open_]
            first[open_[less]] = middle[less] + 1
            end[open_[~less]] = middle[~less]
            open_ = open_[first[open_] < end[open_]]
        hit = np.flatnonzero(inside & (first < last))
        hit = hit[self._low(first[hit]) == low[hit]]
        out = np.full(len(values), -1, dtype=np.int64)
        out[hit] = first[hit]
        return out


@dataclass
class Counts:
    """Trigrams in order of middle word, first word, last word, each once, with how often they were seen."""

    middle: np.ndarray
    first: np.ndarray
    last: np.ndarray
    times: np.ndarray


def _new(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before."""
    out = np.zeros(len(columns[0]), dtype=bool)
    for c in columns:
        out |= np.diff(c, prepend=c[:1] - 1) != 0
    return out


class NgramTrie:
    """Interpolated Kneser-Ney probabilities of words after two others, short of the last level.

    Trigrams are grouped by their middle word. Below a middle word lie the words
    seen after it (successors) and the words seen before it (contexts). What
    follows a context is kept as places among the successors of the middle word,
    which are small numbers.
    """

    LEVELS = ("middles", "successors", "contexts", "trigrams", "pointers")
    VALUES = ("middle_left", "successor_part", "context_left", "trigram_part")

    def __init__(self, path: str, words: int, header: list[tuple[int, int, int, int]], widest: int):
        """Map a file that `write` made; `words` is the size of the vocabulary."""
        self.words, self.widest, at = words, widest, 0

        def mapped(dtype: str, n: int) -> np.ndarray:
            nonlocal at
            array = np.memmap(path, dtype=dtype, mode="r", offset=at, shape=(n,)) if n else np.zeros(0, dtype)
            at += -(-array.nbytes // 8) * 8
            return array

        for name, (n, low_bits, high, low) in zip(self.LEVELS, header):
            setattr(self, name, EliasFano(n, low_bits, mapped("<u8", high), mapped("u1", low)))
        for name, level in zip(self.VALUES, self.LEVELS[:4]):
            setattr(self, name, mapped("<u2", getattr(self, level).size))

    @classmethod
    def write(cls, path: str, seen: Counts, words: int, discount: float,
              is_shared: Callable[[np.ndarray], np.ndarray] | None = None) -> NgramTrie:
        """Learn from trigrams, all of those with the same middle word, and map the result.

        Middle words for which `is_shared` is true have more trigrams elsewhere. For
        them, the result explains only what trigrams do, and leaves all else open.
        """
        head = np.cumsum(_new(seen.middle)) - 1
        middles = seen.middle[_new(seen.middle)]
        new_context = _new(head, seen.first)
        context = np.cumsum(new_context) - 1
        contexts = (head * words + seen.first)[new_context]
        in_context, kinds = (np.bincount(context, weights=w) for w in (seen.times, None))
        follows, successor, before = np.unique(head * words + seen.last, return_inverse=True, return_counts=True)
        pointers = np.searchsorted(follows, np.arange(len(middles)) * words)
        in_middle = np.bincount(head)
        place = successor - pointers[head]
        widest = int(place.max(initial=0)) + 1
        trigrams = context * widest + place
        order = np.argsort(trigrams)
        levels = [EliasFano.encode(v) for v in (middles, follows, contexts, trigrams[order], pointers)]
        owner = follows // words
        shared = np.zeros(len(middles), dtype=bool) if is_shared is None else is_shared(middles)
        values = [np.where(shared, 1.0, discount * np.bincount(owner) / in_middle),
                  np.where(shared[owner], 0.0, (before - discount) / in_middle[owner]),
                  discount * kinds / in_context, ((seen.times - discount) / in_context[context])[order]]
        with open(path, "wb") as f:
            for array in [a for _, _, *arrays in levels for a in arrays] + [quantised(v) for v in values]:
                f.write(array.tobytes())
                f.write(bytes(-array.nbytes % 8))
        return cls(path, words, [(n, bits, len(high), len(low)) for n, bits, high, low in levels], widest)

    def query(self, middle: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the trigrams and bigrams seen explain of each word's probability, and the weight of its own frequency."""
        def value(values: np.ndarray, at: np.ndarray, absent: float) -> np.ndarray:
            out = np.full(len(at), absent)
            out[at >= 0] = restored(values[at[at >= 0]])
            return out

        head = self.middles.find(middle)
        known = head >= 0
        successor = self.successors.find(np.where(known, head * self.words + last, -1))
        context = self.contexts.find(np.where(known, head * self.words + first, -1))
        both = (successor >= 0) & (context >= 0)
        place = np.where(both, successor - self.pointers.at(np.where(both, head, 0)), 0) if both.any() else successor
        trigram = self.trigrams.find(np.where(both, context * self.widest + place, -1))
        left = value(self.context_left, context, 1.0)
        return (value(self.trigram_part, trigram, 0.0) + left * value(self.successor_part, successor, 0.0),
                left * value(self.middle_left, head, 1.0))

