"""Hashes of every window of a symbol sequence, and the anchors that windows share.

A sequence is a numpy array of 64-bit symbol codes (bytes or words). Prefix
sums of ``code * BASE**i`` give the hash of any window in constant time.
Arithmetic is modulo 2**64, with odd multipliers, and every hash is mixed
before it is used.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import xxhash

BASE = 0x9E3779B97F4A7C15
LONG_WORD = 256  # bytes; different words of regular patterns can share a sum from about 1,000 on
POSITION_BITS = 24  # anchors are chosen among fewer than 2**24 grams at once


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def byte_codes() -> np.ndarray:
    """A pseudo-random 64-bit code for each byte value."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << bits
    tables = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    return tables[0], tables[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse for i below n (tables are kept by size class)."""
    up, down = _powers(max(16, int(n).bit_length()))
    return up[:n], down[:n]


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Sums from which ``window_hashes`` takes the hash of any window."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers(len(codes))[0], out=sums[1:])
    return sums


def window_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each window ``[start, end)``; equal windows have equal hashes."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def word_codes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and code of each word; words are parted by ASCII white space."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).view(np.int8)))
    starts, ends = edges[0::2], edges[1::2]
    codes = window_hashes(prefix_sums(byte_codes()[data]), starts, ends)
    for i in np.flatnonzero(ends - starts >= LONG_WORD).tolist():
        codes[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]].tobytes())
    return starts, ends, codes


def _smallest(grams: np.ndarray, span: int) -> np.ndarray:
    """Position of the smallest of each `span` neighbouring hashes, the last one on ties."""
    low = np.uint64((1 << POSITION_BITS) - 1)
    best, width = (grams & ~low) | (low - np.arange(len(grams), dtype=np.uint64)), 1
    while width < span:
        step = min(width, span - width)
        best = np.minimum(best[: len(best) - step], best[step:])
        width += step
    return (low - (best & low)).astype(np.int64)


def anchors(
    sums: np.ndarray, valid: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Choose one gram in every window, by content alone (winnowing).

    A window of ``length`` symbols takes its gram of ``gram`` symbols with the
    smallest hash, the last one on ties. Equal windows take the same gram, so
    windows need comparing only where their anchors agree. ``valid`` marks the
    window starts to serve. Returns anchor positions with the first and last
    window start that chose each.
    """
    n = len(sums) - 1
    if n < length or not valid.any():
        none = np.zeros(0, dtype=np.int64)
        return none, none, none
    grams = mix((sums[gram:] - sums[: n - gram + 1]) * powers(n + 1)[1][: n - gram + 1])
    span = length - gram + 1
    piece = (1 << POSITION_BITS) - span  # windows served at once; their grams overlap those of the next piece
    chosen = np.concatenate([begin + _smallest(grams[begin : begin + piece + span - 1], span)
                             for begin in range(0, n - length + 1, piece)])
    starts = np.flatnonzero(valid[: len(chosen)])
    chosen = chosen[starts]
    new = np.flatnonzero(np.concatenate(([True], (np.diff(chosen) != 0) | (np.diff(starts) != 1))))
    last = np.concatenate((new[1:], [len(starts)])) - 1
    return chosen[new], starts[new], starts[last]
