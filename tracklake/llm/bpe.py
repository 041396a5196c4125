"""Byte-level BPE encoding and decoding in batched merge rounds.

All new words of a batch lie in one flat array of symbols. In each round every
word merges its lowest-ranked pair everywhere it occurs; ranks are found by
binary search over the sorted pairs of the vocabulary. The number of rounds is
that of the word that needs most, not the number of words.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.common import read_raw, slices

# How a byte-level vocabulary splits a text before merging.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CACHED_CHUNKS = 500_000  # distinct chunks that a worker keeps encoded; the result doesn't depend on it
NO_RANK = np.iinfo(np.int64).max
_WORD_GAP = re.compile(r"(?<=\S) (?=\S)")


def _at_edge(chunk: str) -> bool:
    return not chunk or chunk[0].isspace() or chunk[-1].isspace()


class ChunkEncoder:
    """Encodes texts chunk by chunk, each distinct chunk once.

    Texts are cut before single blanks between other characters, where no
    token can span the cut. `encode` turns a list of strings into the bytes of
    their ids.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode
        self.known: dict[str, bytes] = {}  # by chunk, without the blank before it

    def __call__(self, texts: list[str]) -> list[bytes]:
        cuts = [t.split(" ") for t in texts]
        unseen = {c for c in set().union(*[c[1:] for c in cuts]) if c not in self.known}
        # A chunk with white space at its edge shows that its text has longer gaps.
        odd = set(filter(_at_edge, unseen))
        for i, cut in enumerate(cuts):
            if len(cut) > 1 and (_at_edge(cut[0]) or not odd.isdisjoint(cut)):
                cuts[i] = _WORD_GAP.split(texts[i])
                unseen.update(c for c in cuts[i][1:] if c not in self.known)
        new = list(unseen)
        ids = self.encode([c[0] for c in cuts] + [" " + c for c in new])
        self.known.update(zip(new, ids[len(cuts):]))
        out = [b"".join((head, *map(self.known.__getitem__, cut[1:]))) for head, cut in zip(ids, cuts)]
        if len(self.known) > CACHED_CHUNKS:
            self.known.clear()
        for c in filter(_at_edge, new):
            self.known.pop(c, None)
        return out


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec:
    """Encoder and decoder for a byte-level BPE vocabulary in the JSON format of `tokenizers`."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        ids = spec["model"]["vocab"]
        byte_of = byte_symbols()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = 1 + max([*ids.values(), *self.special.values()])
        self.bytes = [b""] * self.size
        for token, i in ids.items():
            if token not in self.special:
                self.bytes[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.first = np.zeros(256, dtype=np.int64)
        for c, b in byte_of.items():
            self.first[b] = ids[c]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([ids[a + b] for a, b in merges], dtype=np.int64)
        self.pattern = regex.compile(PATTERN)
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.chunks = ChunkEncoder(self._encode_chunks)

    def _pair_ranks(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each symbol; NO_RANK if none does."""
        ranks = np.full(len(symbols), NO_RANK)
        if len(symbols) > 1:
            keys = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            known = (self.pairs[at] == keys) & (word[:-1] == word[1:])
            ranks[:-1][known] = self.ranks[at[known]]
        return ranks

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each word, none of them empty."""
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        symbols = self.first[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done: list[np.ndarray] = [symbols[:0]] * len(words)
        while len(symbols):
            ranks = self._pair_ranks(symbols, word)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            over = least == NO_RANK
            for s, n in zip(starts[over].tolist(), sizes[over].tolist()):
                done[word[s]] = symbols[s:s + n]
            hit = (ranks == np.repeat(least, sizes)) & (ranks != NO_RANK)
            # Of a run of overlapping hits (as in "aaa") every second one counts.
            at = np.flatnonzero(hit)
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols = symbols.copy()
            symbols[at] = self.merged[ranks[at]]
            keep = ~np.repeat(over, sizes)
            keep[at + 1] = False
            symbols, word = symbols[keep], word[keep]
        return done

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, as ``encode(text, add_special_tokens=False)`` gives them."""
        return [np.frombuffer(b, dtype=np.int32) for b in self.chunks(texts)]

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        pieces = [self._pieces(c) for c in chunks]
        words = [w for w in set().union(*pieces) if w not in self.special]
        ids = {w: np.int32(i).tobytes() for w, i in self.special.items()}
        ids.update((w, x.astype(np.int32).tobytes()) for w, x in zip(words, self.merge([w.encode() for w in words])))
        return [b"".join(map(ids.__getitem__, p)) for p in pieces]

    def _pieces(self, chunk: str) -> list[str]:
        if self.at_special and self.at_special.search(chunk):
            return [w for part in self.at_special.split(chunk)
                    for w in ([part] if part in self.special else self.pattern.findall(part))]
        return self.pattern.findall(chunk)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included; bytes that form no character show as U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec_for(definition: str) -> Codec:
    """The codec of this worker process, kept from task to task."""
    return Codec(definition)


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Read a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _run(definition, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(definition.value)
        names = [str(i) for i in range(codec.size)]
        for batch in batches:
            for row, texts in slices(batch):
                encoded = codec.encode([t.decode() for t in texts])
                columns = {
                    "row": batch.column("row").slice(row, len(texts)),
                    "n_tokens": pa.array([len(e) for e in encoded], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(",".join(map(names.__getitem__, e.tolist())).encode())
                                            .hexdigest() for e in encoded]),
                    "decoded_sha256": pa.array([hashlib.sha256(codec.decode(e).encode()).hexdigest()
                                                for e in encoded]),
                }
                if with_ids:
                    ends = np.cumsum([0, *[len(e) for e in encoded]])
                    columns["ids"] = pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()), pa.array(np.concatenate(encoded), pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)
    return run


def encoded(docs: DataFrame, definition: str, with_ids: bool = True, with_text: bool = True) -> DataFrame:
    """All rows and columns with ids, n_tokens, and digests of the ids and of the text decoded from them.

    `definition` is the content of a vocabulary file. A null text counts as
    empty and gives no ids. ids_sha256 is that of the decimal ids joined by
    commas. Input columns named like an added one are replaced. Without
    `with_ids`, the lists of ids are left out; without `with_text`, the texts.
    """
    added = [*["ids"] * with_ids, "n_tokens", "ids_sha256", "decoded_sha256"]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns
                   if c not in added and (with_text or c != "text")]).alias("row"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema = (f"row {rows.schema['row'].dataType.simpleString()}, n_tokens long, ids_sha256 string, "
              f"decoded_sha256 string{', ids array<int>' if with_ids else ''}")
    return rows.mapInArrow(_run(shared, with_ids), schema).select("row.*", *added)


def decoded(tokens: DataFrame, definition: str, column: str = "ids") -> DataFrame:
    """All rows and columns, with the column text decoded from a list of ids (null: null)."""
    shared = tokens.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(shared.value)
        for batch in batches:
            texts = [codec.decode(x.values.to_numpy()) if x.is_valid else None for x in batch.column(column)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    rows = tokens.select(F.struct(*[F.col(f"`{c}`") for c in tokens.columns if c != "text"]).alias("row"), column)
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string").select("row.*", "text")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count, id digest and round-trip digest of every document."""
    docs = read_raw(spark, root, "documents").select("doc_id", "text")
    return encoded(docs, tokenizer_file(), with_ids=False, with_text=False)
