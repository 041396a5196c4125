import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tracklake.llm import chunks
from tracklake.llm.bpe import tokenizer_file
from tracklake.llm.chunks import LibraryEncoder, cut


class Counted:
    """A library that counts the strings it is given."""

    def __init__(self, library):
        self.library, self.strings = library, 0

    def encode_batch_fast(self, strings, **options):
        self.strings += len(strings)
        return self.library.encode_batch_fast(strings, **options)


def ids(encoded):
    return [np.frombuffer(b, np.uint32).tolist() for b in encoded]


@pytest.fixture(scope="module")
def texts():
    # Made-up words between every kind of white space.
    pick = random.Random(5)
    gaps = [" "] * 30 + ["\n", "  ", " \n", "\t", "\x1c", "\x85", "\xa0", "  ", "　 ", "<|endoftext|>", " <|endoftext|>"]
    words = ["".join(pick.choices("aeinrstéñ語à.,#'1", k=pick.randint(1, 9))) for _ in range(900)]
    return ["", " ", *["".join(pick.choice(words) + pick.choice(gaps) for _ in range(pick.randint(0, 120))) for _ in range(150)], " a", ""]


def test_texts_are_cut_before_single_blanks_only():
    found, ends = cut(["a b  c d".encode(), b"", "é 　x y ".encode(), b" z"])
    assert [c.decode() for c in found.to_pylist()] == ["a", " b  c", " d", "é 　x", " y ", " z"]
    assert ends.tolist() == [0, 3, 3, 5, 6]


@pytest.mark.parametrize("kept", [0, 300, 1_000_000])
def test_equals_the_library_however_many_chunks_are_kept(texts, kept, monkeypatch):
    monkeypatch.setattr(chunks, "KEPT_CHUNKS", kept)
    encoder, library = LibraryEncoder(tokenizer_file()), Tokenizer.from_str(tokenizer_file())
    for part in (texts[:60], texts[40:], texts, [""], []):
        assert ids(encoder(part)) == [library.encode(t, add_special_tokens=False).ids for t in part]


def test_equals_the_library_where_tokens_do_not_mark_blanks(texts):
    encoder = LibraryEncoder(tokenizer_file())
    want = ids(encoder(texts))
    other = LibraryEncoder(tokenizer_file())
    other.opens[:] = False
    assert ids(other(texts)) == want


def test_library_sees_each_of_many_chunks_once():
    encoder = LibraryEncoder(tokenizer_file())
    encoder.library = Counted(encoder.library)
    many = [" ".join(f"w{i}" for i in range(first, first + 1000)) for first in range(0, 600_000, 1000)]
    before = encoder(many)
    assert encoder.library.strings <= 600_000 // chunks.JOINED + len(many)
    encoder.library.strings = 0
    assert encoder(many) == before
    assert encoder.library.strings == 0
