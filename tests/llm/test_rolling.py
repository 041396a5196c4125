import numpy as np

from tracklake.llm import rolling


def test_anchors_of_a_long_sequence(monkeypatch):
    sums = rolling.prefix_sums(rolling.byte_codes()[np.random.default_rng(1).integers(0, 256, 3000)])
    valid = np.ones(3000, dtype=bool)
    whole = rolling.anchors(sums, valid, 40, 8)
    monkeypatch.setattr(rolling, "POSITION_BITS", 8)
    at, first, last = rolling.anchors(sums, valid, 40, 8)
    assert (last <= at).all() and (at + 8 <= first + 40).all()
    assert all(np.array_equal(a, b) for a, b in zip(whole, (at, first, last), strict=True))


def test_long_words_of_a_regular_pattern_differ():
    # Made-up words: a pattern and its complement, whose sums of powers are equal.
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = word.translate(str.maketrans("ab", "ba"))
    data = np.frombuffer(f"{word} {other} x {word}".encode(), dtype=np.uint8)
    starts, ends, codes = rolling.word_codes(data)
    assert (ends - starts).tolist() == [2048, 2048, 1, 2048]
    assert codes[0] == codes[3] and len(set(codes.tolist())) == 3
