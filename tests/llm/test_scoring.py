import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracklake.llm import scoring
from tracklake.llm.ngram_trie import Counts, EliasFano, NgramTrie


def tokens(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return ["<s>", "<s>", *words, "</s>"]


def expected(rows, d=scoring.DISCOUNT):
    """Interpolated Kneser-Ney from its formula, with dictionaries."""
    words, grams = Counter(), Counter()
    for _, text, learn in rows:
        if learn:
            t = tokens(text)
            words.update(t[2:])
            grams.update(zip(t, t[1:], t[2:]))
    total = sum(words.values())
    middles, pairs = Counter(g[1] for g in grams), Counter(g[1:] for g in grams)
    after, contexts, kinds = Counter(p[0] for p in pairs), Counter(), Counter(g[:2] for g in grams)
    for g, n in grams.items():
        contexts[g[:2]] += n

    def probability(a, b, c):
        p = own = (words[c] + 1) / (total + len(words) + 1)
        if b in middles:
            p = max(pairs[b, c] - d, 0) / middles[b] + d * after[b] / middles[b] * own
        if (a, b) in contexts:
            p = max(grams[a, b, c] - d, 0) / contexts[a, b] + d * kinds[a, b] / contexts[a, b] * p
        return p, own

    out = []
    for i, text, _ in rows:
        t = tokens(text)
        both = [probability(*g) for g in zip(t, t[1:], t[2:])]
        out.append((i, len(t) - 2, sum(w in words for w in t[2:]), total,
                    sum(math.log10(o) for _, o in both), sum(math.log10(p) for p, _ in both)))
    return out


def compare(got, want):
    assert [g[:4] for g in got] == [w[:4] for w in want]
    np.testing.assert_allclose([g[4] for g in got], [w[4] for w in want], rtol=1e-9)
    np.testing.assert_allclose([g[5] for g in got], [w[5] for w in want], rtol=1e-3, atol=1e-3)


def scores(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(2)
    out = scoring.scored(docs, F.col("learn"))
    return sorted(tuple(r) for r in out.drop("learn").collect())


def made_texts(n, seed=1):
    rng = np.random.default_rng(seed)
    words = [f"w{i}é" if i % 7 else f"W{i}" for i in range(60)]
    return [" ".join(words[min(59, int(rng.exponential(8)))] for _ in range(rng.integers(0, 90))) for _ in range(n)]


@pytest.mark.parametrize("small", [False, True])
def test_equals_the_formula(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(scoring, "BLOCK_WORDS", 300)
        monkeypatch.setattr(scoring, "TEXT_BYTES", 70)
        monkeypatch.setattr(scoring, "LEAST_WORDS", 500)
    texts = made_texts(80) + ["", None, " \t\n", "the\x0bTHE the", "A\xa0B É é", "unseen " * 40, "x" * 300 + " y"]
    rows = [(i, t, i % 5 != 0) for i, t in enumerate(texts)]
    compare(scores(spark, rows), expected(rows))


def test_odd_tables(spark):
    assert scores(spark, []) == []
    rows = [(1, "a b", False), (2, "", False)]  # nothing to learn from
    compare(scores(spark, rows), expected(rows))
    docs = spark.createDataFrame([(None, "a b a", 5, "x"), (None, "a b a", 5, "x")], "doc_id long, text string, score int, block string")
    out = scoring.scored(docs, F.lit(True))
    assert out.columns == ["doc_id", "block", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    assert {(r.block, r.n_tokens, r.train_tokens) for r in out.collect()} == {("x", 4, 8)} and out.count() == 2


def test_frequent_words_are_shared_out(spark, monkeypatch):
    rows = [(i, t, i % 5 != 0) for i, t in enumerate(made_texts(60))]
    whole = scores(spark, rows)
    monkeypatch.setattr(scoring, "PART_WORDS", 100)
    assert scores(spark, rows) == whole
    compare(whole, expected(rows))


def test_probabilities_add_up_to_one(tmp_path):
    rng = np.random.default_rng(2)
    grams = np.unique(np.minimum(rng.exponential(5, size=(900, 3)).astype(np.int64), 19), axis=0)
    times = rng.integers(1, 9, len(grams))
    trie = NgramTrie.write(str(tmp_path / "trie"), Counts(*grams.T, times), 20, 0.75)
    for middle, first in [(0, 0), (3, 1), (3, 19), (400, 2), (19, 19)]:
        explained, left = trie.query(np.full(20, middle), np.full(20, first), np.arange(20))
        assert (explained + left / 20).sum() == pytest.approx(1, abs=2e-3)


@pytest.mark.parametrize("top, n", [(10, 5), (10**12, 3000), (3, 50), (0, 1), (5, 0)])
def test_elias_fano(top, n):
    values = np.unique(np.random.default_rng(n).integers(0, top + 1, n))
    numbers = EliasFano(*EliasFano.encode(values))
    assert (numbers.at(np.arange(len(values))) == values).all()
    asked = np.concatenate((values, np.arange(-2, 40), [top * 3]))
    places = {int(v): i for i, v in enumerate(values)}
    assert numbers.find(asked).tolist() == [places.get(int(a), -1) for a in asked]
