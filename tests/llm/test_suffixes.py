import hashlib
import random
from collections import Counter

import pytest

from tracklake.llm.suffixes import cut_repeated_strings


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(t, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("seed,length,gram", [(1, 400, 256), (2, 40, 24)])
def test_matches_brute_force(spark, seed, length, gram):
    pick = random.Random(seed)
    letters = lambda n: "".join(pick.choices("abcdé ñ", k=n))
    shared = [letters(length + extra) for extra in (-2, -1, 0, 1, 60, length)]
    texts = [None, "", "a", "ab" * length, "x" * (length + 1), "y" * length, "é" * length]
    for _ in range(60):
        texts.append("".join(pick.choice(shared) if pick.random() < 0.4 else letters(pick.randint(0, length))
                             for _ in range(pick.randint(0, 5))))
    texts += texts[10:13]
    for _ in range(15):
        text = list(pick.choice(texts[10:60]))
        for _ in range(2 * bool(text)):
            text[pick.randrange(len(text))] = "#"
        texts.append("".join(text))
    docs = spark.createDataFrame([(i if i != 20 else 19, t, i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, first int")
    got = cut_repeated_strings(docs, length, gram).orderBy("first").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got] == brute_force(texts, length)
    assert all(r.text == t for r, t in zip(got, texts) if not r.n_removed)


def test_repeated_rows_are_copies(spark):
    text = "".join(random.Random(1).choices("abcdef", k=500))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text[50:] + "!"), (2, text[:300])], "doc_id long, text string")
    assert sorted(r.n_removed for r in cut_repeated_strings(docs).collect()) == [0, 450, 500, 500]


def test_empty_table(spark):
    assert cut_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
