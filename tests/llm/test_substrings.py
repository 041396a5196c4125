import hashlib
import random

import pytest

from tracklake.llm.substrings import cut_repeats


def brute_force(rows, length):
    """Each row's word count, removed words and kept digest, by comparing all passages."""
    first = {}
    words = [(d if d is not None else 2**63 - 1, (t or "").encode().split()) for d, t in rows]
    for d, w in words:
        for i in range(len(w) - length + 1):
            key = tuple(w[i:i + length])
            first[key] = min(first.get(key, d), d)
    out = []
    for d, w in words:
        gone = set()
        for i in range(len(w) - length + 1):
            if first[tuple(w[i:i + length])] < d:
                gone.update(range(i, i + length))
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    return out


def made_up_rows(seed, vocabulary, n=60):
    pick = random.Random(seed)
    pool = ["".join(pick.choices("abcdéßñ", k=pick.randint(1, 4))) for _ in range(vocabulary)]
    passages = [pick.choices(pool, k=pick.randint(5, 40)) for _ in range(8)]
    rows = []
    for d in range(n):
        parts = []
        for _ in range(pick.randint(0, 5)):
            parts += pick.choice(passages) if pick.random() < 0.5 else pick.choices(pool, k=pick.randint(1, 25))
        rows.append((d * 3, pick.choice([" ", "\n", "\t "]).join(parts)))
    rows += [rows[3], (rows[4][0], rows[5][1]), (None, rows[6][1]), (500, None), (501, ""), (502, " \n "),
             (503, "a b " * 400), (1, "a b " * 300), (504, " ".join(passages[0]))]
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed,vocabulary", [(1, 200), (2, 3)])
def test_matches_brute_force(spark, seed, vocabulary):
    rows = made_up_rows(seed, vocabulary)
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, tag int")
    got = cut_repeats(docs).orderBy("tag").collect()
    assert [(r.n_words, r.n_removed, r.kept_sha256) for r in got] == brute_force(rows, 13)
    for r, (_, text) in zip(got, rows, strict=True):
        if r.n_removed == 0:
            assert r.text == text
        else:
            assert hashlib.sha256(r.text.encode()).hexdigest() == r.kept_sha256


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, n_words string")
    out = cut_repeats(docs)
    assert out.columns == ["doc_id", "text", "n_words", "n_removed", "kept_sha256"]
    assert out.count() == 0
