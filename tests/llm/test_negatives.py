import numpy as np
import pytest
from pyspark.sql import functions as F

from tracklake.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, positives=5, k=10):
    """Score every pair and apply the rules one after another."""
    usable = [(i, l, [int(np.floor(256 * float(x))) for x in v]) for i, v, l in rows
              if i is not None and l is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for a, label, x in usable:
        if a % 3:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, l) for i, l, y in usable if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p][:k]
            out += [(a, i, r, n, -p, -s) for r, (s, n, _) in enumerate(near, 1)]
    return sorted(out)


def mined(spark, rows):
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 3 == 0)
    return sorted(tuple(r) for r in found.collect())


@pytest.mark.parametrize("size, spread", [(64, 1.0), (8, 0.2), (3, 2.0)])
def test_equals_scoring_all_pairs(spark, monkeypatch, size, spread):
    monkeypatch.setattr(negatives, "LEAST_ROWS", 60)
    monkeypatch.setattr(negatives, "ANCHORS", 40)
    monkeypatch.setattr(negatives, "PIECE", 7)
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(6, size))
    vectors = [(centres[i % 6] + spread * rng.normal(size=size)).astype("float32") for i in range(300)]
    vectors[40:90] = [vectors[0]] * 50  # one very common vector
    rows = [(i, (v / np.linalg.norm(v)).tolist(), int(rng.integers(4))) for i, v in enumerate(vectors)]
    assert mined(spark, rows) == expected(rows)


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.5], 1), (1, [1.0, 0.5], 1), (2, [0.5], 2), (3, [0.5, 0.5], 2), (None, [1.0, 1.0], 2),
            (4, None, 2), (5, [None, 1.0], 2), (6, [float("nan"), 1.0], 1), (7, [float("inf"), 0.0], 2),
            (8, [1.0, 1.0], None), (9, [], 1), (10, [-1.0, -1.0], 2), (12, [0.0, 0.0], 1)]
    assert mined(spark, rows) == expected(rows)
    assert mined(spark, rows + rows) == expected(rows)
    assert mined(spark, []) == []


def test_index_leaves_out_dimensions_but_no_pair():
    rng = np.random.default_rng(5)
    rows, vectors = (np.floor(256 * rng.normal(size=(n, 24)) * np.linspace(1, 0.01, 24)) for n in (500, 30))
    tails, least = negatives._tail_norms(vectors), np.full(30, 90_000.0)
    index = negatives.PostingIndex(rows, negatives._tail_norms(rows), (least / tails[:, 0]).min())
    assert index.depth.max() < 24
    i, j, score = index.at_least(vectors, tails, least, np.ones((30, 500), dtype=bool))
    exact = vectors @ rows.T
    assert {*zip(i.tolist(), j.tolist())} == {*zip(*(x.tolist() for x in np.nonzero(exact >= 90_000)))}
    assert (score == exact[i, j]).all() and len(i)
