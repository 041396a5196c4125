import hashlib
import random

from pyspark.sql import functions as F

from tracklake.llm import fingerprints
from tracklake.llm.common import LAST_ID
from tracklake.llm.fingerprints import compared, containment, distinct_shingles, merged, resemblance, with_sketch


def shingles(text):
    words = text.encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def likeness(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def made_up_rows():
    pick = random.Random(6)
    words = ["".join(pick.choices("abcdeé😀", k=pick.randint(1, 5))) for _ in range(500)]
    rows = [(pick.randrange(10**6), " ".join(pick.choices(words, k=pick.choice([3, 20, 90, 1500])))) for _ in range(120)]
    return [*rows, (-5, ""), (10**7, None), (10**7 + 1, "a"), (10**7 + 2, rows[0][1]), (None, rows[1][1])]


def test_follows_the_next_document(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, run int").repartition(5)
    got = {r.doc_id: r for r in compared(docs).collect()}
    assert len(got) == len(rows)
    order = sorted(rows, key=lambda r: (r[0] is None, r[0]))
    errors = []
    for (doc, text), (_, after) in zip(order, [*order[1:], order[0]]):
        text, after, r = text or "", after or "", got[doc]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        errors += [abs(r.near_edited - likeness(text, edited)), abs(r.near_next - likeness(text, after))]
        if len(shingles(text) | shingles(edited)) <= 128:
            assert errors[-2] < 1e-9
    assert max(errors) < 0.2 and sum(errors) / len(errors) < 0.02
    assert got[rows[0][0]].fingerprint == got[10**7 + 2].fingerprint


def test_sketches_merge_and_estimate(spark):
    words = [f"w{i}" for i in range(9000)]
    whole, part = " ".join(words), " ".join(words[:4500])
    df = spark.createDataFrame([(whole, part, " ".join(words[4496:]))], "whole string, part string, rest string")
    for name in df.columns:
        df = with_sketch(df, name, name + "_k")
    a, b, c = (F.col(n + "_k") for n in ("whole", "part", "rest"))
    same, alike, held, n = df.select(merged(b, c) == a, resemblance(a, b), containment(b, a), distinct_shingles(a)).first()
    assert same and abs(alike - 0.5) < 0.15 and held > 0.75 and abs(n / 8996 - 1) < 0.3


def test_small_tables(spark):
    schema = "doc_id long, text string"
    assert compared(spark.createDataFrame([], schema)).count() == 0
    assert compared(spark.createDataFrame([(1, "a b")], schema)).first().near_next == 1.0
    assert compared(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], schema)).count() == 3


def test_runs_are_even_and_in_order(spark):
    # One far id, and a third of the rows without an id.
    rows = [(i, i * 7 % 1000) for i in range(2000)] + [(1 << 60, 5)] + [(LAST_ID, t) for t in range(1000)]
    docs = spark.createDataFrame([(d, (t * 2654435761) % 2**32) for d, t in rows], "doc long, tag long")
    got = {(r.doc, r.tag): (r.next.doc, r.next.tag) for r in fingerprints.with_next(docs, ["doc", "tag"]).collect()}
    order = sorted(got)
    assert got == dict(zip(order, order[1:] + order[:1])) and len(got) == 3001
