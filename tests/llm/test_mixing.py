import random
from collections import defaultdict

import pytest

from tracklake.llm.mixing import drawn, mixed, schedule, targets


def made_up_documents(seed=4):
    pick = random.Random(seed)
    rows = []
    for source, n, top in (("a", 300, 60), ("b", 5, 30), ("É", 100, 200), ("Z", 60, 3000), (None, 90, 80), ("", 2, 0)):
        rows += [(len(rows) + i, " ".join(["w"] * pick.randint(0, top)), source) for i in range(n)]
    return rows + [(1, "x y", "a"), (1, "x y", "a"), (None, "p q", "b"), (7, None, "a")]


def test_targets_share_all_and_respect_limits():
    assert targets([100, 100, 100], (1, 1, 2)) == [75, 75, 150]
    assert targets([10, 990, 0], (5, 2, 1)) == [30, 970, 0]
    assert targets([], (1,)) == []
    assert sum(targets([3, 5, 8, 1000, 2], (5, 2, 1))) == pytest.approx(1018)


def test_mix_meets_its_targets(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, size int")
    got = mixed(docs).collect()
    assert len(got) == len(rows)
    taken, sizes, want = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r.size == len((r.text or "").split())
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        sizes[r.source] += r.size
        want[r.source] = r.target
    names = ["", "Z", "a", "b", "É", None]
    assert [want[n] for n in names] == pytest.approx(targets([sizes[n] for n in names]))
    for n in names:
        assert abs(taken[n] - want[n]) <= 1 + 64 * 2
    again = mixed(docs.repartition(5)).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(got, key=key) == sorted(again, key=key)
    mix = drawn(docs)
    assert mix.columns == docs.columns
    words = defaultdict(int)
    for r in mix.collect():
        words[r.source] += len(r.text.split())
    assert words == {s: n for s, n in taken.items() if n}


def test_every_stretch_of_the_schedule_is_balanced(spark):
    slots = [500, 300, 200, 0, 24]
    rows = schedule(spark, slots).orderBy("slot").collect()
    assert [sum(r.number == i for r in rows) for i in range(5)] == slots
    for i in range(5):
        assert [r["rank"] for r in rows if r.number == i] == list(range(slots[i]))
    for begin in range(0, 900, 100):
        part = [r.number for r in rows if begin <= r.slot < begin + 100]
        assert all(abs(part.count(i) - 100 * slots[i] / 1024) < 4 for i in range(5))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixed(docs).count() == 0
    assert drawn(docs).count() == 0
    assert mixed(spark.createDataFrame([(1, None, None)], docs.schema)).first().taken == 0
