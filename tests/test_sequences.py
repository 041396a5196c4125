"""Order-dependent jobs checked against brute-force Python versions."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from tracklake.operators import maintenance, playlists
from tracklake.plans import maintenance as maintenance_jobs
from tracklake.plans import playlists as playlist_jobs


def fewest_moves_brute(before, after):
    """Smallest number of entries whose removal leaves the rest in creation order."""
    rank = {e: i for i, e in enumerate(before)}
    seq = [rank[e] for e in after]
    for keep in range(len(seq), -1, -1):
        for idx in itertools.combinations(range(len(seq)), keep):
            vals = [seq[i] for i in idx]
            if all(a < b for a, b in zip(vals, vals[1:])):
                return len(seq) - keep
    return len(seq)


def _entries(spark, rows):
    return spark.createDataFrame(
        rows, "user_id bigint, playlist_id string, id string, creation_timestamp string, "
              "absolute_position string")


def _playlists(spark, ids):
    return spark.createDataFrame([(1, p) for p in ids], "user_id bigint, id string")


def test_playlist_moves_examples(spark):
    # Creation order e0..e3; current order e1, e2, e3, e0: one move.
    rows = [(1, "p", f"e{i}", str(i), f"{pos:020d}") for i, pos in [(0, 4), (1, 1), (2, 2), (3, 3)]]
    rows += [(1, "q", "x", "5", "1".zfill(20))]
    got = {r["playlist_id"]: (r["n_entries"], r["n_moves"]) for r in
           playlists.playlist_moves(_playlists(spark, ["p", "q", "empty"]), _entries(spark, rows)).collect()}
    assert got == {"p": (4, 1), "q": (1, 0), "empty": (0, 0)}


def test_playlist_moves_random_against_brute_force(spark):
    rnd = random.Random(3)
    rows, expected = [], {}
    for p in range(12):
        n = rnd.randint(1, 7)
        created = [f"p{p}e{i}" for i in range(n)]
        current = created[:]
        rnd.shuffle(current)
        for i, e in enumerate(created):
            rows.append((1, f"p{p}", e, str(1000 + i), f"{current.index(e):020d}"))
        expected[f"p{p}"] = fewest_moves_brute(created, current)
    got = playlists.playlist_moves(_playlists(spark, list(expected)), _entries(spark, rows))
    assert {r["playlist_id"]: r["n_moves"] for r in got.collect()} == expected


def reorder_brute(entries, moves):
    """Apply moves one at a time to per-playlist Python lists."""
    lists = {}
    for user, pl, eid, track, pos in sorted(entries, key=lambda r: (r[0], r[1], r[4], r[2])):
        lists.setdefault((user, pl), []).append(eid)
    where = {(r[0], r[2]): (r[0], r[1]) for r in entries}
    for user, eid, prev, nxt in moves:
        anchor, after = (prev, True) if prev is not None else (nxt, False)
        if anchor is None or anchor == eid or (user, eid) not in where or (user, anchor) not in where:
            continue
        if where[(user, eid)] != where[(user, anchor)]:
            continue
        lst = lists[where[(user, eid)]]
        lst.remove(eid)
        at = lst.index(anchor)
        lst.insert(at + 1 if after else at, eid)
    return {k: v for k, v in lists.items()}


def test_reorder_entries_against_brute_force(spark):
    rnd = random.Random(11)
    entries = []
    for pl in ("a", "b", "c"):
        for i in range(6):
            entries.append((1, pl, f"{pl}{i}", f"t{i}", f"{rnd.randint(0, 50):020d}"))
    entries.append((2, "z", "z0", "t0", "0".zfill(20)))
    ids = [e[2] for e in entries]
    moves = []
    for k in range(25):
        eid = rnd.choice(ids)
        prev = rnd.choice(ids + [None, None])
        nxt = rnd.choice(ids + [None]) if prev is None else None
        moves.append((1, eid, prev, nxt))
    moves.append((1, "a0", "z0", None))  # anchor of another user: skipped
    mut_rows = []
    for seq, (user, eid, prev, nxt) in enumerate(moves):
        payload = '{"id": "%s", "precedingEntryId": %s, "followingEntryId": %s}' % (
            eid, f'"{prev}"' if prev else "null", f'"{nxt}"' if nxt else "null")
        mut_rows.append(("b1", seq, user, "2026-01-01 00:00:00", "entry", "update", payload,
                         f"r{seq}", "OK", None))
    muts = spark.createDataFrame(
        mut_rows, "batch_id string, seq int, user_id bigint, sent_ts string, target string, "
                  "op string, payload string, response_id string, response_code string, "
                  "batch_error string").withColumn("sent_ts", F.to_timestamp("sent_ts"))
    edf = spark.createDataFrame(entries, "user_id bigint, playlist_id string, entry_id string, "
                                         "track_id string, absolute_position string")
    got = maintenance.reorder_entries(edf, muts).orderBy("user_id", "playlist_id", "pos").collect()
    want = reorder_brute(entries, moves)
    got_lists = {}
    for r in got:
        got_lists.setdefault((r["user_id"], r["playlist_id"]), []).append(r["entry_id"])
    assert got_lists == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reorder_job_keeps_every_entry_once(spark, scale):
    root = scale_dir(scale)
    got = maintenance_jobs.reorder_entries(spark, root)
    _, en = playlist_jobs.kept(spark, root)
    assert got.count() == en.count()
    assert got.select("user_id", "playlist_id", "pos").distinct().count() == got.count()
    assert got.select("entry_id").exceptAll(en.select(F.col("id").alias("entry_id"))).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_playlist_moves_job_against_brute_force(spark, scale):
    root = scale_dir(scale)
    pl, en = playlist_jobs.kept(spark, root)
    got = {(r["user_id"], r["playlist_id"]): r["n_moves"]
           for r in playlist_jobs.playlist_moves(spark, root).collect()}
    rows = en.select("user_id", "playlist_id", "id", "creation_timestamp", "absolute_position").collect()
    by_pl = {}
    for r in rows:
        by_pl.setdefault((r["user_id"], r["playlist_id"]), []).append(r)

    def created_key(r):
        t = (r["creation_timestamp"] or "").strip()
        return (0, 0, r["id"]) if not t.lstrip("+-").isdigit() else (1, int(t), r["id"])

    for key, items in by_pl.items():
        before = [r["id"] for r in sorted(items, key=created_key)]
        after = [r["id"] for r in sorted(items, key=lambda r: (r["absolute_position"], r["id"]))]
        rank = {e: i for i, e in enumerate(before)}
        seq = [rank[e] for e in after]
        # Longest strictly increasing subsequence by the quadratic recurrence.
        best = [1] * len(seq)
        for i in range(len(seq)):
            for j in range(i):
                if seq[j] < seq[i]:
                    best[i] = max(best[i], best[j] + 1)
        assert got[key] == len(seq) - (max(best) if seq else 0), key
    assert len(got) == pl.count()
