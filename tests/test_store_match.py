"""Matching library songs to store tracks. All rows are made up for the tests."""

import random

from pyspark.sql import functions as F

from tests.test_edge_cases import rows_of, song
from tracklake.operators.store_match import match_store, nearest


def track(i, **kw):
    return {"store_id": f"T{i:03}", "nid": str(i), "artist": "ann", "title": "go", "album": "one", "duration_millis": "100000"} | kw


def brute(songs, tracks):
    """Compare every song with every track."""
    def text(v):
        return None if v is None else "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in v.strip())

    out = {}
    for s in songs:
        artist, title, album = (text(s[c]) for c in ("artist", "title", "album"))
        found = [] if {artist, title} & {None, "", "-???-"} else [
            (album is None or text(t["album"]) != album,
             abs(s["duration"] - (int(t["duration_millis"]) // 1000 if (t["duration_millis"] or "").isdigit() else 0)), t["store_id"])
            for t in tracks if text(t["artist"]) == artist and text(t["title"]) == title]
        best = min(found, default=(None, None, None))
        out[s["song_id"]] = (best[2], None if not found else "title" if best[0] else "album", len(found))
    return out


def matched(spark, songs, tracks):
    rows = match_store(rows_of(spark, "song_catalog", songs), rows_of(spark, "store_tracks", tracks)).collect()
    assert len(rows) == len({r.song_id for r in rows})
    return {r.song_id: (r.store_id, r.matched_on, r.n_candidates) for r in rows}


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(3)
    names = ["ann", " Ann\t", "ANN", "Änn", None, "", "-???-", "bob"]
    tracks = [track(i, artist=rng.choice(names), title=rng.choice(["go", "Go ", "stop"]), album=rng.choice(["one", "ONE", "two", None]),
                    duration_millis=rng.choice([str(rng.randint(0, 9) * 1000 + 999), "junk", None])) for i in range(300)]
    songs = [song(song_id=f"s{i}", artist=rng.choice(names), title=rng.choice(["go", "GO", None, " ", "other"]),
                  album=rng.choice(["one", " Two", None, "three"]), duration=rng.randint(0, 12)) for i in range(200)]
    assert matched(spark, songs + songs[:5], tracks) == brute(songs, tracks)
    assert matched(spark, songs[:20], []) == brute(songs[:20], [])


def test_other_types_are_left_out(spark):
    assert matched(spark, [song(song_id="a", type=7), song(song_id="b", type=8)], [track(1)]) == {}


def test_nearest_duration(spark):
    lengths = [(3, "c"), (5, "b"), (5 + 4, "a"), (20, "d")]
    df = spark.createDataFrame([(lengths, s) for s in range(-2, 30)], "a array<struct<_seconds bigint, store_id string>>, s bigint")
    got = [r[0] for r in df.select(nearest(F.col("a"), F.col("s"))).collect()]
    assert got == [min((abs(d - s), i) for d, i in lengths)[1] for s in range(-2, 30)]
