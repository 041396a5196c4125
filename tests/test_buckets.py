"""A batch for one user reads and writes only that user's bucket. All rows are made up for the tests."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.test_edge_cases import rows_of, song, track
from tracklake.operators.playlists import ENTRY_SCHEMA, PLAYLIST_SCHEMA
from tracklake.plans.maintenance import apply_play_batch
from tracklake.plans.playlists import reload_playlists
from tracklake.sources import snapshots
from tracklake.streaming.library_sync import apply_track_batch

USERS = range(40)


@pytest.fixture
def out():
    return tempfile.mkdtemp(prefix="tracklake-buckets-")


def files(folder, table):
    """Every file of a table with the time it was written."""
    top = os.path.join(folder, table)
    return {p: os.path.getmtime(p) for d, _, names in os.walk(top) for p in (os.path.join(d, n) for n in names)}


def newest_buckets(spark, folder, table):
    log = snapshots.published_log(spark, os.path.join(folder, table)).orderBy("published_at").collect()
    return [r.buckets for r in log]


def changed(before, after):
    return {b for b in before.keys() | after.keys() if before.get(b) != after.get(b)}


def bucket(spark, user):
    return spark.range(1).select(F.lit(user).cast("long").alias("user_id")).select(snapshots.bucket_of("user_id", snapshots.BUCKETS)).first()[0]


def titles(spark, folder):
    songs = snapshots.read_current(spark, os.path.join(folder, "song_catalog"), "user_id bigint, song_id string, title string")
    return {(r.user_id, r.song_id): r.title for r in songs.collect()}


def test_a_track_batch_leaves_other_buckets_alone(spark, out):
    apply_track_batch(spark, rows_of(spark, "track_feed", [track(user_id=u, id="a", title="old") for u in USERS]), out, "", "", "b0", 0)
    before = files(out, "song_catalog")
    change = [track(user_id=3, id="a", title="new", last_modified_timestamp="11"), track(user_id=3, id="b", title="more")]
    apply_track_batch(spark, rows_of(spark, "track_feed", change), out, "", "", "b1", 1)
    first, second = newest_buckets(spark, out, "song_catalog")
    assert changed(first, second) == {bucket(spark, 3)}
    assert before.items() <= files(out, "song_catalog").items()
    want = {(u, "a"): "old" for u in USERS} | {(3, "a"): "new", (3, "b"): "more"}
    assert titles(spark, out) == want
    gone = [track(user_id=3, id=i, deleted=True, last_modified_timestamp="12") for i in "ab"]
    apply_track_batch(spark, rows_of(spark, "track_feed", gone), out, "", "", "b2", 2)
    assert titles(spark, out) == {k: v for k, v in want.items() if k[0] != 3}


def test_a_play_batch_goes_on_from_the_published_catalog(spark, out):
    songs = rows_of(spark, "song_catalog", [song(user_id=u, song_id="a") for u in USERS])

    def plays(event, user):
        return rows_of(spark, "play_log", [{"event_id": event, "user_id": user, "song_id": "a", "plays": 2}])

    for i, user in enumerate((5, 9, 5)):
        apply_play_batch(spark, songs, plays(f"e{min(i, 1)}{user}", user), out, f"day-{i}")
    first, second, third = newest_buckets(spark, out, "song_catalog")
    assert changed(first, second) == {bucket(spark, 9)} and changed(second, third) == {bucket(spark, 5)}
    counts = snapshots.read_current(spark, os.path.join(out, "song_catalog"), "user_id bigint, playcount bigint").collect()
    assert {r.user_id: r.playcount for r in counts} == {u: {5: 4, 9: 2}.get(u, 0) for u in USERS}


def test_a_table_published_whole_is_put_into_buckets(spark, out):
    songs = rows_of(spark, "song_catalog", [song(user_id=u, song_id="a", title="old") for u in USERS])
    snapshots.publish(songs, os.path.join(out, "song_catalog"), "initial")
    apply_track_batch(spark, rows_of(spark, "track_feed", [track(user_id=1, id="a", title="new")]), out, "", "", "b0", 0)
    assert titles(spark, out) == {(u, "a"): "new" if u == 1 else "old" for u in USERS}


def test_reloading_one_user_keeps_the_others(spark, out):
    def feeds(users, name, modified):
        return (rows_of(spark, "playlist_feed", [
                    {"user_id": u, "page": 0, "slot": 0, "id": f"p{u}", "name": name, "last_modified_timestamp": modified} for u in users]),
                rows_of(spark, "entry_feed", []))

    songs = rows_of(spark, "song_catalog", [song(user_id=u, song_id="a") for u in USERS])
    every = list(range(snapshots.BUCKETS))
    reload_playlists(spark, *feeds(USERS, "old", "1"), songs, songs, None, None, out, "b0", 0, every)
    touched = [bucket(spark, 7)]
    schemas = {"song_catalog": songs.schema, "playlists": PLAYLIST_SCHEMA, "entries": ENTRY_SCHEMA}
    current = [snapshots.read_current(spark, os.path.join(out, t), schema, touched) for t, schema in schemas.items()]
    reload_playlists(spark, *feeds([7], "new", "2"), songs, *current, out, "b1", 1, touched)
    names = snapshots.read_current(spark, os.path.join(out, "playlists"), "user_id bigint, name string").collect()
    assert {r.user_id: r.name for r in names} == {u: "new" if u == 7 else "old" for u in USERS}
