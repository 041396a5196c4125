"""Album art, podcast subscriptions and removal of songs from playlists, on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from tracklake.functions.schemas import table_schema
from tracklake.operators import catalog, maintenance
from tracklake.plans import catalog as catalog_jobs
from tracklake.plans import maintenance as maintenance_jobs


def test_album_art(spark):
    schema = table_schema("store_tracks")
    albums = [("A", ["a1"], "x"), ("B", ["a2"], "y"), ("C", ["a3"], ""), ("D", [""], None), ("E", None, "z")]
    rows = [{"store_id": a, "album_id": a, "artist_id": ids, "artist_art_ref": [(url,)]} for a, ids, url in albums]
    store = spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)
    cache = spark.createDataFrame([("a1", "cached"), ("a2", "")], "artist_id string, artistart string")
    got = {tuple(r) for r in catalog.enrich_album_art(store, cache, "default").collect()}
    assert got == {("A", "a1", "cached", False), ("B", "a2", "y", True), ("C", "a3", "", True),
                   ("D", None, "default", False), ("E", None, "default", False)}


def test_subscriptions(spark):
    place = "page_id bigint, user_id bigint, page bigint, slot int, "
    series = spark.createDataFrame([
        (1, 1, 0, 0, "s1", "old", None, 2, (False, None), False),
        (2, 1, 1, 0, "s1", "new", "by", 3, (True, True), True),  # a later record; deleted doesn't matter here
        (1, 1, 0, 1, "s2", "left", None, 1, (None, True), False),
        (1, 1, 0, 2, "s3", "plain", None, None, None, None),
        (1, 1, 0, 3, "s4", "gone", None, 1, None, True),
    ], place + "series_id string, title string, author string, total_num_episodes int, "
       "user_preferences struct<subscribed:boolean,notify_on_new_episode:boolean>, deleted boolean")
    episodes = spark.createDataFrame(
        [(1, 1, 0, i, e, "s1", t, d) for i, (e, t, d) in enumerate(
            [("e1", "5", None), ("e2", "10", False), ("e3", "soon", False), ("e4", "7", True), ("e0", "5", False)])]
        + [(1, 2, 0, 0, "e9", "s3", "1", False)],
        place + "episode_id string, series_id string, publication_timestamp_millis string, deleted boolean")
    got = {r.series_id: tuple(r)[2:] for r in catalog.subscribed_podcasts(series, episodes).collect()}
    assert got == {"s1": ("new", "by", True, 3, ["e2", "e0", "e1", "e3"]), "s3": ("plain", None, False, None, [])}


def test_each_request_removes_one_entry(spark):
    songs = ["s1", "s2", "s1", "s1", "s3"]
    entries = spark.createDataFrame(
        [(1, p, f"{p}{i}", s, str(i)) for p in ("p", "q") for i, s in enumerate(songs)],
        "user_id bigint, playlist_id string, entry_id string, track_id string, absolute_position string")
    asked = [("p", "s1")] * 2 + [("p", "s3")] * 3 + [("q", "s9")]
    requests = spark.createDataFrame([(1, *a) for a in asked], "user_id bigint, playlist_id string, track_id string")
    got = maintenance.remove_songs(entries, requests).orderBy("playlist_id", "pos").collect()
    assert [(r.pos, r.entry_id) for r in got] == [(1, "p1"), (2, "p3")] + [(i + 1, f"q{i}") for i in range(5)]


@pytest.mark.parametrize("job, key", [
    (catalog_jobs.enrich_album_art, ["album_id"]),
    (catalog_jobs.podcast_feed_load, ["user_id", "series_id"]),
    (maintenance_jobs.remove_playlist_songs, ["user_id", "playlist_id", "pos"]),
])
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_one_row_for_each_key(spark, job, key, folder):
    rows = job(spark, scale_dir(folder))
    assert rows.count() > 0
    assert rows.groupBy(*key).count().filter(F.col("count") > 1).count() == 0
