"""Hand-built rows for the rules that are easy to get wrong.

All rows here are made up for the tests.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from tracklake.functions.schemas import table_schema
from tracklake.operators import browse, ingest, maintenance, playlists, search

ALBUM_ART, ARTIST_ART = "default/album.png", "default/artist.png"


def rows_of(spark, table, rows):
    schema = table_schema(table)
    full = [tuple(r.get(f.name) for f in schema) for r in rows]
    return spark.createDataFrame(full, schema)


def track(**kw):
    base = {"user_id": 1, "page": 0, "slot": 0, "kind": "sj#track", "last_modified_timestamp": "10"}
    base.update(kw)
    return base


def song(**kw):
    base = {"user_id": 1, "comment": "", "rating": 0, "last_played": 0, "discnumber": 1,
            "composer": "c", "year": 2000, "album": "al", "title": "t", "album_artist": "aa",
            "type": 6, "tracknumber": 1, "genre": "g", "playcount": 0, "creation_date": 0,
            "artist": "ar", "duration": 100, "albumart": "", "display_name": "ar - t",
            "artistart": None, "videoid": None}
    base.update(kw)
    return base


def test_normalize_blanks_fallbacks_and_defaults(spark):
    feed = rows_of(spark, "track_feed", [
        track(id="a", artist=" Ann ", title="Go ", album_artist="", duration_millis="1999"),
        track(store_id="T1", name="N", track_type="7", slot=1),
        track(id="b", artist="\tTab\t", title="", rating=" 5", track_type="8", slot=2),
        track(id="c", rating="up", duration_millis="junk", slot=3),
    ])
    got = {r["song_id"]: r for r in ingest.library_snapshot(feed, ALBUM_ART, ARTIST_ART).collect()}
    a = got["a"]
    assert (a["album_artist"], a["display_name"], a["duration"], a["album"], a["rating"]) == (
        "", "Ann - Go", 1, "-???-", 0)
    assert a["albumart"] == ALBUM_ART and a["artist"] == " Ann "
    t1 = got["T1"]
    assert (t1["title"], t1["display_name"], t1["type"]) == ("N", "-???-", 7)
    assert got["b"]["display_name"] == "Tab" and got["b"]["rating"] == 5
    assert got["c"]["rating"] == 0 and got["c"]["duration"] == 0
    catalog = ingest.library_snapshot(feed, ALBUM_ART, ARTIST_ART)
    assert "T1" not in {r["song_id"] for r in browse.library_songs(catalog).collect()}


def test_latest_record_wins_and_tombstones_drop(spark):
    feed = rows_of(spark, "track_feed", [
        track(id="x", title="old", last_modified_timestamp="5", page=9),
        track(id="x", title="new", last_modified_timestamp="7", page=1),
        track(id="x", title="junk time", last_modified_timestamp="n/a", page=20),
        track(id="y", title="gone", last_modified_timestamp="3"),
        track(id="y", deleted=True, last_modified_timestamp="4", slot=1),
    ])
    got = {r["song_id"]: r["title"] for r in ingest.library_snapshot(feed, ALBUM_ART, ARTIST_ART).collect()}
    assert got == {"x": "new"}


def test_artist_index_folds_ascii_only(spark):
    names = ["ABBA", "abba", "Émile", "émile", "X", "-???-"]
    cat = rows_of(spark, "song_catalog",
                  [song(song_id=str(i), album_artist=n) for i, n in enumerate(names)])
    got = sorted(r["criteria"] for r in browse.artist_index(cat).collect())
    assert len(got) == 4 and "-???-" in got and "Émile" in got and "émile" in got


def test_search_wildcards_and_percent(spark):
    cat = rows_of(spark, "song_catalog", [song(song_id=n, display_name=n) for n in ["abc", "a_c", "ac", "A\\C"]])
    first = {r["display_name"] for r in search.search_tracks(cat, "a_c").collect()}
    assert first == {"abc", "a_c", "A\\C"}  # '_' matches any one character, a backslash too
    second = {r["display_name"] for r in search.search_tracks(cat, "a%c").collect()}
    assert second == {"ac"}
    assert {r["display_name"] for r in search.search_tracks(cat, "a\\c").collect()} == {"A\\C"}


def test_upsert_without_play_count_resets_it_and_is_idempotent(spark):
    cat = rows_of(spark, "song_catalog", [song(song_id="s", playcount=9), song(song_id="keep", playcount=3)])
    feed = rows_of(spark, "track_feed", [track(id="s", title="t2")])
    once = maintenance.upsert_songs(cat, feed, ALBUM_ART, ARTIST_ART)
    twice = maintenance.upsert_songs(once, feed, ALBUM_ART, ARTIST_ART)
    got = {r["song_id"]: r["playcount"] for r in once.collect()}
    assert got == {"s": 0, "keep": 3}
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def _playlist_feed(spark, ids):
    return rows_of(spark, "playlist_feed", [
        {"user_id": 1, "page": 0, "slot": i, "kind": "p", "id": p, "name": p,
         "last_modified_timestamp": "1"} for i, p in enumerate(ids)])


def _entry_feed(spark, entries):
    return rows_of(spark, "entry_feed", [
        {"user_id": 1, "page": 0, "slot": i, "kind": "e", "id": eid, "playlist_id": pl,
         "track_id": tr, "absolute_position": f"{i:020d}", "source": "1", "deleted": False,
         "last_modified_timestamp": "1"} for i, (pl, eid, tr) in enumerate(entries)])


def test_remove_first_of_repeated_song(spark):
    entries = playlists.latest_entries(_entry_feed(spark, [("p", "e1", "s1"), ("p", "e2", "s2"),
                                                           ("p", "e3", "s1")]))
    entries = entries.select("user_id", "playlist_id", F.col("id").alias("entry_id"), "track_id",
                             "absolute_position")
    muts = spark.createDataFrame(
        [("b", 0, 1, dt.datetime(2026, 1, 1), "entry", "delete", '{"id": "e1"}', "r", "OK", None)],
        table_schema("mutation_log"))
    got = [r["track_id"] for r in maintenance.remove_entries(entries, muts).orderBy("pos").collect()]
    assert got == ["s2", "s1"]


def test_unknown_song_skipped_and_cover_from_first_known(spark):
    pf = _playlist_feed(spark, ["p"])
    ef = _entry_feed(spark, [("p", "e1", "unknown"), ("p", "e2", "s2"), ("p", "e3", "s3")])
    cat = rows_of(spark, "song_catalog", [song(song_id="s2", albumart="art2"),
                                          song(song_id="s3", albumart="art3")])
    pl, en = playlists.kept_playlists(pf), playlists.kept_entries(ef, pf)
    listed = [r["song_id"] for r in playlists.playlist_songs(en, cat).orderBy("pos").collect()]
    assert listed == ["s2", "s3"]
    table = playlists.playlist_table(pl, en, cat, "none").first()
    assert table["arturl"] == "art2" and table["n_entries"] == 3


def test_station_wins_a_tied_recent_time(spark):
    pl = spark.createDataFrame([(1, "p1", "Mix", 100)],
                               "user_id bigint, playlist_id string, name string, recent bigint")
    st = rows_of(spark, "station_feed", [
        {"user_id": 1, "kind": "s", "id": "st1", "client_id": "c", "name": "Fresh",
         "seed": {"seed_type": 3, "artist_id": "A1"}, "recent_timestamp": "100",
         "last_modified_timestamp": "1000", "deleted": False}])
    got = playlists.recents_feed(pl, st, as_of=1000, days=40).collect()
    assert [(r["kind"], r["label"]) for r in got] == [("station", "Fresh Radio")]


def fold_subscriptions(changes):
    state = {}
    for user, series, action, sub, notify, ts, cid in sorted(changes, key=lambda c: (c[5], c[6])):
        s, n = state.get((user, series), (False, False))
        if action == "subscribe":
            s, n = True, (notify if notify is not None else n)
        elif action == "edit":
            n = notify if notify is not None else n
        elif action == "unsubscribe":
            s, n = False, False
        state[(user, series)] = (s, n)
    return state


def test_subscriptions_equal_a_sequential_fold(spark):
    rnd = random.Random(5)
    base = dt.datetime(2026, 1, 1)
    changes = []
    for cid in range(300):
        changes.append((rnd.randint(1, 3), f"I{rnd.randint(1, 6)}",
                        rnd.choice(["subscribe", "edit", "unsubscribe", "pause"]),
                        None, rnd.choice([True, False, None]),
                        base + dt.timedelta(minutes=rnd.randint(0, 50)), cid))
    df = spark.createDataFrame(
        [(cid, u, s, a, sub, n, ts) for u, s, a, sub, n, ts, cid in changes],
        table_schema("podcast_prefs"))
    got = {(r["user_id"], r["series_id"]): (r["subscribed"], r["notify_on_new_episode"])
           for r in maintenance.set_subscriptions(df).collect()}
    assert got == fold_subscriptions(changes)


def test_empty_mutation_batch_leaves_tables_unchanged(spark):
    cat = rows_of(spark, "song_catalog", [song(song_id="s", rating=2)])
    none = spark.createDataFrame([], table_schema("mutation_log"))
    assert maintenance.apply_ratings(cat, none).collect() == cat.collect()
    assert maintenance.delete_songs(cat, none).count() == 1


def test_upsert_artists_replaces_art_of_artists_in_the_batch(spark):
    artists = spark.createDataFrame([("A1", "old"), ("A2", "keep")], "artist_id string, artistart string")
    feed = rows_of(spark, "track_feed", [
        track(id="s1", artist_id=["A1"], artist_art_ref=[{"url": "new"}]),
        track(id="s2", artist_id=["A3"], artist_art_ref=[], slot=1),
    ])
    got = {r["artist_id"]: r["artistart"] for r in maintenance.upsert_artists(artists, feed).collect()}
    assert got == {"A1": "new", "A2": "keep"}


def test_episode_lookup_by_id(spark):
    from tracklake.operators.catalog import episodes_by_id

    eps = rows_of(spark, "podcast_episodes", [
        {"episode_id": "D1", "series_id": "I1", "series_title": "s", "title": "a"},
        {"episode_id": "D2", "series_id": "I1", "series_title": "s", "title": "b"}])
    ids = spark.createDataFrame([("D2",), ("D9",), ("D2",)], "episode_id string")
    assert [r["episode_id"] for r in episodes_by_id(eps, ids).collect()] == ["D2"]


def test_thumbs_up_of_store_tracks_only(spark):
    songs = rows_of(spark, "song_catalog", [
        song(song_id="a", rating=5, type=7), song(song_id="b", rating=4, type=8), song(song_id="c", rating=5, type=2),
        song(song_id="d", rating=5, type=6), song(song_id="e", rating=3, type=7), song(song_id="f", rating=None, type=8)])
    assert [r["song_id"] for r in browse.thumbs_up(songs, store_only=True).orderBy("pos").collect()] == ["a", "b"]
    assert browse.thumbs_up(songs).count() == 4


def test_albums_of_a_genre_keep_songs_without_album(spark):
    songs = rows_of(spark, "song_catalog", [
        song(song_id="a", album=None), song(song_id="b", album="-???-"), song(song_id="c", album="Al"),
        song(song_id="d", album="x", genre="other"), song(song_id="e", album=None, type=7)])
    assert {r["album"] for r in browse.albums_by_facet(songs, "genre", "g").collect()} == {None, "Al"}
