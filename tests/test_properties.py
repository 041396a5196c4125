"""Properties that hold whatever the data: partitioning independence, permutations, isolation."""

from pyspark.sql import functions as F

from tests.conftest import scale_dir
from tracklake.operators import browse, maintenance
from tracklake.sources.tables import read_table

ALBUM_ART, ARTIST_ART = "default/album.png", "default/artist.png"


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_positions_do_not_depend_on_partitioning(spark):
    songs = read_table(spark, scale_dir("sf0.01"), "song_catalog")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = browse.all_songs(songs.repartition(5), ignore_the=True)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = browse.all_songs(songs.repartition(2, "song_id"), ignore_the=True)
        assert _same(a, b)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_shuffles_are_permutations_and_albums_stay_whole(spark):
    songs = read_table(spark, scale_dir("odd"), "song_catalog")
    shuffled = browse.shuffled_albums(songs, seed=3)
    kept = songs.filter(F.col("album").isNotNull() & F.col("album_artist").isNotNull())
    assert _same(shuffled.select("user_id", "song_id"), kept.select("user_id", "song_id"))
    rows = shuffled.orderBy("user_id", "pos").collect()
    seen, last = set(), None
    for r in rows:
        key = (r["user_id"], r["album"], r["album_artist"])
        if key != last:
            assert key not in seen, "album split in two"
            seen.add(key)
            last = key
    counts = shuffled.groupBy("user_id").agg(F.max("pos").alias("m"), F.count(F.lit(1)).alias("n"))
    assert counts.filter(F.col("m") != F.col("n")).count() == 0
    lucky = browse.feel_lucky(songs, seed=3, n=5000)
    assert _same(lucky.select("user_id", "song_id"), songs.select("user_id", "song_id"))


def test_one_users_records_never_change_another_users_songs(spark):
    root = scale_dir("odd")
    songs = read_table(spark, root, "song_catalog")
    feed = read_table(spark, root, "track_feed")
    users = [r["user_id"] for r in feed.select("user_id").distinct().limit(2).collect()]
    only_first = feed.filter(F.col("user_id") == users[0])
    out = maintenance.upsert_songs(songs, only_first, ALBUM_ART, ARTIST_ART, apply_deletes=True)
    others_before = songs.filter(F.col("user_id") != users[0])
    others_after = out.filter(F.col("user_id") != users[0])
    assert _same(others_before, others_after)


def test_upserts_are_idempotent_with_deletes(spark):
    root = scale_dir("odd")
    songs = read_table(spark, root, "song_catalog")
    feed = read_table(spark, root, "track_feed")
    once = maintenance.upsert_songs(songs, feed, ALBUM_ART, ARTIST_ART, apply_deletes=True)
    twice = maintenance.upsert_songs(once, feed, ALBUM_ART, ARTIST_ART, apply_deletes=True)
    assert _same(once, twice)
