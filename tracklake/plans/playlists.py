"""Playlist jobs: reload from the feeds, lists, contents, moves and the recents feed."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.exprs import int_value
from tracklake.operators import browse, ingest, maintenance, playlists
from tracklake.operators.ordering import latest
from tracklake.plans.common import (
    DEFAULT_ALBUM_ART, DEFAULT_ARTIST_ART, DEFAULT_PLAYLIST_ART, table,
)
from tracklake.session import new_run_dir
from tracklake.sources import pages, snapshots

# Point in time of the recents feed: 2026-07-01T00:00:00Z in epoch µs.
RECENTS_AS_OF = 1782864000000000


def kept(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(kept playlists, kept entries) rebuilt from the feeds."""
    pl = playlists.kept_playlists(table(spark, root, "playlist_feed"))
    en = playlists.entries_of(playlists.latest_entries(table(spark, root, "entry_feed")), pl)
    return pl, en


def playlist_state(spark: SparkSession, root: str) -> DataFrame:
    """The playlists table a full reload builds, without writing it."""
    pl, en = kept(spark, root)
    return playlists.playlist_table(pl, en, table(spark, root, "song_catalog"),
                                    DEFAULT_PLAYLIST_ART)


def reload_playlists(spark: SparkSession, playlist_feed: DataFrame, entry_feed: DataFrame,
                     songs: DataFrame, catalog: DataFrame, current_playlists: DataFrame | None,
                     current_entries: DataFrame | None, out_dir: str, snapshot: str,
                     batch_id: int | None = None, buckets: list[int] | None = None) -> tuple[str, str, str]:
    """Rebuild the playlists of every user in the feeds and publish the three tables.

    Covers use `songs`; store tracks embedded in kept entries are then
    upserted into `catalog` as type-7 songs. Users absent from the feeds keep
    their playlists and entries. With `buckets`, the current tables hold only
    these buckets of users, and only these are written.
    """
    pl = playlists.kept_playlists(playlist_feed)
    en = playlists.entries_of(playlists.latest_entries(entry_feed), pl)
    table_ = playlists.playlist_table(pl, en, songs, DEFAULT_PLAYLIST_ART)
    entries_ = playlists.entry_table(en)
    users = playlist_feed.select("user_id").unionByName(entry_feed.select("user_id")).distinct()
    if current_playlists is not None:
        table_ = playlists.replace_playlists(current_playlists, table_, users)
    if current_entries is not None:
        entries_ = playlists.replace_playlists(current_entries, entries_, users)
    catalog = maintenance.upsert_rows(catalog, embedded_rows(en), ["user_id", "song_id"])
    tables = {"playlists": table_, "entries": entries_, "song_catalog": catalog}
    if buckets is None:
        paths = snapshots.publish_all(tables, out_dir, snapshot, batch_id)
    else:
        paths = snapshots.publish_buckets({name: (df, "user_id", buckets) for name, df in tables.items()},
                                          out_dir, snapshot, batch_id)
    return paths["playlists"], paths["entries"], paths["song_catalog"]


def embedded_rows(entries: DataFrame) -> DataFrame:
    """Catalog rows of the store tracks carried in kept entries, the latest entry per song winning."""
    carried = latest(
        entries.filter(F.col("track").isNotNull())
        .withColumn("_sid", F.coalesce("track.store_id", "track_id"))
        .withColumn("_mod", int_value("last_modified_timestamp")),
        ["user_id", "_sid"], ["_mod", "page", "slot"],
    ).drop("_sid", "_mod")
    return ingest.embedded_tracks(carried, DEFAULT_ALBUM_ART, DEFAULT_ARTIST_ART)


def embedded_store_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Type-7 catalog rows that a playlist reload adds for store tracks inside kept entries."""
    _, en = kept(spark, root)
    return embedded_rows(en)


def playlist_reload(spark: SparkSession, root: str) -> DataFrame:
    """Full reload of every user's playlists; returns the published playlists table."""
    out = new_run_dir(spark, "playlist-reload")
    snapshot = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    songs = table(spark, root, "song_catalog")
    path, _, _ = reload_playlists(
        spark, table(spark, root, "playlist_feed"), table(spark, root, "entry_feed"),
        songs, songs, None, None, out, snapshot)
    return spark.read.parquet(path).select(*playlists.PLAYLIST_COLUMNS)


def list_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Each user's playlists by name."""
    return playlists.list_playlists(playlist_state(spark, root))


def recent_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Each user's 10 most recently used playlists."""
    return playlists.recent_playlists(playlist_state(spark, root))


def playlist_songs(spark: SparkSession, root: str) -> DataFrame:
    """Known songs of every playlist in entry order."""
    _, en = kept(spark, root)
    return playlists.playlist_songs(en, table(spark, root, "song_catalog"))


def playlist_contents(spark: SparkSession, root: str) -> DataFrame:
    """Every playlist with its entries nested in order."""
    pl, en = kept(spark, root)
    return playlists.playlist_contents(pl, en)


def share_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Share tokens that stations are seeded with."""
    return table(spark, root, "station_feed").select(
        F.col("seed.playlist_share_token").alias("token")).filter(F.col("token").isNotNull())


def shared_playlist_contents(spark: SparkSession, root: str) -> DataFrame:
    """Entries of the playlists behind the share tokens stations are seeded with."""
    return playlists.shared_playlist_contents(
        table(spark, root, "playlist_feed"), table(spark, root, "entry_feed"),
        share_tokens(spark, root))


def playlist_moves(spark: SparkSession, root: str) -> DataFrame:
    """Fewest entry moves from each playlist's creation order to its current order."""
    pl, en = kept(spark, root)
    return playlists.playlist_moves(pl, en)


def recents_feed(spark: SparkSession, root: str) -> DataFrame:
    """Each user's recent playlists and stations, newest use first."""
    return playlists.recents_feed(playlist_state(spark, root), table(spark, root, "station_feed"),
                                  RECENTS_AS_OF)


def library_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per user: library songs, albums, album artists, kept playlists and kept entries."""
    songs = table(spark, root, "song_catalog")
    pl, en = kept(spark, root)

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))

    users = (
        songs.select("user_id")
        .unionByName(table(spark, root, "playlist_feed").select("user_id"))
        .unionByName(table(spark, root, "entry_feed").select("user_id"))
        .distinct()
    )
    parts = [
        count(browse.library_songs(songs), "n_songs"),
        count(browse.album_index(songs), "n_albums"),
        count(browse.artist_index(songs), "n_artists"),
        count(pl, "n_playlists"),
        count(en, "n_entries"),
    ]
    out = users
    for p in parts:
        out = out.join(p, "user_id", "left")
    return out.select("user_id", *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
        for c in ["n_songs", "n_albums", "n_artists", "n_playlists", "n_entries"]
    ])


def import_libraries(spark: SparkSession, exported: DataFrame, out_dir: str, snapshot: str) -> DataFrame:
    """First load of whole libraries from exported pages; one summary row per user of the pages.

    Songs, playlists and entries follow the rules of a full load from the
    feeds. Records are read from the pages once; the tables are written from
    them and published together, with the artists and each user's load.
    """
    def stored(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(out_dir, "steps", name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    # Pages are numbered by export, so records that tie are told apart by their page's id as well.
    place = F.struct("slot", "page_id")
    tracks, playlist_feed, entry_feed = (
        stored(pages.feed_records(exported, feed), feed).withColumn("slot", place) for feed in ("track", "playlist", "entry"))
    songs = stored(ingest.library_snapshot(tracks, DEFAULT_ALBUM_ART, DEFAULT_ARTIST_ART), "songs")
    pl = playlists.kept_playlists(playlist_feed)
    en = stored(playlists.entries_of(playlists.latest_entries(entry_feed), pl), "entries")

    per_user = songs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_songs"), F.sum("duration").alias("duration"))
    users = exported.select("user_id").distinct()
    embedded = en.select("user_id", F.col("track.store_id").alias("track_id")).filter(F.col("track_id").isNotNull()).distinct()
    known = songs.select("user_id", F.col("song_id").alias("track_id")).unionByName(embedded)
    counts = [
        per_user, pl.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_playlists")),
        en.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_entries")),
        embedded.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_embedded")),
        en.join(known, ["user_id", "track_id"], "left_anti").groupBy("user_id").agg(F.count(F.lit(1)).alias("n_unresolved")),
    ]
    summary = reduce(lambda a, b: a.join(b, "user_id", "left"), counts, users).na.fill(0)
    tables = {
        "song_catalog": maintenance.upsert_rows(songs, embedded_rows(en), ["user_id", "song_id"]),
        "playlists": playlists.playlist_table(pl, en, songs, DEFAULT_PLAYLIST_ART), "entries": playlists.entry_table(en),
        "artists": ingest.extract_artists(tracks),
        "load_stats": summary.withColumn("loaded_at", F.lit(dt.datetime.now(dt.timezone.utc))),
    }
    paths = snapshots.publish_all(tables, out_dir, snapshot)
    return spark.read.schema(tables["load_stats"].schema).parquet(paths["load_stats"]).drop("loaded_at")


def library_import(spark: SparkSession, root: str) -> DataFrame:
    """Load every library from its exported feed pages and report what each user got."""
    return import_libraries(spark, table(spark, root, "feed_pages"), new_run_dir(spark, "library-import"), "import-0")
