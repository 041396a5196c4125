"""Maintenance jobs: feeds, plays and acknowledged mutations applied to current state."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.schemas import SONG_COLUMNS, table_schema
from tracklake.operators import maintenance, replay
from tracklake.plans.common import DEFAULT_ALBUM_ART, DEFAULT_ARTIST_ART, table
from tracklake.plans.playlists import kept, playlist_state
from tracklake.session import new_run_dir
from tracklake.sources import snapshots
from tracklake.sources.mutations import acknowledged, field


def _entries(spark: SparkSession, root: str) -> DataFrame:
    _, en = kept(spark, root)
    return en.select("user_id", "playlist_id", F.col("id").alias("entry_id"), "track_id",
                     "absolute_position", "source")


def _playlists(spark: SparkSession, root: str) -> DataFrame:
    return playlist_state(spark, root).select(
        "user_id", "playlist_id", "name", "description", "share_state", "n_entries")


def upsert_songs(spark: SparkSession, root: str) -> DataFrame:
    """The catalog after replacing songs with their latest track records."""
    return maintenance.upsert_songs(table(spark, root, "song_catalog"),
                                    table(spark, root, "track_feed"),
                                    DEFAULT_ALBUM_ART, DEFAULT_ARTIST_ART)


def apply_play_batch(spark: SparkSession, songs: DataFrame, plays: DataFrame, out_dir: str,
                     batch: str) -> str:
    """Apply one batch of play events; publish the catalog together with the batch's event ids.

    `songs` is the catalog before the first batch; later ones go on from what is
    published, and read and write only the buckets of users in the batch. Event
    ids already recorded are skipped, and a batch already published is not
    applied again. Returns the folder with the catalog's rows that it wrote.
    """
    done = (snapshots.published_log(spark, os.path.join(out_dir, "song_catalog"))
            .filter(F.col("snapshot") == batch).select("path").first())
    if done:
        return done["path"]
    ledger = os.path.join(out_dir, "applied_events")
    applied = snapshots.published_log(spark, ledger)
    applied_ids = None
    if applied.limit(1).count():
        applied_ids = spark.read.parquet(*[r["path"] for r in applied.select("path").collect()])
    users = snapshots.buckets_in(plays, "user_id", snapshots.bucket_count(spark, out_dir))
    catalog_dir = os.path.join(out_dir, "song_catalog")
    if snapshots.current_path(spark, catalog_dir):
        songs = snapshots.read_current(spark, catalog_dir, table_schema("song_catalog"), users)
    updated = maintenance.apply_plays(songs, plays, applied_ids)
    fresh = maintenance.unique_events(plays).select("event_id")
    if applied_ids is not None:
        fresh = fresh.join(applied_ids, "event_id", "left_anti")
    return snapshots.publish_buckets({"song_catalog": (updated, "user_id", users)}, out_dir, batch,
                                     whole={"applied_events": fresh})["song_catalog"]


def apply_plays(spark: SparkSession, root: str) -> DataFrame:
    """Play counts and last-played times after applying the play log once."""
    out = new_run_dir(spark, "apply-plays")
    apply_play_batch(spark, table(spark, root, "song_catalog"), table(spark, root, "play_log"), out, "plays-0")
    return snapshots.read_current(spark, os.path.join(out, "song_catalog"), table_schema("song_catalog")).select("user_id", "song_id", "playcount", "last_played")


def apply_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings after applying acknowledged rating updates."""
    return maintenance.apply_ratings(table(spark, root, "song_catalog"),
                                     table(spark, root, "mutation_log")).select(
        "user_id", "song_id", "rating")


def _publish_added(spark: SparkSession, root: str, added: DataFrame, label: str) -> None:
    """Publish the catalog with new songs upserted."""
    catalog = maintenance.upsert_rows(table(spark, root, "song_catalog"),
                                      added.select(*SONG_COLUMNS), ["user_id", "song_id"])
    snapshots.publish(catalog, os.path.join(new_run_dir(spark, label), "song_catalog"), "adds-0")


def add_store_tracks(spark: SparkSession, root: str) -> DataFrame:
    """New songs from store adds; the catalog with them upserted is published too."""
    added = maintenance.add_store_tracks(table(spark, root, "mutation_log"),
                                         table(spark, root, "store_tracks"),
                                         DEFAULT_ALBUM_ART, DEFAULT_ARTIST_ART)
    _publish_added(spark, root, added, "add-store-tracks")
    return added.select("user_id", "song_id", "store_id", "title", "artist", "album",
                        "album_artist", "type", "creation_date", "duration", "albumart",
                        "display_name")


def add_store_albums(spark: SparkSession, root: str) -> DataFrame:
    """New songs from adding whole store albums; the catalog with them upserted is published too."""
    added = maintenance.add_store_albums(table(spark, root, "mutation_log"), table(spark, root, "store_tracks"),
                                         DEFAULT_ALBUM_ART, DEFAULT_ARTIST_ART)
    _publish_added(spark, root, added, "add-store-albums")
    return added.select("user_id", "store_id", "song_id", "album_id", "title", "artist", "album", "album_artist",
                        "type", "creation_date", "duration", "albumart", "display_name")


def delete_songs(spark: SparkSession, root: str) -> DataFrame:
    """The catalog after acknowledged song deletes."""
    return maintenance.delete_songs(table(spark, root, "song_catalog"),
                                    table(spark, root, "mutation_log")).select(
        "user_id", "song_id", "type", "display_name")


def create_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Playlists after acknowledged creates."""
    return maintenance.create_playlists(_playlists(spark, root), table(spark, root, "mutation_log"))


def edit_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Edited playlists; rejected all-null edits are written to a report table."""
    pl, muts = _playlists(spark, root), table(spark, root, "mutation_log")
    _, rejected = maintenance.playlist_edits(pl, muts)
    rejected.write.mode("overwrite").parquet(
        os.path.join(new_run_dir(spark, "edit-playlists"), "rejected"))
    return maintenance.edit_playlists(pl, muts)


def delete_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Remaining playlists; the entries table without deleted playlists is published too."""
    kept_pl, kept_en = maintenance.delete_playlists(
        _playlists(spark, root), _entries(spark, root), table(spark, root, "mutation_log"))
    out = new_run_dir(spark, "delete-playlists")
    snapshots.publish(kept_en, os.path.join(out, "entries"), "deletes-0")
    return kept_pl


def append_entries(spark: SparkSession, root: str) -> DataFrame:
    """Playlist entries after acknowledged appends."""
    return maintenance.append_entries(_playlists(spark, root), _entries(spark, root),
                                      table(spark, root, "mutation_log"))


def remove_entries(spark: SparkSession, root: str) -> DataFrame:
    """Playlist entries after acknowledged entry deletes."""
    return maintenance.remove_entries(_entries(spark, root), table(spark, root, "mutation_log"))


def remove_playlist_songs(spark: SparkSession, root: str) -> DataFrame:
    """Playlist entries after removing a song by its playlist, once for each acknowledged entry delete."""
    entries = _entries(spark, root)
    named = acknowledged(table(spark, root, "mutation_log"), "entry", "delete").select(
        "user_id", field("id").alias("entry_id"))
    return maintenance.remove_songs(entries, named.join(entries, ["user_id", "entry_id"]))


def reorder_entries(spark: SparkSession, root: str) -> DataFrame:
    """Playlist entries after acknowledged moves, in order."""
    return maintenance.reorder_entries(_entries(spark, root), table(spark, root, "mutation_log"))


def create_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations after acknowledged create-or-get requests."""
    return maintenance.create_stations(table(spark, root, "station_feed"),
                                       table(spark, root, "mutation_log")).select(
        "user_id", "station_id", "seed_type", "seed_id", "name", "created")


def delete_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations after acknowledged deletes."""
    return maintenance.delete_stations(table(spark, root, "station_feed"),
                                       table(spark, root, "mutation_log"))


def set_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Final podcast subscription state per user and series."""
    return maintenance.set_subscriptions(table(spark, root, "podcast_prefs"))


def mutation_audit(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts and success of every mutation batch."""
    return maintenance.mutation_audit(table(spark, root, "mutation_log"))


def play_reports(spark: SparkSession, root: str) -> DataFrame:
    """The play report of every (user, song) with plays."""
    return maintenance.play_reports(table(spark, root, "play_log"))


def replay_mutations(songs: DataFrame, playlists: DataFrame, entries: DataFrame, station_feed: DataFrame,
                     store: DataFrame, mutations: DataFrame) -> dict[str, DataFrame]:
    """The four tables after all acknowledged mutations, each applied in the order it was sent."""
    return {
        "song_catalog": replay.replay_songs(songs, store, mutations, DEFAULT_ALBUM_ART, DEFAULT_ARTIST_ART),
        "playlists": replay.replay_playlists(playlists, mutations),
        "entries": replay.replay_entries(playlists, entries, mutations),
        "stations": replay.replay_stations(station_feed, mutations),
    }


def mutation_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay every acknowledged mutation and publish the four tables together.

    Returns every row of the updated tables: its table, user, id and, as
    JSON, its other columns.
    """
    playlists, entries = kept(spark, root)
    tables = replay_mutations(
        table(spark, root, "song_catalog"),
        playlists.select("user_id", F.col("id").alias("playlist_id"), "name", "description", "share_state"),
        entries.select("user_id", "playlist_id", F.col("id").alias("entry_id"), "track_id",
                       "absolute_position", "source"),
        table(spark, root, "station_feed"), table(spark, root, "store_tracks"),
        table(spark, root, "mutation_log"))
    paths = snapshots.publish_all(tables, new_run_dir(spark, "mutation-replay"), "replay-0")
    ids = {"song_catalog": "song_id", "playlists": "playlist_id", "entries": "entry_id", "stations": "station_id"}
    rows = []
    for name, path in paths.items():
        df = spark.read.schema(tables[name].schema).parquet(path)
        rest = [c for c in df.columns if c not in ("user_id", ids[name])]
        rows.append(df.select(F.lit(name).alias("table"), "user_id", F.col(ids[name]).alias("id"),
                              F.to_json(F.struct(*rest)).alias("fields")))
    return reduce(DataFrame.unionByName, rows)
