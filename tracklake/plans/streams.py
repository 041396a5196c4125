"""Streaming jobs run once over everything available, then read back.

Each job starts a Structured Streaming query with an available-now
trigger under a fresh folder of the work folder, waits for it, and returns
the published result. Run continuously, the same queries trigger on an
interval instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tracklake.functions.schemas import SONG_COLUMNS, table_schema
from tracklake.plans.common import DEFAULT_ALBUM_ART, DEFAULT_ARTIST_ART, table
from tracklake.plans.playlists import reload_playlists
from tracklake.operators.playlists import PLAYLIST_SCHEMA
from tracklake.session import new_run_dir
from tracklake.sources import snapshots
from tracklake.sources.tables import stream_table
from tracklake.streaming import library_sync, play_counts, playlist_sync


def run_library_sync(spark: SparkSession, root: str, out: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the library sync stream into `out` once and return the published catalog."""
    feed = stream_table(spark, root, "track_feed", max_files_per_trigger)
    query = library_sync.start_library_sync(spark, feed, table(spark, root, "song_catalog"), out,
                                            DEFAULT_ALBUM_ART, DEFAULT_ARTIST_ART)
    query.awaitTermination()
    return snapshots.read_current(spark, os.path.join(out, "song_catalog"),
                                  table_schema("song_catalog")).select(*SONG_COLUMNS)


def stream_library_sync(spark: SparkSession, root: str) -> DataFrame:
    """The catalog after syncing the whole track feed as a stream."""
    return run_library_sync(spark, root, new_run_dir(spark, "library-sync"))


def run_playlist_sync(spark: SparkSession, root: str, out: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the playlist sync stream into `out` once and return the published playlists."""
    query = playlist_sync.start_playlist_sync(
        spark, stream_table(spark, root, "playlist_feed", max_files_per_trigger),
        stream_table(spark, root, "entry_feed", max_files_per_trigger),
        table(spark, root, "song_catalog"), out, reload_playlists)
    query.awaitTermination()
    return snapshots.read_current(spark, os.path.join(out, "playlists"), PLAYLIST_SCHEMA)


def stream_playlist_sync(spark: SparkSession, root: str) -> DataFrame:
    """Playlists after syncing both playlist feeds as streams."""
    return run_playlist_sync(spark, root, new_run_dir(spark, "playlist-sync"))


def run_play_counts(spark: SparkSession, root: str, out: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the play count stream into `out` once and return the current counts."""
    query = play_counts.start_play_counts(
        stream_table(spark, root, "play_log", max_files_per_trigger), out)
    query.awaitTermination()
    return play_counts.current_counts(spark, out)


def stream_play_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running play counts after reading the play log as a stream."""
    return run_play_counts(spark, root, new_run_dir(spark, "play-counts"))
