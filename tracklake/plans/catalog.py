"""Catalog jobs: store albums and artists, browse trees, podcasts, stations and lookups."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import catalog, discovery
from tracklake.operators.ingest import extract_artists
from tracklake.operators.maintenance import upsert_rows
from tracklake.operators.store_match import match_store
from tracklake.plans.common import DEFAULT_ALBUM_ART, DEFAULT_ARTIST_ART, table
from tracklake.session import new_run_dir
from tracklake.sources import pages, snapshots
from tracklake.sources.requests import parse_requests

BROWSE_TREE = "station_category"


def album_info(spark: SparkSession, root: str) -> DataFrame:
    """Every store album with its details and its tracks in disc and track order."""
    return catalog.album_info(table(spark, root, "store_tracks"))


def artist_info(spark: SparkSession, root: str) -> DataFrame:
    """Every store artist with albums, five top tracks and five related artists."""
    store, plays = table(spark, root, "store_tracks"), table(spark, root, "play_log")
    return catalog.artist_info(store, discovery.artist_top_tracks(plays, store, 5),
                               discovery.related_artists(plays, store, 5))


def browse_tree(spark: SparkSession, root: str) -> DataFrame:
    """Root nodes of the station category tree with a has-children flag."""
    return catalog.browse_tree(table(spark, root, "browse_nodes"), BROWSE_TREE)


def podcast_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each user's subscribed series with up to 50 newest episodes."""
    return catalog.podcast_episodes(table(spark, root, "podcast_prefs"),
                                    table(spark, root, "podcast_episodes"))


def list_stations(spark: SparkSession, root: str) -> DataFrame:
    """Each user's live stations with the decoded seed and one image."""
    return catalog.list_stations(table(spark, root, "station_feed"))


def lookup_songs(spark: SparkSession, root: str) -> DataFrame:
    """Metadata of every played song: from the user's catalog, else the store."""
    return catalog.lookup_songs(table(spark, root, "play_log"), table(spark, root, "song_catalog"),
                                table(spark, root, "store_tracks"), DEFAULT_ALBUM_ART,
                                DEFAULT_ARTIST_ART)


def enrich_artist_art(spark: SparkSession, root: str) -> DataFrame:
    """Artist art for every store track, filled from cache and store."""
    return catalog.enrich_artist_art(table(spark, root, "store_tracks"),
                                     table(spark, root, "track_feed"), DEFAULT_ARTIST_ART)


def enrich_album_art(spark: SparkSession, root: str) -> DataFrame:
    """Artist art for every store album; the artist cache with the art found in the store is published too."""
    artists = extract_artists(table(spark, root, "track_feed"))
    albums = catalog.enrich_album_art(table(spark, root, "store_tracks"), artists, DEFAULT_ARTIST_ART)
    found = albums.filter(F.col("cache_miss") & (F.col("artistart") != "")).select("artist_id", "artistart").distinct()
    snapshots.publish(upsert_rows(artists, found, ["artist_id"]),
                      os.path.join(new_run_dir(spark, "album-art"), "artists"), "art-0")
    return albums


def podcast_feed_load(spark: SparkSession, root: str) -> DataFrame:
    """Each user's podcast subscriptions with their episodes, from exported feed pages."""
    exported = table(spark, root, "feed_pages")
    return catalog.subscribed_podcasts(pages.feed_records(exported, "series"), pages.feed_records(exported, "episode"))


def resolve_videos(spark: SparkSession, root: str) -> DataFrame:
    """Video id for the title of every play-song request."""
    parsed = parse_requests(table(spark, root, "request_log"))
    reqs = parsed.filter(F.col("action") == "play_song").dropDuplicates(["request_id"]).select(
        "request_id", "user_id", F.col("params")["title"].alias("title"))
    return catalog.resolve_videos(reqs, table(spark, root, "song_catalog"))


def library_store_match(spark: SparkSession, root: str) -> DataFrame:
    """The store track that each uploaded or purchased library song is a copy of."""
    return match_store(table(spark, root, "song_catalog"), table(spark, root, "store_tracks"))
