"""Keep the song catalog current from the track feed, read as a file stream.

Each micro-batch takes the latest record per song within the batch and
compares it with the sync state, which remembers the order key (integer
modification time, page, slot) and tombstone flag of the newest record
applied per song. Only records newer than the state change the catalog, so
late or replayed records never overwrite newer ones and a deleted song is
not brought back. Catalog and state are kept in buckets of users, artists in
buckets of their own, and a batch reads and writes only the buckets that its
records touch. They are named after the batch id and published together by one record; a
batch id already published is skipped, and a batch that stopped before its
record starts over from the state before it. Spark commits the stream offsets only after the
batch function returns, so the sync mark moves after the write.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.exprs import first_url, int_value
from tracklake.functions.schemas import SONG_COLUMNS, table_schema
from tracklake.operators.ingest import is_deleted, latest_tracks, normalize_tracks, track_song_id
from tracklake.operators.maintenance import upsert_rows
from tracklake.operators.ordering import latest
from tracklake.sources import snapshots

_STATE_SCHEMA = ("user_id bigint, song_id string, mod bigint, page bigint, slot int, "
                 "deleted boolean")
_ARTIST_SCHEMA = "artist_id string, artistart string, mod bigint, page bigint, slot int"

# Sync at most every ten minutes when running continuously.
SYNC_INTERVAL = "600 seconds"


def _order() -> F.Column:
    return F.struct(F.col("mod"), F.col("page"), F.col("slot"))


def apply_track_batch(spark: SparkSession, records: DataFrame, out_dir: str,
                      default_albumart: str, default_artistart: str, batch: str,
                      batch_id: int | None = None) -> None:
    """Apply one batch of track records to the published catalog, state and artists."""
    catalog_dir = os.path.join(out_dir, "song_catalog")
    state_dir = os.path.join(out_dir, "sync_state")
    artists_dir = os.path.join(out_dir, "artists")
    n = snapshots.bucket_count(spark, out_dir)
    users = snapshots.buckets_in(records, "user_id", n)
    catalog = snapshots.read_current(spark, catalog_dir, table_schema("song_catalog"), users)
    state = snapshots.read_current(spark, state_dir, _STATE_SCHEMA, users)

    newest = latest_tracks(records).withColumn("_mod", int_value("last_modified_timestamp"))
    keyed = newest.withColumn("song_id", track_song_id())
    old = state.select("user_id", "song_id", _order().alias("_old"))
    new_key = F.struct(F.col("_mod").alias("mod"), F.col("page"), F.col("slot"))
    fresh = keyed.join(old, ["user_id", "song_id"], "left").filter(
        F.col("_old").isNull() | (new_key > F.col("_old"))
    ).drop("_old", "song_id")
    fresh = fresh.persist()

    rows = normalize_tracks(fresh.filter(~is_deleted()), default_albumart, default_artistart)
    gone = fresh.filter(is_deleted()).select("user_id", track_song_id().alias("song_id"))
    updated = upsert_rows(catalog, rows, ["user_id", "song_id"]).join(
        gone, ["user_id", "song_id"], "left_anti").select(*SONG_COLUMNS)

    new_state = fresh.select("user_id", track_song_id().alias("song_id"),
                             F.col("_mod").alias("mod"), "page", "slot",
                             is_deleted().alias("deleted"))
    state = upsert_rows(state, new_state, ["user_id", "song_id"])

    seen_art = records.filter((F.size("artist_id") > 0) & (F.size("artist_art_ref") > 0)).select(
        F.get("artist_id", 0).alias("artist_id"), first_url("artist_art_ref").alias("artistart"),
        int_value("last_modified_timestamp").alias("mod"), "page", "slot",
    ).filter(F.col("artist_id").isNotNull())
    named = snapshots.buckets_in(seen_art, "artist_id", n)
    artists = snapshots.read_current(spark, artists_dir, _ARTIST_SCHEMA, named)
    artists = latest(artists.unionByName(seen_art), ["artist_id"], ["mod", "page", "slot"])

    snapshots.publish_buckets({
        "sync_state": (state, "user_id", users), "artists": (artists, "artist_id", named),
        "song_catalog": (updated, "user_id", users)}, out_dir, batch, batch_id)
    fresh.unpersist()


def start_library_sync(spark: SparkSession, feed: DataFrame, start_catalog: DataFrame,
                       out_dir: str, default_albumart: str, default_artistart: str,
                       available_now: bool = True):
    """Start the sync stream of `feed` (a streaming DataFrame of track records).

    The first run publishes `start_catalog` as the initial snapshot. With
    available_now the stream reads everything available and stops;
    otherwise it triggers at most every ten minutes.
    """
    catalog_dir = os.path.join(out_dir, "song_catalog")
    if snapshots.current_path(spark, catalog_dir) is None:
        first = start_catalog.select(*SONG_COLUMNS).dropDuplicates()
        snapshots.publish_buckets({"song_catalog": (first, "user_id", [])}, out_dir, "initial")

    def each_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in snapshots.published_batches(batch_df.sparkSession, catalog_dir):
            return
        apply_track_batch(batch_df.sparkSession, batch_df, out_dir, default_albumart,
                          default_artistart, f"batch-{batch_id:09d}", batch_id)

    writer = feed.writeStream.foreachBatch(each_batch).option(
        "checkpointLocation", os.path.join(out_dir, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=SYNC_INTERVAL)
    return writer.start()
