"""Reload a user's playlists whenever any of their playlist or entry records arrives.

Both feeds are read as file streams and unioned into one stream of
envelopes (feed name, user, record as JSON), so one micro-batch sees both.
Each batch first stores its raw records under a folder named after the batch
id (rewritten, not duplicated, if the batch is replayed), sorted by a hash
bucket of the user, then rebuilds every touched user's playlists and entries
from all of that user's records seen so far, skipping row groups of untouched
buckets, and publishes new files for the touched buckets of the three tables.
Users not in the batch keep their rows.
The final state equals a full reload of the same feeds, whatever the batch
boundaries, arrival order, replays or restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tracklake.functions.schemas import table_schema
from tracklake.operators.playlists import ENTRY_SCHEMA, PLAYLIST_SCHEMA
from tracklake.sources import snapshots

_FEEDS = ("playlist_feed", "entry_feed")
def envelopes(playlist_stream: DataFrame, entry_stream: DataFrame) -> DataFrame:
    """One stream of (feed, user_id, record JSON) from the two feed streams."""
    def wrap(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("feed"), "user_id",
                         F.to_json(F.struct(*df.columns)).alias("record"))
    return wrap(playlist_stream, "playlist_feed").unionByName(wrap(entry_stream, "entry_feed"))


def _records(spark: SparkSession, out_dir: str, feed: str, buckets: list[int]) -> DataFrame:
    """All stored records of one feed in the given user buckets (a filter pushed to the scan)."""
    path = os.path.join(out_dir, "records", feed)
    schema = table_schema(feed)
    try:
        raw = spark.read.schema("record string, user_id bigint, batch bigint, bucket int").parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    # A batch replayed after a failure rewrote its own folder, so each record is stored once.
    raw = raw.filter(F.col("bucket").isin(buckets))
    return raw.select(F.from_json("record", schema).alias("r")).select("r.*")


def start_playlist_sync(spark: SparkSession, playlist_stream: DataFrame, entry_stream: DataFrame,
                        songs: DataFrame, out_dir: str, reload, available_now: bool = True):
    """Start the sync stream.

    `reload(spark, playlist_records, entry_records, cover_songs, catalog,
    current_playlists, current_entries, out_dir, snapshot, batch_id, buckets)`
    rebuilds the users in the records and publishes the tables. Covers are
    taken from `songs`, the catalog as it was when the stream started.
    """

    def each_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        done = snapshots.published_batches(session, os.path.join(out_dir, "playlists"))
        if batch_id in done:
            return
        n = snapshots.bucket_count(session, out_dir)
        batch_df = batch_df.withColumn("bucket", snapshots.bucket_of("user_id", n)).persist()
        for feed in _FEEDS:
            (batch_df.filter(F.col("feed") == feed).select("record", "user_id", "bucket")
             .sortWithinPartitions("bucket").write.mode("overwrite")
             .parquet(os.path.join(out_dir, "records", feed, f"batch={batch_id}")))
        users = batch_df.select("user_id").distinct()
        buckets = snapshots.buckets_in(batch_df, "user_id", n)
        pl = _records(session, out_dir, "playlist_feed", buckets).join(users, "user_id", "left_semi")
        en = _records(session, out_dir, "entry_feed", buckets).join(users, "user_id", "left_semi")

        def current(name: str, schema) -> DataFrame | None:
            folder = os.path.join(out_dir, name)
            known = snapshots.current_path(session, folder)
            return snapshots.read_current(session, folder, schema, buckets) if known else None

        reload(session, pl, en, songs, current("song_catalog", table_schema("song_catalog")) or songs,
               current("playlists", PLAYLIST_SCHEMA), current("entries", ENTRY_SCHEMA), out_dir,
               f"batch-{batch_id:09d}", batch_id, buckets)
        batch_df.unpersist()

    stream = envelopes(playlist_stream, entry_stream)
    writer = stream.writeStream.foreachBatch(each_batch).option(
        "checkpointLocation", os.path.join(out_dir, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="600 seconds")
    return writer.start()
