"""Running play count and last play time per (user, song) from the play event stream.

Redelivered events are exact copies, so the stream is de-duplicated on
event_id in Spark's state store before a stateful aggregation. No watermark
is set: late events, even days late, count like any other, at the price of
keeping every seen event id in state (spread over the state partitions by
event id; the RocksDB state store keeps it off the heap). Update mode emits
the changed (user, song) rows of every batch; they are appended to a table
under a folder per batch id, so a replayed batch rewrites its own rows.
The current counts are the newest emitted row per (user, song).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_UPDATE_SCHEMA = ("user_id bigint, song_id string, plays bigint, last_played_us bigint, "
                  "events bigint, batch bigint")


def running_counts(plays: DataFrame) -> DataFrame:
    """The stateful aggregate of a play event stream."""
    return plays.dropDuplicates(["event_id"]).groupBy("user_id", "song_id").agg(
        F.sum("plays").cast("bigint").alias("plays"),
        F.max(F.unix_micros("event_ts")).alias("last_played_us"),
        F.count(F.lit(1)).alias("events"),
    )


def start_play_counts(plays_stream: DataFrame, out_dir: str, available_now: bool = True):
    """Start the running play count stream of `plays_stream` writing under `out_dir`."""
    updates_dir = os.path.join(out_dir, "updates")

    def each_batch(batch_df: DataFrame, batch_id: int) -> None:
        (batch_df.withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(os.path.join(updates_dir, f"batch={batch_id}")))

    writer = (running_counts(plays_stream).writeStream.outputMode("update")
              .foreachBatch(each_batch)
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="60 seconds")
    return writer.start()


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest emitted row per (user, song): the running totals after the last batch."""
    updates = spark.read.schema(_UPDATE_SCHEMA).parquet(os.path.join(out_dir, "updates"))
    newest = F.max_by(F.struct("plays", "last_played_us", "events"), "batch")
    return updates.groupBy("user_id", "song_id").agg(newest.alias("_n")).select(
        "user_id", "song_id", "_n.plays", "_n.last_played_us", "_n.events")


