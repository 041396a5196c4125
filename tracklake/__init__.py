"""tracklake: music-library analytics on Spark.

Every operator is a function from DataFrames to DataFrames that serves all
users of a shared catalog at once: browse and search the song catalog, rebuild
playlists and queues from change feeds, apply batches of mutations, rank the
store catalog, and keep the tables current with Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
