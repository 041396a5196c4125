"""Table loading and settings shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.sources.tables import read_table

# Art shown when a record carries none.
DEFAULT_ALBUM_ART = "default/album.png"
DEFAULT_ARTIST_ART = "default/artist.png"
DEFAULT_PLAYLIST_ART = "default/playlist.png"

# Seed of every seeded shuffle and sample in the jobs.
SEED = 7


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table under `root` with its declared schema."""
    return read_table(spark, root, name)
