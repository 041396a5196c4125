"""Browse jobs over the song catalog.

Drill-downs use fixed example parameters (an album, an artist, a genre, a
composer) so that the job is reproducible; the operators take any value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.operators import browse
from tracklake.sources.tables import read_table

ALBUM = "Hollow Shadow"
ARTIST = "The Öde Mosaic"
GENRE = "Rock"
COMPOSER = "Hollow Bloom"
SEED = 7


def _songs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "song_catalog")


def library_songs(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog song except store tracks outside the library."""
    return browse.library_songs(_songs(spark, root))


def songs_by_album(spark: SparkSession, root: str) -> DataFrame:
    """Library songs of the example album, per user, in disc and track order."""
    return browse.songs_by_album(_songs(spark, root), ALBUM)


def songs_by_artist(spark: SparkSession, root: str) -> DataFrame:
    """Library songs whose track or album artist is the example artist."""
    return browse.songs_by_artist(_songs(spark, root), ARTIST)


def songs_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Library songs of the example genre, by album, disc, track and title."""
    return browse.songs_by_genre(_songs(spark, root), GENRE)


def songs_by_composer(spark: SparkSession, root: str) -> DataFrame:
    """Library songs of the example composer, by album, disc, track and title."""
    return browse.songs_by_composer(_songs(spark, root), COMPOSER)


def thumbs_up(spark: SparkSession, root: str) -> DataFrame:
    """Each user's songs rated 4 or 5, by display name."""
    return browse.thumbs_up(_songs(spark, root))


def free_purchased(spark: SparkSession, root: str) -> DataFrame:
    """Each user's free and purchased songs, newest first."""
    return browse.free_purchased(_songs(spark, root))


def video_songs(spark: SparkSession, root: str) -> DataFrame:
    """Each user's songs with a video, by display name."""
    return browse.video_songs(_songs(spark, root))


def all_songs(spark: SparkSession, root: str) -> DataFrame:
    """Every song of each user by display name, ignoring a leading 'The '."""
    return browse.all_songs(_songs(spark, root), ignore_the=True)


def last_added(spark: SparkSession, root: str) -> DataFrame:
    """Each user's 500 newest songs."""
    return browse.last_added(_songs(spark, root))


def most_played(spark: SparkSession, root: str) -> DataFrame:
    """Each user's 500 most played songs."""
    return browse.most_played(_songs(spark, root))


def feel_lucky(spark: SparkSession, root: str) -> DataFrame:
    """500 songs per user drawn in a seeded random order."""
    return browse.feel_lucky(_songs(spark, root), SEED)


def shuffled_albums(spark: SparkSession, root: str) -> DataFrame:
    """All songs per user, albums in seeded random order, each album whole."""
    return browse.shuffled_albums(_songs(spark, root), SEED)


def album_index(spark: SparkSession, root: str) -> DataFrame:
    """Which albums each user has, folded by album artist and album."""
    return browse.album_index(_songs(spark, root))


def artist_index(spark: SparkSession, root: str) -> DataFrame:
    """Each user's album artists, folded, with their greatest artist art."""
    return browse.artist_index(_songs(spark, root))


def genre_index(spark: SparkSession, root: str) -> DataFrame:
    """Each user's genres, folded, with their greatest artist art."""
    return browse.genre_index(_songs(spark, root))


def facet_index(spark: SparkSession, root: str) -> DataFrame:
    """Each user's composers, folded, with their greatest album art."""
    return browse.facet_index(_songs(spark, root), "composer")


def albums_by_facet(spark: SparkSession, root: str) -> DataFrame:
    """Albums of the example album artist, in the album index shape."""
    return browse.albums_by_facet(_songs(spark, root), "artist", ARTIST)
