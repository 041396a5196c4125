"""Browsing the song catalog: the library view, drill-downs, auto playlists and indexes.

Every function takes the catalog (`song_catalog` shape, key user_id, song_id)
and answers for all users at once. Ordered lists carry `pos` from 1 per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.exprs import SENTINEL, fold, hash_order
from tracklake.operators.maintenance import ADDED_FROM_STORE_TYPE
from tracklake.operators.ordering import number_rows, top_rows

# Store tracks that are not in the user's library.
STORE_ONLY_TYPE = 7
# Uploaded, free or purchased songs.
FREE_PURCHASED_TYPE = 6


def library_songs(songs: DataFrame) -> DataFrame:
    """Every catalog song except store tracks outside the library (type 7)."""
    return songs.filter(F.col("type") != STORE_ONLY_TYPE)


def _listed(rows: DataFrame, order: list, cols: list[str]) -> DataFrame:
    return number_rows(rows, ["user_id"], order).select("user_id", "pos", *cols)


def songs_by_album(songs: DataFrame, album: str, album_artist: str | None = None) -> DataFrame:
    """Library songs of one album in disc and track order.

    A non-empty album_artist narrows the match to that album artist.
    """
    rows = library_songs(songs).filter(F.col("album") == F.lit(album))
    if album_artist:
        rows = rows.filter(F.col("album_artist") == F.lit(album_artist))
    order = ["discnumber", "tracknumber", F.col("display_name").asc_nulls_first(), "song_id"]
    return _listed(rows, order, ["song_id"])


def songs_by_artist(songs: DataFrame, name: str) -> DataFrame:
    """Library songs whose track artist or album artist is `name`."""
    rows = library_songs(songs).filter(
        (F.col("artist") == F.lit(name)) | (F.col("album_artist") == F.lit(name))
    )
    order = [F.col("album").asc_nulls_first(), "discnumber", "tracknumber",
             F.col("display_name").asc_nulls_first(), "song_id"]
    return _listed(rows, order, ["song_id"])


def _songs_by_value(songs: DataFrame, column: str, name: str) -> DataFrame:
    rows = library_songs(songs).filter(F.col(column) == F.lit(name))
    order = [F.col("album").asc_nulls_first(), "discnumber", "tracknumber",
             F.col("title").asc_nulls_first(), "song_id"]
    return _listed(rows, order, ["song_id"])


def songs_by_genre(songs: DataFrame, name: str) -> DataFrame:
    """Library songs of one genre, by album, disc, track and title."""
    return _songs_by_value(songs, "genre", name)


def songs_by_composer(songs: DataFrame, name: str) -> DataFrame:
    """Library songs of one composer, by album, disc, track and title."""
    return _songs_by_value(songs, "composer", name)


def _by_display_name() -> list:
    return [F.col("display_name").asc_nulls_first(), "song_id"]


def thumbs_up(songs: DataFrame, store_only: bool = False) -> DataFrame:
    """Songs rated above 3, by display name.

    Store tracks are included; with `store_only`, only they are listed, whether
    or not they were added to the library.
    """
    rows = songs.filter(F.col("rating") > 3)
    if store_only:
        rows = rows.filter(F.col("type").isin(STORE_ONLY_TYPE, ADDED_FROM_STORE_TYPE))
    return _listed(rows, _by_display_name(), ["song_id"])


def free_purchased(songs: DataFrame) -> DataFrame:
    """Free and purchased songs (type 6), newest first, no limit."""
    rows = songs.filter(F.col("type") == FREE_PURCHASED_TYPE)
    return _listed(rows, [F.col("creation_date").desc(), "song_id"], ["song_id"])


def video_songs(songs: DataFrame) -> DataFrame:
    """Songs that have a video id ('' counts), by display name."""
    rows = songs.filter(F.col("videoid").isNotNull())
    return _listed(rows, _by_display_name(), ["song_id", "videoid"])


def all_songs(songs: DataFrame, ignore_the: bool = False) -> DataFrame:
    """Every song by display name; optionally sorted as if a leading 'The ' were absent."""
    key = F.col("display_name")
    if ignore_the:
        key = F.regexp_replace(key, "^The ", "")
    rows = songs.withColumn("_key", key)
    return _listed(rows, [F.col("_key").asc_nulls_first(), "song_id"], ["song_id", "display_name"])


def last_added(songs: DataFrame, n: int = 500) -> DataFrame:
    """The n newest songs per user."""
    order = [F.col("creation_date").desc(), F.col("song_id")]
    return top_rows(songs, ["user_id"], order, n).select("user_id", "pos", "song_id", "creation_date")


def most_played(songs: DataFrame, n: int = 500) -> DataFrame:
    """The n most played songs per user; unplayed songs fill short lists."""
    order = [F.col("playcount").desc(), F.col("song_id")]
    return top_rows(songs, ["user_id"], order, n).select("user_id", "pos", "song_id", "playcount")


def feel_lucky(songs: DataFrame, seed: int, n: int = 500) -> DataFrame:
    """n songs per user drawn without replacement in a seeded hash order."""
    rows = songs.withColumn("_r", hash_order(F.lit(seed), "user_id", "song_id"))
    return top_rows(rows, ["user_id"], [F.col("_r"), F.col("song_id")], n).select(
        "user_id", "pos", "song_id"
    )


def shuffled_albums(songs: DataFrame, seed: int) -> DataFrame:
    """All songs, albums in seeded random order, each album whole in disc and track order.

    An album is an exact (album, album_artist) pair; one sort over (album key,
    disc, track) keeps albums contiguous without a self-join.
    """
    rows = songs.filter(F.col("album").isNotNull() & F.col("album_artist").isNotNull())
    rows = rows.withColumn("_r", hash_order(F.lit(seed), "user_id", "album", "album_artist"))
    order = ["_r", "album", "album_artist", "discnumber", "tracknumber", "song_id"]
    return _listed(rows, order, ["song_id", "album", "album_artist"])


def _album_groups(rows: DataFrame) -> DataFrame:
    """Albums per user, grouped by folded (album artist, album).

    Album artist, album, year and artist art come together from the group's
    newest song (greatest creation_date, then song_id).
    """
    newest = F.max_by(
        F.struct("album_artist", "album", "year", "artistart"),
        F.struct("creation_date", "song_id"),
    )
    return (
        rows.groupBy("user_id", fold("album_artist").alias("_aa"), fold("album").alias("_al"))
        .agg(newest.alias("_n"), F.max("albumart").alias("arturl"),
             F.max("creation_date").alias("date"))
        .select("user_id", "_n.album_artist", "_n.album", "_n.year", "_n.artistart",
                "arturl", "date")
    )


def album_index(songs: DataFrame) -> DataFrame:
    """Which albums each user has: one row per folded (album artist, album).

    Sentinel albums and albums shorter than two characters are left out.
    """
    rows = library_songs(songs).filter(
        (F.col("album") != F.lit(SENTINEL)) & (F.length("album") >= 2)
    )
    return _album_groups(rows)


def _value_index(rows: DataFrame, column: str, art: str) -> DataFrame:
    """Distinct folded values of `column` with the greatest `art`.

    The shown value comes from the group's row with the greatest (art, song_id).
    """
    shown = F.max_by(F.col(column), F.struct(art, "song_id"))
    return (
        rows.groupBy("user_id", fold(column).alias("_k"))
        .agg(shown.alias("criteria"), F.max(art).alias("arturl"))
        .select("user_id", "criteria", "arturl")
    )


def artist_index(songs: DataFrame) -> DataFrame:
    """Album artists per user, folded, with the greatest artist art; the sentinel stays."""
    rows = library_songs(songs).filter(F.length("album_artist") >= 2)
    return _value_index(rows, "album_artist", "artistart")


def genre_index(songs: DataFrame) -> DataFrame:
    """Genres per user, folded, with the greatest artist art; the sentinel stays."""
    rows = library_songs(songs).filter(F.length("genre") >= 2)
    return _value_index(rows, "genre", "artistart")


# String columns of the catalog that facet_index may group on.
FACET_COLUMNS = ("comment", "composer", "album", "title", "artist", "display_name",
                 "albumart", "artistart", "videoid", "song_id")


def facet_index(songs: DataFrame, column: str = "composer") -> DataFrame:
    """Distinct folded values of another string column, with the greatest album art."""
    if column not in FACET_COLUMNS:
        raise ValueError(f"facet_index cannot group on {column!r}")
    return _value_index(library_songs(songs), column, "albumart")


def albums_by_facet(songs: DataFrame, column: str, name: str) -> DataFrame:
    """Albums of one artist, genre or other facet value, in the album index shape.

    For 'artist' the album artist is compared; for 'genre' sentinel albums are
    also dropped, but songs without an album stay; no facet has a length filter.
    """
    compared = "album_artist" if column == "artist" else column
    if compared not in FACET_COLUMNS + ("album_artist", "genre"):
        raise ValueError(f"albums_by_facet cannot filter on {column!r}")
    rows = library_songs(songs).filter(F.col(compared) == F.lit(name))
    if column == "genre":
        rows = rows.filter(~F.col("album").eqNullSafe(F.lit(SENTINEL)))
    return _album_groups(rows)
