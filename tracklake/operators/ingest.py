"""From raw feed records and store documents to catalog rows.

Track records arrive as change feeds: a song changes several times, some
records are tombstones, some are replayed, and some arrive late. The latest
record of a (user_id, song_id) wins by its integer modification time, then by
its export position (page, slot).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.exprs import SENTINEL, display_name, first_url, int_value
from tracklake.operators.ordering import latest

# Track type of a store track that is not in a library.
STORE_TRACK_TYPE = 7


def record_order() -> list[Column]:
    """Order of feed records: integer modification time, then export position."""
    return [int_value("last_modified_timestamp"), F.col("page"), F.col("slot")]


def track_song_id() -> Column:
    """A track record's song id: its id, else store id, else track id."""
    return F.coalesce(F.col("id"), F.col("store_id"), F.col("track_id"))


def millis_to_seconds(c: Column) -> Column:
    """Whole seconds of a millisecond count, truncated like integer division."""
    return F.when(c >= 0, F.floor(c / 1000)).otherwise(-F.floor(-c / 1000)).cast("bigint")


def normalize_tracks(records: DataFrame, default_albumart: str,
                     default_artistart: str) -> DataFrame:
    """Track feed records → catalog columns, one row per record.

    Fallbacks fire only on null: title from name; artist and album artist
    from each other; sentinel for album, composer and genre. Numbers written
    as text are read as integers, with 0 for anything else. The display name
    uses the record's own artist and title.
    """

    def num(c: str) -> Column:
        return F.coalesce(int_value(c), F.lit(0))

    def given(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    return records.select(
        "user_id",
        track_song_id().alias("song_id"),
        F.coalesce("comment", F.lit("")).alias("comment"),
        F.coalesce(int_value("rating").try_cast("int"), F.lit(0)).alias("rating"),
        num("recent_timestamp").alias("last_played"),
        given("disc_number").cast("int").alias("discnumber"),
        F.coalesce("composer", F.lit(SENTINEL)).alias("composer"),
        given("year").cast("int").alias("year"),
        F.coalesce("album", F.lit(SENTINEL)).alias("album"),
        F.coalesce("title", "name", F.lit("")).alias("title"),
        F.coalesce("album_artist", "artist", F.lit(SENTINEL)).alias("album_artist"),
        F.coalesce(int_value("track_type").try_cast("int"), F.lit(0)).alias("type"),
        given("track_number").cast("int").alias("tracknumber"),
        F.coalesce("genre", F.lit(SENTINEL)).alias("genre"),
        given("play_count").cast("bigint").alias("playcount"),
        num("creation_timestamp").alias("creation_date"),
        F.coalesce("artist", "album_artist", F.lit(SENTINEL)).alias("artist"),
        F.coalesce(millis_to_seconds(int_value("duration_millis")), F.lit(0)).alias("duration"),
        F.coalesce(first_url("album_art_ref"), F.lit(default_albumart)).alias("albumart"),
        display_name("artist", "title").alias("display_name"),
        F.coalesce(first_url("artist_art_ref"), F.lit(default_artistart)).alias("artistart"),
        F.col("primary_video.id").alias("videoid"),
    )


def latest_tracks(records: DataFrame) -> DataFrame:
    """The latest record per (user_id, song_id); records without any id are dropped."""
    keyed = records.withColumn("_song_id", track_song_id()).filter(F.col("_song_id").isNotNull())
    keyed = keyed.withColumn("_mod", int_value("last_modified_timestamp"))
    best = latest(keyed, ["user_id", "_song_id"], ["_mod", "page", "slot"])
    return best.drop("_song_id", "_mod")


def is_deleted() -> Column:
    """The record's tombstone flag, with null meaning not deleted."""
    return F.coalesce(F.col("deleted"), F.lit(False))


def library_snapshot(records: DataFrame, default_albumart: str,
                     default_artistart: str) -> DataFrame:
    """Full refresh: one catalog row per live song, the latest record winning."""
    live = latest_tracks(records).filter(~is_deleted())
    return normalize_tracks(live, default_albumart, default_artistart)


def extract_artists(records: DataFrame) -> DataFrame:
    """Artist art cache: first artist id → first artist art url of its latest record.

    Only records with a non-empty artist id list and a non-empty art list count.
    """
    rows = records.filter(
        (F.size("artist_id") > 0) & (F.size("artist_art_ref") > 0)
    ).select(
        F.get("artist_id", 0).alias("artist_id"),
        first_url("artist_art_ref").alias("artistart"),
        int_value("last_modified_timestamp").alias("_mod"), "page", "slot",
    ).filter(F.col("artist_id").isNotNull())
    return latest(rows, ["artist_id"], ["_mod", "page", "slot"]).select("artist_id", "artistart")


def store_songs(store: DataFrame, default_albumart: str, default_artistart: str,
                extra: list[str] | None = None) -> DataFrame:
    """Store track documents → catalog rows of type 7, shared by all users (no user_id).

    `extra` names store columns to carry along after the catalog columns.
    """
    return store.select(
        F.when(F.col("store_id") == "", F.col("nid")).otherwise(F.col("store_id")).alias("song_id"),
        F.lit("").alias("comment"),
        F.lit(0).cast("int").alias("rating"),
        F.lit(0).cast("bigint").alias("last_played"),
        F.col("disc_number").alias("discnumber"),
        F.coalesce("composer", F.lit(SENTINEL)).alias("composer"),
        F.coalesce("year", F.lit(0)).cast("int").alias("year"),
        "album", "title",
        F.coalesce("album_artist", "artist").alias("album_artist"),
        F.lit(STORE_TRACK_TYPE).cast("int").alias("type"),
        F.col("track_number").alias("tracknumber"),
        F.coalesce("genre", F.lit("")).alias("genre"),
        F.lit(0).cast("bigint").alias("playcount"),
        F.lit(0).cast("bigint").alias("creation_date"),
        "artist",
        F.coalesce(millis_to_seconds(int_value("duration_millis")), F.lit(0)).alias("duration"),
        F.coalesce(first_url("album_art_ref"), F.lit(default_albumart)).alias("albumart"),
        F.concat(F.col("artist"), F.lit(" - "), F.col("title")).alias("display_name"),
        F.coalesce(first_url("artist_art_ref"), F.lit(default_artistart)).alias("artistart"),
        F.coalesce(F.col("primary_video.id"), F.lit("")).alias("videoid"),
        *(extra or []),
    )


def embedded_tracks(entries: DataFrame, default_albumart: str,
                    default_artistart: str) -> DataFrame:
    """Store tracks carried inside playlist entries, as catalog rows of type 7 per user."""
    rows = entries.filter(F.col("track").isNotNull()).select(
        "user_id",
        F.lit(None).cast("string").alias("id"),
        F.coalesce("track.store_id", "track_id").alias("store_id"),
        F.lit(None).cast("string").alias("track_id"),
        "track.title", F.lit(None).cast("string").alias("name"),
        "track.artist", "track.album", "track.album_artist",
        F.lit(None).cast("string").alias("composer"),
        "track.genre", F.lit(None).cast("string").alias("comment"),
        "track.track_number", "track.disc_number", "track.year",
        F.lit(None).cast("int").alias("play_count"),
        F.lit(None).cast("string").alias("rating"),
        F.lit(str(STORE_TRACK_TYPE)).alias("track_type"),
        "track.duration_millis",
        F.lit(None).cast("string").alias("creation_timestamp"),
        F.lit(None).cast("string").alias("recent_timestamp"),
        "track.artist_id", "track.album_art_ref",
        F.lit(None).cast("array<struct<url:string>>").alias("artist_art_ref"),
        F.lit(None).cast("struct<id:string>").alias("primary_video"),
    )
    return normalize_tracks(rows, default_albumart, default_artistart)


def changes_since(records: DataFrame, since: int | None) -> DataFrame:
    """Records modified at or after `since` (epoch µs), tombstones included; None means all."""
    rows = records.withColumn("modified", int_value("last_modified_timestamp"))
    if since is not None:
        rows = rows.filter(F.col("modified") >= F.lit(since))
    return rows.select("user_id", "page", "slot", "id", "store_id", "modified", "deleted")


def live_records(records: DataFrame, include_deleted: bool = False) -> DataFrame:
    """Drop tombstones unless asked to keep them."""
    return records if include_deleted else records.filter(~is_deleted())


_INT_FIELDS = ["rating", "track_type", "duration_millis", "creation_timestamp", "recent_timestamp"]


def track_problems() -> Column:
    """Every field problem of a track record, as a list of (field, problem, value); empty for a clean one.

    Tombstones are checked for an id and a modification time only. Problems
    are 'missing', 'blank', 'mistyped' and 'out_of_range'; `value` is the raw
    text, null when missing.
    """

    def problem(cond: Column, field: str, kind: str, value: Column | None) -> Column:
        v = value.cast("string") if value is not None else F.lit(None).cast("string")
        return F.when(cond, F.struct(F.lit(field).alias("field"), F.lit(kind).alias("problem"),
                                     v.alias("value")))

    def blank(c: str) -> Column:
        return F.col(c).isNotNull() & F.col(c).rlike(r"^\s*$")

    deleted = is_deleted()
    checks = [
        problem(F.col("id").isNull() & F.col("store_id").isNull() & F.col("track_id").isNull(),
                "id", "missing", None),
        problem(int_value("last_modified_timestamp").isNull(), "last_modified_timestamp",
                "mistyped", F.col("last_modified_timestamp")),
        problem(~deleted & F.col("title").isNull() & F.col("name").isNull(), "title", "missing", None),
        problem(~deleted & F.col("artist").isNull(), "artist", "missing", None),
        problem(~deleted & F.col("album").isNull(), "album", "missing", None),
    ]
    for c in ["title", "artist", "album"]:
        checks.append(problem(~deleted & blank(c), c, "blank", F.col(c)))
    for c in _INT_FIELDS:
        checks.append(problem(~deleted & F.col(c).isNotNull() & int_value(c).isNull(),
                              c, "mistyped", F.col(c)))
    rating, ttype = int_value("rating"), int_value("track_type")
    checks.append(problem(~deleted & ((rating < 0) | (rating > 5)), "rating", "out_of_range",
                          F.col("rating")))
    checks.append(problem(~deleted & ~ttype.isin(6, 7, 8), "track_type", "out_of_range",
                          F.col("track_type")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def validate_tracks(records: DataFrame) -> DataFrame:
    """One row for each problem of each record, at its place in the feed."""
    return records.select("user_id", "page", "slot", F.explode(track_problems()).alias("p")).select(
        "user_id", "page", "slot", "p.field", "p.problem", "p.value")
