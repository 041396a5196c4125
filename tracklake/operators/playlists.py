"""Playlists and their entries, rebuilt from the playlist and entry feeds.

A playlist or entry is the latest record of its (user_id, id): greatest
integer modification time, then greatest export position. Kept playlists
are live, not 'SHARED', and have a non-empty name; kept entries are live and
belong to a kept playlist of the same user. Entry order is the 20-digit
`absolute_position` text, then the entry id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.exprs import int_value
from tracklake.operators.ingest import is_deleted
from tracklake.operators.ordering import latest, number_rows, top_rows

PLAYLIST_SCHEMA = ("user_id bigint, playlist_id string, name string, type string, arturl string, token string, "
                   "recent bigint, description string, share_state string, n_entries bigint")
PLAYLIST_COLUMNS = [f.split(" ")[0] for f in PLAYLIST_SCHEMA.split(", ")]
ENTRY_SCHEMA = ("user_id bigint, playlist_id string, song_id string, entry_id string, position string, "
                "source string")


def _latest_records(feed: DataFrame) -> DataFrame:
    rows = feed.withColumn("_mod", int_value("last_modified_timestamp"))
    return latest(rows, ["user_id", "id"], ["_mod", "page", "slot"]).drop("_mod")


def latest_playlists(playlist_feed: DataFrame) -> DataFrame:
    """Latest live record per playlist, of any type."""
    return _latest_records(playlist_feed).filter(~is_deleted())


def kept_playlists(playlist_feed: DataFrame) -> DataFrame:
    """Latest live playlists that are not shared copies and have a name."""
    return latest_playlists(playlist_feed).filter(
        ~F.col("type").eqNullSafe("SHARED") & F.col("name").isNotNull() & (F.col("name") != "")
    )


def latest_entries(entry_feed: DataFrame) -> DataFrame:
    """Latest live record per entry."""
    return _latest_records(entry_feed).filter(~is_deleted())


def entries_of(entries: DataFrame, playlists: DataFrame) -> DataFrame:
    """Entries whose playlist is among `playlists` (same user)."""
    ids = playlists.select("user_id", F.col("id").alias("playlist_id"))
    return entries.join(ids, ["user_id", "playlist_id"], "left_semi")


def kept_entries(entry_feed: DataFrame, playlist_feed: DataFrame) -> DataFrame:
    """Kept entries of kept playlists, rebuilt from both feeds."""
    return entries_of(latest_entries(entry_feed), kept_playlists(playlist_feed))


def entry_order() -> list:
    """Order of entries in a playlist: position text, then entry id."""
    return [F.col("absolute_position"), F.col("entry_id")]


def playlist_covers(entries: DataFrame, songs: DataFrame) -> DataFrame:
    """Per playlist, the album art of the first entry whose song is known and has art."""
    art = songs.filter(F.col("albumart").isNotNull() & (F.col("albumart") != "")).select(
        "user_id", F.col("song_id").alias("track_id"), "albumart"
    ).dropDuplicates(["user_id", "track_id"])
    first = F.min_by("albumart", F.struct("absolute_position", F.col("id")))
    return (
        entries.join(art, ["user_id", "track_id"])
        .groupBy("user_id", "playlist_id")
        .agg(first.alias("arturl"))
    )


def playlist_table(playlists: DataFrame, entries: DataFrame, songs: DataFrame,
                   default_art: str) -> DataFrame:
    """One row per kept playlist with its cover, entry count and sharing fields."""
    counts = entries.groupBy("user_id", "playlist_id").agg(F.count(F.lit(1)).alias("n_entries"))
    covers = playlist_covers(entries, songs)
    base = playlists.select(
        "user_id", F.col("id").alias("playlist_id"), "name",
        F.lit("user").alias("type"),
        F.col("share_token").alias("token"),
        int_value("recent_timestamp").alias("recent"),
        "description", "share_state",
    )
    return (
        base.join(covers, ["user_id", "playlist_id"], "left")
        .join(counts, ["user_id", "playlist_id"], "left")
        .select(
            "user_id", "playlist_id", "name", "type",
            F.coalesce("arturl", F.lit(default_art)).alias("arturl"),
            "token", "recent", "description", "share_state",
            F.coalesce("n_entries", F.lit(0)).cast("bigint").alias("n_entries"),
        )
    )


def entry_table(entries: DataFrame) -> DataFrame:
    """The stored entries table: playlist, song, entry id and position."""
    return entries.select("user_id", "playlist_id", F.col("track_id").alias("song_id"),
                          F.col("id").alias("entry_id"),
                          F.col("absolute_position").alias("position"), "source")


def replace_playlists(current: DataFrame, rebuilt: DataFrame, users: DataFrame) -> DataFrame:
    """All rows of `users` come from `rebuilt`; every other user's rows stay as they are."""
    keep = current.join(users.select("user_id").distinct(), "user_id", "left_anti")
    return keep.unionByName(rebuilt.join(users.select("user_id").distinct(), "user_id", "left_semi"))


def list_playlists(playlists: DataFrame) -> DataFrame:
    """Each user's playlists by name, then id."""
    return number_rows(playlists, ["user_id"], [F.col("name"), F.col("playlist_id")]).select(
        "user_id", "pos", "playlist_id", "name", "token", "recent"
    )


def recent_playlists(playlists: DataFrame, n: int = 10) -> DataFrame:
    """Each user's n most recently used playlists; never-used ones last."""
    order = [F.col("recent").desc_nulls_last(), F.col("playlist_id")]
    return top_rows(playlists, ["user_id"], order, n).select(
        "user_id", "pos", "playlist_id", "name", "recent"
    )


def playlist_songs(entries: DataFrame, songs: DataFrame, playlist_id: str | None = None) -> DataFrame:
    """Songs of each playlist in entry order; repeats kept, unknown songs dropped."""
    rows = entries.select("user_id", "playlist_id", F.col("id").alias("entry_id"),
                          F.col("track_id").alias("song_id"), "absolute_position")
    if playlist_id is not None:
        rows = rows.filter(F.col("playlist_id") == playlist_id)
    known = songs.select("user_id", "song_id")
    rows = rows.join(known, ["user_id", "song_id"], "left_semi")
    return number_rows(rows, ["user_id", "playlist_id"], entry_order()).select(
        "user_id", "playlist_id", "pos", "entry_id", "song_id"
    )


def playlist_contents(playlists: DataFrame, entries: DataFrame) -> DataFrame:
    """Each kept playlist with its entries nested in order; empty playlists get []."""
    packed = F.struct(F.col("absolute_position"), F.col("id").alias("entry_id"),
                      F.col("track_id"), F.col("source"))
    nested = entries.groupBy("user_id", "playlist_id").agg(
        F.sort_array(F.collect_list(packed)).alias("_e")
    )
    out = F.transform(F.col("_e"), lambda e: F.struct(
        e["entry_id"].alias("entry_id"), e["track_id"].alias("track_id"),
        e["absolute_position"].alias("absolute_position"), e["source"].alias("source")))
    empty = F.array().cast(
        "array<struct<entry_id:string,track_id:string,absolute_position:string,source:string>>")
    return (
        playlists.select("user_id", F.col("id").alias("playlist_id"), "name")
        .join(nested, ["user_id", "playlist_id"], "left")
        .select("user_id", "playlist_id", "name",
                F.coalesce(out, empty).alias("entries"))
    )


def shared_playlist_contents(playlist_feed: DataFrame, entry_feed: DataFrame,
                             tokens: DataFrame) -> DataFrame:
    """Ordered entries of the playlists behind share tokens, across users.

    `tokens` has a `token` column. Any live playlist counts, whatever its
    type; no user, client or playlist id is shown.
    """
    wanted = tokens.select(F.col("token").alias("share_token")).distinct()
    shared = latest_playlists(playlist_feed).join(wanted, "share_token", "left_semi")
    record = ["user_id", "id", "playlist_id", "track_id", "absolute_position", "source", "deleted",
              "last_modified_timestamp", "page", "slot"]
    entries = entries_of(latest_entries(entry_feed.select(*record)), shared)
    rows = entries.join(
        shared.select("user_id", F.col("id").alias("playlist_id"), F.col("share_token").alias("token")),
        ["user_id", "playlist_id"],
    ).select("token", "playlist_id", "user_id", F.col("id").alias("entry_id"), "track_id",
             "absolute_position", "source")
    order = [F.col("playlist_id"), F.col("user_id"), F.col("absolute_position"), F.col("entry_id")]
    return number_rows(rows, ["token"], order).select(
        "token", "pos", "entry_id", "track_id", "source"
    )


def longest_increasing_run(ranks: Column) -> Column:
    """Length of a longest strictly increasing subsequence of an int array.

    Patience sorting as one `aggregate`: `tails[i]` is the smallest tail of
    an increasing run of length i + 1; each value replaces the first tail
    not below it, or extends the list. Runs on the JVM; quadratic in the
    array length, which the service's entry limit bounds.
    """
    def step(tails: Column, x: Column) -> Column:
        below = F.size(F.filter(tails, lambda y: y < x))
        return F.when(below == F.size(tails), F.concat(tails, F.array(x))).otherwise(
            F.transform(tails, lambda y, i: F.when(i == below, x).otherwise(y)))

    return F.size(F.aggregate(ranks, F.array().cast("array<int>"), step))


def playlist_moves(playlists: DataFrame, entries: DataFrame) -> DataFrame:
    """Fewest entry moves that turn each playlist's creation order into its current order.

    Creation ranks come from a window per playlist; the current order is a
    sorted list per playlist, and the longest increasing run of creation
    ranks in it is computed by an array aggregate.
    """
    from pyspark.sql import Window

    before = Window.partitionBy("user_id", "playlist_id").orderBy(
        int_value("creation_timestamp").asc_nulls_first(), F.col("id"))
    ranked = entries.select(
        "user_id", "playlist_id", F.struct("absolute_position", "id",
                                           F.row_number().over(before).alias("r")).alias("_e"))
    per_list = ranked.groupBy("user_id", "playlist_id").agg(
        F.transform(F.sort_array(F.collect_list("_e")), lambda e: e["r"]).alias("_ranks"))
    moves = per_list.select(
        "user_id", "playlist_id", F.size("_ranks").cast("bigint").alias("n_entries"),
        (F.size("_ranks") - longest_increasing_run(F.col("_ranks"))).cast("bigint").alias("n_moves"))
    return (
        playlists.select("user_id", F.col("id").alias("playlist_id"))
        .join(moves, ["user_id", "playlist_id"], "left")
        .select("user_id", "playlist_id",
                F.coalesce("n_entries", F.lit(0)).cast("bigint").alias("n_entries"),
                F.coalesce("n_moves", F.lit(0)).cast("bigint").alias("n_moves"))
    )


# Artist-seeded stations are labelled as radios.
ARTIST_SEED = 3


def live_stations(station_feed: DataFrame) -> DataFrame:
    """Station records with an id that are not deleted."""
    return station_feed.filter(F.col("id").isNotNull() & ~is_deleted())


def recents_feed(playlists: DataFrame, station_feed: DataFrame, as_of: int,
                 days: int = 40) -> DataFrame:
    """Each user's recent items: all playlists plus stations modified in the last `days`.

    Items sharing one time keep one: a station over a playlist; between
    playlists the greatest (name, id), between stations the greatest id.
    Items without a time are all kept and listed last.
    """
    horizon = as_of - days * 86400 * 1_000_000
    pl = playlists.select(
        "user_id", F.lit("playlist").alias("kind"), F.col("playlist_id").alias("item_id"),
        F.concat(F.col("name"), F.lit(" (Playlist)")).alias("label"),
        F.col("recent").alias("time"), F.lit(0).alias("_station"), F.col("name").alias("_tie"),
    )
    st = live_stations(station_feed).filter(
        int_value("last_modified_timestamp") >= F.lit(horizon)
    ).select(
        "user_id", F.lit("station").alias("kind"), F.col("id").alias("item_id"),
        F.when(F.col("seed.seed_type") == ARTIST_SEED, F.concat(F.col("name"), F.lit(" Radio")))
        .otherwise(F.col("name")).alias("label"),
        int_value("recent_timestamp").alias("time"), F.lit(1).alias("_station"),
        F.lit("").alias("_tie"),
    )
    items = pl.unionByName(st)
    winner = F.max_by(F.struct("kind", "item_id", "label"), F.struct("_station", "_tie", "item_id"))
    timed = items.filter(F.col("time").isNotNull()).groupBy("user_id", "time").agg(
        winner.alias("_w")).select("user_id", "_w.kind", "_w.item_id", "_w.label", "time")
    untimed = items.filter(F.col("time").isNull()).select("user_id", "kind", "item_id", "label", "time")
    order = [F.col("time").desc_nulls_last(), F.col("kind"), F.col("item_id")]
    return number_rows(timed.unionByName(untimed), ["user_id"], order).select(
        "user_id", "pos", "kind", "item_id", "label", "time"
    )
