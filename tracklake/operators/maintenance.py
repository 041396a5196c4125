"""Table maintenance: applying feeds, plays and acknowledged mutations to state.

Each function takes current tables and a DataFrame of changes and returns
the new table; nothing is updated in place. Mutations apply in the order
they were sent: sent_ts, then batch_id, then seq.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.exprs import hash_order, int_value
from tracklake.functions.schemas import SONG_COLUMNS
from tracklake.operators.ingest import is_deleted, latest_tracks, normalize_tracks, store_songs
from tracklake.operators.ordering import number_rows
from tracklake.sources.mutations import ORDER, acknowledged, field

# The service keeps at most this many entries in one playlist.
PLAYLIST_LIMIT = 1000
# Track type of a store track copied into a library.
ADDED_FROM_STORE_TYPE = 8


def mutation_order() -> Column:
    """The order mutations apply in: sent time, batch, sequence."""
    return F.struct(*[F.col(c) for c in ORDER])


def upsert_rows(current: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Replace whole rows by key: rows of `rows` win, other current rows stay."""
    return current.join(rows.select(*keys), keys, "left_anti").unionByName(
        rows.select(*current.columns))


def upsert_artists(artists: DataFrame, records: DataFrame) -> DataFrame:
    """Artist art cache after a batch of track records: an artist's latest record replaces its art."""
    from tracklake.operators.ingest import extract_artists

    return upsert_rows(artists, extract_artists(records), ["artist_id"])


def upsert_songs(songs: DataFrame, records: DataFrame, default_albumart: str,
                 default_artistart: str, apply_deletes: bool = False) -> DataFrame:
    """Apply track records to the catalog by whole-row replacement, latest record winning.

    Fields absent from a record take their defaults. Without apply_deletes a
    tombstone replaces the row like any record; with it, the song is removed.
    Applying the same records twice gives the same table.
    """
    newest = latest_tracks(records)
    if apply_deletes:
        gone = normalize_tracks(newest.filter(is_deleted()), default_albumart, default_artistart)
        newest = newest.filter(~is_deleted())
    rows = normalize_tracks(newest, default_albumart, default_artistart)
    out = upsert_rows(songs, rows, ["user_id", "song_id"])
    if apply_deletes:
        out = out.join(gone.select("user_id", "song_id"), ["user_id", "song_id"], "left_anti")
    return out.select(*SONG_COLUMNS)


def unique_events(plays: DataFrame) -> DataFrame:
    """Redelivered play events are exact copies: one row per event_id."""
    return plays.dropDuplicates(["event_id"])


def play_totals(plays: DataFrame) -> DataFrame:
    """Per (user, song): summed plays and the latest event time in epoch µs."""
    return unique_events(plays).groupBy("user_id", "song_id").agg(
        F.sum("plays").cast("bigint").alias("_plays"),
        F.max(F.unix_micros("event_ts")).alias("_last"),
    )


def apply_plays(songs: DataFrame, plays: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """Add play counts and move last played to the latest event; unknown songs are ignored.

    `applied` holds event ids already counted; those events are skipped, so
    replaying a batch counts nothing twice.
    """
    events = plays if applied is None else plays.join(applied.select("event_id"), "event_id",
                                                       "left_anti")
    totals = play_totals(events)
    return songs.join(totals, ["user_id", "song_id"], "left").select(
        *[c for c in SONG_COLUMNS if c not in ("playcount", "last_played")],
        (F.col("playcount") + F.coalesce("_plays", F.lit(0))).alias("playcount"),
        F.greatest("last_played", F.coalesce("_last", F.col("last_played"))).alias("last_played"),
    ).select(*SONG_COLUMNS)


def apply_ratings(songs: DataFrame, mutations: DataFrame) -> DataFrame:
    """Set ratings from acknowledged rating updates; the last valid one per song wins."""
    rating = int_value(field("rating"))
    updates = (
        acknowledged(mutations, "track", "update")
        .select("user_id", field("id").alias("song_id"), rating.alias("_r"), *ORDER)
        .filter(F.col("song_id").isNotNull() & F.col("_r").between(0, 5))
        .groupBy("user_id", "song_id")
        .agg(F.max_by("_r", mutation_order()).cast("int").alias("_r"))
    )
    return songs.join(updates, ["user_id", "song_id"], "left").withColumn(
        "rating", F.coalesce("_r", "rating")).select(*SONG_COLUMNS)


def add_store_tracks(mutations: DataFrame, store: DataFrame, default_albumart: str,
                     default_artistart: str) -> DataFrame:
    """New type-8 library songs copied from store tracks by acknowledged track creates.

    `added_at` is the place of the create in the order of all mutations.
    """
    adds = acknowledged(mutations, "track", "create").select(
        "user_id", F.col("response_id").alias("_new_id"), field("storeId").alias("store_id"),
        F.unix_micros("sent_ts").alias("_created"), mutation_order().alias("added_at"),
    ).filter(F.col("_new_id").isNotNull())
    rows = store_songs(store, default_albumart, default_artistart, extra=["store_id"])
    return _added(adds.join(rows, "store_id")).select(*SONG_COLUMNS, "store_id", "added_at")


def _added(rows: DataFrame) -> DataFrame:
    """Store songs as new library songs, with the id `_new_id`, added at `_created`."""
    given = {"song_id": F.col("_new_id"), "type": F.lit(ADDED_FROM_STORE_TYPE), "creation_date": F.col("_created")}
    return rows.withColumns(given)


def add_store_albums(mutations: DataFrame, store: DataFrame, default_albumart: str,
                     default_artistart: str) -> DataFrame:
    """New type-8 library songs: every track of the store albums that users add.

    An acknowledged track create asks for the whole album of its store track;
    a user's requests for one album count once, from the first. New song ids
    follow from user, album and track, so a repeated run gives the same songs.
    """
    albums = store.select("store_id", "album_id")
    asked = acknowledged(mutations, "track", "create").select(
        "user_id", field("storeId").alias("store_id"), F.unix_micros("sent_ts").alias("_created"))
    requests = asked.join(albums, "store_id").groupBy("user_id", "album_id").agg(F.min("_created").alias("_created"))
    rows = store_songs(store, default_albumart, default_artistart, extra=["store_id", "album_id"])
    new_id = hash_order("user_id", "album_id", "store_id")
    return _added(requests.join(rows, "album_id").withColumn("_new_id", new_id)).select(*SONG_COLUMNS, "store_id", "album_id")


def delete_songs(songs: DataFrame, mutations: DataFrame) -> DataFrame:
    """Remove songs named by acknowledged track deletes."""
    gone = acknowledged(mutations, "track", "delete").select(
        "user_id", field("id").alias("song_id")).filter(F.col("song_id").isNotNull())
    return songs.join(gone, ["user_id", "song_id"], "left_anti")


def create_playlists(playlists: DataFrame, mutations: DataFrame) -> DataFrame:
    """Add empty playlists from acknowledged creates; private unless a share state is given."""
    new = (
        acknowledged(mutations, "playlist", "create")
        .filter(F.col("response_id").isNotNull())
        .select("user_id", F.col("response_id").alias("playlist_id"),
                field("name").alias("name"), field("description").alias("description"),
                F.coalesce(field("shareState"), F.lit("PRIVATE")).alias("share_state"), *ORDER)
    )
    first = F.min_by(F.struct("name", "description", "share_state"), mutation_order())
    new = new.groupBy("user_id", "playlist_id").agg(first.alias("_p")).select(
        "user_id", "playlist_id", "_p.name", "_p.description", "_p.share_state",
        F.lit(0).cast("bigint").alias("n_entries"))
    cols = ["user_id", "playlist_id", "name", "description", "share_state", "n_entries"]
    new = new.join(playlists.select("playlist_id"), "playlist_id", "left_anti").select(*cols)
    return playlists.select(*cols).unionByName(new)


def playlist_edits(playlists: DataFrame, mutations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(acknowledged edits of known playlists, rejected all-null edits with batch_id and seq)."""
    edits = acknowledged(mutations, "playlist", "update").select(
        "user_id", field("id").alias("playlist_id"), field("name").alias("name"),
        field("description").alias("description"), field("shareState").alias("share_state"),
        *ORDER,
    ).join(playlists.select("user_id", "playlist_id"), ["user_id", "playlist_id"], "left_semi")
    empty = F.col("name").isNull() & F.col("description").isNull() & F.col("share_state").isNull()
    return edits.filter(~empty), edits.filter(empty).select(
        "batch_id", "seq", "user_id", "playlist_id")


def edit_playlists(playlists: DataFrame, mutations: DataFrame) -> DataFrame:
    """Patch name, description or sharing: each field takes its last non-null edit."""
    edits, _ = playlist_edits(playlists, mutations)

    def last(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), mutation_order())).alias(f"_{c}")

    patch = edits.groupBy("user_id", "playlist_id").agg(
        last("name"), last("description"), last("share_state"))
    return playlists.join(patch, ["user_id", "playlist_id"], "left").select(
        "user_id", "playlist_id",
        *[F.coalesce(f"_{c}", c).alias(c) for c in ("name", "description", "share_state")],
    )


def deleted_playlist_ids(mutations: DataFrame) -> DataFrame:
    """(user_id, playlist_id) named by acknowledged playlist deletes."""
    return acknowledged(mutations, "playlist", "delete").select(
        "user_id", field("id").alias("playlist_id")).filter(F.col("playlist_id").isNotNull())


def delete_playlists(playlists: DataFrame, entries: DataFrame,
                     mutations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(remaining playlists with their remaining entry counts, remaining entries)."""
    gone = deleted_playlist_ids(mutations)
    kept_entries = entries.join(gone, ["user_id", "playlist_id"], "left_anti")
    counts = kept_entries.groupBy("user_id", "playlist_id").agg(
        F.count(F.lit(1)).alias("_n"))
    kept = (
        playlists.join(gone, ["user_id", "playlist_id"], "left_anti")
        .join(counts, ["user_id", "playlist_id"], "left")
        .select("user_id", "playlist_id", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_entries"))
    )
    return kept, kept_entries


def entry_source(track: Column) -> Column:
    """Source of a new entry: '2' for a store track ('T…'), else '1'."""
    return F.when(track.startswith("T"), F.lit("2")).otherwise(F.lit("1"))


def append_entries(playlists: DataFrame, entries: DataFrame, mutations: DataFrame,
                   limit: int = PLAYLIST_LIMIT) -> DataFrame:
    """Playlists after appending acknowledged entry creates in the order they were sent.

    `entries` has user_id, playlist_id, entry_id, track_id, absolute_position
    and source. New entries take the response id and source '2' for store
    ids ('T…'), else '1'; appends that would pass `limit` entries are dropped.
    """
    track = field("trackId")
    new = (
        acknowledged(mutations, "entry", "create")
        .select("user_id", field("playlistId").alias("playlist_id"),
                F.col("response_id").alias("entry_id"), track.alias("track_id"),
                entry_source(track).alias("source"),
                *ORDER)
        .filter(F.col("entry_id").isNotNull() & F.col("track_id").isNotNull())
        .join(playlists.select("user_id", "playlist_id"), ["user_id", "playlist_id"], "left_semi")
    )
    old = number_rows(entries, ["user_id", "playlist_id"],
                      [F.col("absolute_position"), F.col("entry_id")])
    sizes = entries.groupBy("user_id", "playlist_id").agg(F.count(F.lit(1)).alias("_size"))
    added = (
        number_rows(new, ["user_id", "playlist_id"], [F.col(c) for c in ORDER] + [F.col("entry_id")])
        .join(sizes, ["user_id", "playlist_id"], "left")
        .withColumn("pos", (F.col("pos") + F.coalesce("_size", F.lit(0))).cast("int"))
        .filter(F.col("pos") <= limit)
    )
    cols = ["user_id", "playlist_id", "pos", "entry_id", "track_id", "source"]
    return old.select(*cols).unionByName(added.select(*cols))


def remove_entries(entries: DataFrame, mutations: DataFrame) -> DataFrame:
    """Entries after acknowledged entry deletes; other entries of the same song stay."""
    gone = acknowledged(mutations, "entry", "delete").select(
        "user_id", field("id").alias("entry_id")).filter(F.col("entry_id").isNotNull())
    left = entries.join(gone, ["user_id", "entry_id"], "left_anti")
    return number_rows(left, ["user_id", "playlist_id"],
                       [F.col("absolute_position"), F.col("entry_id")]).select(
        "user_id", "playlist_id", "pos", "entry_id", "track_id")


def remove_songs(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Entries after taking songs out of playlists: each request removes the song's first entry that is left.

    `requests` has user_id, playlist_id and track_id, one row per request, so
    k requests for a song remove its first k entries.
    """
    song = ["user_id", "playlist_id", "track_id"]
    order = ["absolute_position", "entry_id"]
    asked = requests.groupBy(*song).agg(F.count("*").alias("_asked"))
    nth = F.row_number().over(Window.partitionBy(*song).orderBy(*order))
    left = entries.withColumn("_nth", nth).join(asked, song, "left").filter(
        F.col("_nth") > F.coalesce("_asked", F.lit(0)))
    pos = F.row_number().over(Window.partitionBy("user_id", "playlist_id").orderBy(*order))
    return left.select("user_id", "playlist_id", pos.alias("pos"), "entry_id", "track_id")


_MOVED_SCHEMA = "user_id bigint, playlist_id string, pos int, entry_id string, track_id string"


def move_entry(ids: list[str], held: dict, entry: str, preceding: str | None,
               following: str | None) -> None:
    """Move an entry behind `preceding`, or else before `following`, if both entries are in the list."""
    anchor, after = (preceding, True) if preceding is not None else (following, False)
    if anchor is None or anchor == entry or entry not in held or anchor not in held:
        return
    ids.remove(entry)
    ids.insert(ids.index(anchor) + after, entry)


def _apply_moves(key, entries: pd.DataFrame, moves: pd.DataFrame) -> pd.DataFrame:
    """Apply one playlist's moves in order to its entry list."""
    order = entries.sort_values(["absolute_position", "entry_id"])
    ids = list(order["entry_id"])
    tracks = dict(zip(order["entry_id"], order["track_id"]))
    for m in moves.sort_values(["sent_ts", "batch_id", "seq"]).itertuples(index=False):
        move_entry(ids, tracks, m.entry_id, m.preceding, m.following)
    user, playlist = key
    return pd.DataFrame({
        "user_id": [user] * len(ids), "playlist_id": [playlist] * len(ids),
        "pos": list(range(1, len(ids) + 1)), "entry_id": ids,
        "track_id": [tracks[i] for i in ids],
    })


def reorder_entries(entries: DataFrame, mutations: DataFrame) -> DataFrame:
    """Entries after acknowledged moves, applied one after another per playlist.

    Moves do not commute, so a playlist's moves run in order in one pandas
    group, co-grouped with that playlist's entries; playlists without moves
    are numbered by Spark directly. A move is skipped when it names no
    anchor, an unknown entry or anchor, itself, or an entry of another
    playlist or user.
    """
    pd_null = F.col("preceding").isNull() & F.col("following").isNull()
    moves = (
        acknowledged(mutations, "entry", "update")
        .select("user_id", field("id").alias("entry_id"),
                field("precedingEntryId").alias("preceding"),
                field("followingEntryId").alias("following"), *ORDER)
        .filter(F.col("entry_id").isNotNull() & ~pd_null)
        .join(entries.select(*[F.col(c).alias(c) for c in ("user_id", "entry_id", "playlist_id")]),
              ["user_id", "entry_id"])
    )
    moved = moves.select("user_id", "playlist_id").distinct()
    cols = ["user_id", "playlist_id", "entry_id", "track_id", "absolute_position"]
    touched = entries.select(*cols).join(moved, ["user_id", "playlist_id"], "left_semi")
    still = entries.select(*cols).join(moved, ["user_id", "playlist_id"], "left_anti")
    reordered = (
        touched.groupBy("user_id", "playlist_id")
        .cogroup(moves.select("user_id", "playlist_id", "entry_id", "preceding", "following",
                              *ORDER).groupBy("user_id", "playlist_id"))
        .applyInPandas(_apply_moves, _MOVED_SCHEMA)
    )
    plain = number_rows(still, ["user_id", "playlist_id"],
                        [F.col("absolute_position"), F.col("entry_id")]).select(
        "user_id", "playlist_id", "pos", "entry_id", "track_id")
    return plain.unionByName(reordered)


# Seed fields of a station and the seed type each one sets.
SEED_FIELDS = [
    ("trackLockerId", "track_locker_id", 1),
    ("trackId", "track_id", 2),
    ("artistId", "artist_id", 3),
    ("albumId", "album_id", 4),
    ("genreId", "genre_id", 5),
    ("playlistShareToken", "playlist_share_token", 8),
    ("curatedStationId", "curated_station_id", 9),
]


def station_seed_id() -> Column:
    """The seed id of a stored station: the seed field its seed type names."""
    out = F.lit(None).cast("string")
    for _, stored, code in SEED_FIELDS:
        out = F.when(F.col("seed.seed_type") == code, F.col(f"seed.{stored}")).otherwise(out)
    return out


def existing_stations(station_feed: DataFrame) -> DataFrame:
    """Live stations with their seed type and seed id."""
    return station_feed.filter(F.col("id").isNotNull() & ~is_deleted()).select(
        "user_id", F.col("id").alias("station_id"), F.col("seed.seed_type").alias("seed_type"),
        station_seed_id().alias("seed_id"), "name")


def station_requests(mutations: DataFrame) -> DataFrame:
    """Acknowledged create-or-get requests with exactly one seed field, which sets the seed type."""
    present = [field(f"seed.{j}").isNotNull().cast("int") for j, _, _ in SEED_FIELDS]
    seed_type = F.lit(None).cast("int")
    seed_id = F.lit(None).cast("string")
    for j, _, code in SEED_FIELDS:
        seed_type = F.when(field(f"seed.{j}").isNotNull(), F.lit(code)).otherwise(seed_type)
        seed_id = F.coalesce(field(f"seed.{j}"), seed_id)
    return (
        acknowledged(mutations, "station", "createOrGet")
        .filter(F.col("response_id").isNotNull())
        .filter(sum(present[1:], present[0]) == 1)
        .select("user_id", F.col("response_id").alias("station_id"), seed_type.alias("seed_type"),
                seed_id.alias("seed_id"), field("name").alias("name"), *ORDER)
    )


def create_stations(station_feed: DataFrame, mutations: DataFrame) -> DataFrame:
    """Create-or-get stations from acknowledged requests.

    A user's first request for a seed it has no station for creates one;
    later requests for that seed get it.
    """
    asks = station_requests(mutations)
    first = F.min_by(F.struct("station_id", "name"), mutation_order())
    firsts = asks.groupBy("user_id", "seed_type", "seed_id").agg(first.alias("_s")).select(
        "user_id", "_s.station_id", "seed_type", "seed_id", "_s.name")
    have = existing_stations(station_feed)
    new = firsts.join(have.select("user_id", "seed_type", "seed_id"),
                      ["user_id", "seed_type", "seed_id"], "left_anti")
    return have.withColumn("created", F.lit(False)).unionByName(
        new.withColumn("created", F.lit(True)))


def delete_stations(station_feed: DataFrame, mutations: DataFrame) -> DataFrame:
    """Live stations after acknowledged station deletes."""
    gone = acknowledged(mutations, "station", "delete").select(
        "user_id", field("id").alias("station_id")).filter(F.col("station_id").isNotNull())
    return existing_stations(station_feed).join(gone, ["user_id", "station_id"], "left_anti").select(
        "user_id", "station_id", "name")


def set_subscriptions(prefs: DataFrame) -> DataFrame:
    """Final subscription state per (user, series) from subscribe, edit and unsubscribe changes.

    Folding the changes in order equals two 'last change wins' aggregates:
    subscribed follows the last subscribe or unsubscribe; notify follows the
    last unsubscribe or the last subscribe or edit that sets it. Both start
    false.
    """
    order = F.struct("changed_ts", "change_id")
    act = F.col("action")
    notify = F.col("notify_on_new_episode")
    sub_change = act.isin("subscribe", "unsubscribe")
    notify_change = (act == "unsubscribe") | (act.isin("subscribe", "edit") & notify.isNotNull())
    notify_value = F.when(act == "unsubscribe", F.lit(False)).otherwise(notify)
    return prefs.groupBy("user_id", "series_id").agg(
        F.coalesce(F.max_by(act == "subscribe", F.when(sub_change, order)),
                   F.lit(False)).alias("subscribed"),
        F.coalesce(F.max_by(notify_value, F.when(notify_change, order)),
                   F.lit(False)).alias("notify_on_new_episode"),
    )


def mutation_audit(mutations: DataFrame) -> DataFrame:
    """Per batch: counts by outcome and whether the whole batch succeeded."""
    code = F.col("response_code")
    return mutations.groupBy("batch_id").agg(
        F.min("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("n_mutations"),
        F.count_if(code.eqNullSafe("OK")).alias("n_ok"),
        F.count_if(code.eqNullSafe("CONFLICT")).alias("n_conflict"),
        F.count_if(~code.isin("OK", "CONFLICT") | code.isNull()).alias("n_failed"),
        F.bool_and(F.col("batch_error").isNull() & code.isin("OK", "CONFLICT")
                   & code.isNotNull()).alias("success"),
    )


def play_reports(plays: DataFrame) -> DataFrame:
    """Per (user, song) the play report: count, last play in ms, type and one event per play."""
    events = unique_events(plays)
    repeated = F.array_repeat(F.unix_micros("event_ts"), F.greatest("plays", F.lit(0)))
    return events.groupBy("user_id", "song_id").agg(
        F.sum("plays").cast("bigint").alias("incremental_plays"),
        F.max(F.unix_micros("event_ts")).alias("_last"),
        F.sort_array(F.flatten(F.collect_list(repeated))).alias("track_events"),
    ).select(
        "user_id", "song_id", "incremental_plays",
        F.floor(F.col("_last") / 1000).cast("bigint").alias("last_play_time_millis"),
        F.when(F.col("song_id").startswith("T"), F.lit(2)).otherwise(F.lit(1)).cast("int").alias("type"),
        "track_events",
    )

