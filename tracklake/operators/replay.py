"""A log of acknowledged mutations replayed on the current tables, in the order it was sent.

Mutations of different kinds depend on each other: a rating counts only if
the song isn't deleted or added again later, and an entry can only be
appended while its playlist exists. Songs and playlists need just the last
delete, and what came after it, which are plain aggregates. Entries of one
playlist and stations of one seed are folded step by step.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.exprs import int_value
from tracklake.functions.schemas import SONG_COLUMNS
from tracklake.operators.maintenance import (
    PLAYLIST_LIMIT, add_store_tracks, entry_source, existing_stations, move_entry, mutation_order,
    station_requests,
)
from tracklake.sources.mutations import ORDER, acknowledged, field

PLAYLIST_FIELDS = ["name", "description", "share_state"]
FOLDED = 100  # playlists whose entries a task turns into Python objects at a time


def replay_songs(songs: DataFrame, store: DataFrame, mutations: DataFrame, default_albumart: str,
                 default_artistart: str) -> DataFrame:
    """The catalog after store adds, ratings and deletes; an add replaces a song of the same id."""
    keys = ["user_id", "song_id"]
    added = add_store_tracks(mutations, store, default_albumart, default_artistart)
    added = added.groupBy(*keys).agg(
        F.max("added_at").alias("_made"),
        F.max_by(F.struct(*[c for c in SONG_COLUMNS if c not in keys]), "added_at").alias("_new"))
    is_delete, rating = F.col("op") == "delete", int_value(field("rating"))
    rated = (F.col("op") == "update") & rating.between(0, 5)
    changed = acknowledged(mutations, "track").filter(F.col("op").isin("update", "delete")).groupBy(
        "user_id", field("id").alias("song_id")).agg(
        F.max(F.when(is_delete, mutation_order())).alias("_gone"),
        F.max(F.when(rated, F.struct(mutation_order().alias("at"), rating.cast("int").alias("rating")))
              ).alias("_rated"))
    kept = (
        songs.join(added.select(*keys), keys, "left_anti").join(changed, keys, "left")
        .filter(F.col("_gone").isNull())
        .withColumn("rating", F.coalesce("_rated.rating", "rating"))
    )
    new = (
        added.join(changed, keys, "left")
        .filter(F.col("_gone").isNull() | (F.col("_gone") < F.col("_made")))
        .select(*keys, "_new.*", "_made", "_rated")
        .withColumn("rating", F.when(F.col("_rated.at") > F.col("_made"), F.col("_rated.rating"))
                    .otherwise(F.col("rating")))
    )
    return kept.select(*SONG_COLUMNS).unionByName(new.select(*SONG_COLUMNS))


def replay_playlists(playlists: DataFrame, mutations: DataFrame) -> DataFrame:
    """Playlists after creates, edits and deletes; creating one that exists changes nothing."""
    keys = ["user_id", "playlist_id"]
    op = F.col("op")
    events = acknowledged(mutations, "playlist").select(
        "user_id", F.when(op == "create", F.col("response_id")).otherwise(field("id")).alias("playlist_id"),
        "op", field("name").alias("name"), field("description").alias("description"),
        field("shareState").alias("share_state"), mutation_order().alias("at"))
    gone = events.filter(op == "delete").groupBy(*keys).agg(F.max("at").alias("_gone"))
    made_at = F.when(op == "create", F.col("at"))
    changes = (
        events.join(gone, keys, "left").filter(F.col("_gone").isNull() | (F.col("at") > F.col("_gone")))
        .groupBy(*keys).agg(
            F.min(made_at).alias("_made"),
            F.min_by(F.struct(*PLAYLIST_FIELDS), made_at).alias("_first"),
            *[F.max(F.when((op == "update") & F.col(c).isNotNull(), F.struct("at", c))).alias(f"_{c}")
              for c in PLAYLIST_FIELDS])
    )
    kept = playlists.join(gone, keys, "left_anti").join(changes, keys, "left").select(
        *keys, *[F.coalesce(F.col(f"_{c}")[c], F.col(c)).alias(c) for c in PLAYLIST_FIELDS])
    first = {c: F.col("_first")[c] for c in PLAYLIST_FIELDS}
    first["share_state"] = F.coalesce(first["share_state"], F.lit("PRIVATE"))
    new = changes.filter(F.col("_made").isNotNull() & F.col("playlist_id").isNotNull()).join(
        kept.select(*keys), keys, "left_anti").select(
        *keys, *[F.coalesce(F.when(F.col(f"_{c}")["at"] > F.col("_made"), F.col(f"_{c}")[c]), first[c]).alias(c)
                 for c in PLAYLIST_FIELDS])
    return kept.unionByName(new)


_ENTRY = "struct<entry_id:string,track_id:string,source:string>"
_CHANGE = ["change", "entry_id", "track_id", "source", "preceding", "following"]


def _fold_entries(entries: list[dict], changes: list[dict]) -> list[dict]:
    """Apply one playlist's changes to its entries, both in order."""
    held = {e["entry_id"]: e for e in entries}
    ids = [e["entry_id"] for e in entries]
    exists = False
    for c in changes:
        change, entry = c["change"], c["entry_id"]
        if change == "playlist create":
            exists = True
        elif change == "playlist delete":
            exists, ids, held = False, [], {}
        elif change == "entry create":
            if exists and len(ids) < PLAYLIST_LIMIT and entry not in held:
                ids.append(entry)
                held[entry] = {"entry_id": entry, "track_id": c["track_id"], "source": c["source"]}
        elif entry in held and change == "entry delete":
            ids.remove(entry)
            del held[entry]
        elif change == "entry update":
            move_entry(ids, held, entry, c["preceding"], c["following"])
    return [held[e] for e in ids]


def _fold_playlists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold the playlists of a batch, one in each row."""
    for batch in batches:
        for at in range(0, batch.num_rows, FOLDED):
            part = batch.slice(at, FOLDED)
            folded = [_fold_entries(e or [], c) for e, c in zip(part.column("entries").to_pylist(), part.column("changes").to_pylist())]
            kind = pa.list_(pa.struct([(f, pa.string()) for f in ("entry_id", "track_id", "source")]))
            yield pa.RecordBatch.from_arrays(
                [part.column("user_id"), part.column("playlist_id"), pa.array(folded, kind)], names=["user_id", "playlist_id", "folded"])


def replay_entries(playlists: DataFrame, entries: DataFrame, mutations: DataFrame) -> DataFrame:
    """Playlist entries after appends, removals and moves, and after their playlists' creates and deletes.

    Only playlists that the log touches are folded, each in one task; the
    service bounds their length. An append is skipped while its playlist
    doesn't exist or is full.
    """
    keys = ["user_id", "playlist_id"]
    is_create = F.col("op") == "create"
    change = F.concat_ws(" ", "target", "op").alias("change")
    lives = acknowledged(mutations, "playlist").filter(F.col("op").isin("create", "delete")).select(
        "user_id", F.when(is_create, F.col("response_id")).otherwise(field("id")).alias("playlist_id"),
        change, *ORDER)
    edits = acknowledged(mutations, "entry").select(
        "user_id", field("playlistId").alias("playlist_id"),
        F.when(is_create, F.col("response_id")).otherwise(field("id")).alias("entry_id"),
        field("trackId").alias("track_id"), entry_source(field("trackId")).alias("source"),
        field("precedingEntryId").alias("preceding"), field("followingEntryId").alias("following"),
        "op", change, *ORDER).filter(F.col("entry_id").isNotNull())
    appends = edits.filter(is_create & F.col("track_id").isNotNull()).drop("op")
    owners = entries.select(*keys, "entry_id").unionByName(appends.select(*keys, "entry_id")).distinct()
    others = edits.filter(F.col("op").isin("update", "delete")).drop("op", "playlist_id").join(
        owners, ["user_id", "entry_id"])
    log = appends.unionByName(others).unionByName(lives, allowMissingColumns=True).filter(
        F.col("playlist_id").isNotNull())
    touched = log.select(*keys).distinct()
    present = playlists.select(*keys).distinct().join(touched, keys, "left_semi").withColumn(
        "change", F.lit("playlist create"))
    log = log.unionByName(present, allowMissingColumns=True)

    held = entries.join(touched, keys, "left_semi").groupBy(*keys).agg(F.sort_array(F.collect_list(
        F.struct("absolute_position", "entry_id", "track_id", "source"))).alias("entries"))
    steps = log.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*ORDER, *_CHANGE))).alias("changes"))
    folded = steps.join(held, keys, "left").select(
        *keys, F.transform("entries", lambda e: F.struct(e["entry_id"], e["track_id"], e["source"])).cast(f"array<{_ENTRY}>").alias("entries"),
        F.transform("changes", lambda c: F.struct(*[c[f].alias(f) for f in _CHANGE])).alias("changes"),
    ).mapInArrow(_fold_playlists, f"user_id bigint, playlist_id string, folded array<{_ENTRY}>").select(
        *keys, F.posexplode("folded").alias("pos", "_entry")).select(
        *keys, (F.col("pos") + 1).alias("pos"), "_entry.*")
    place = Window.partitionBy(*keys).orderBy("absolute_position", "entry_id")
    return entries.join(touched, keys, "left_anti").select(
        *keys, F.row_number().over(place).alias("pos"), "entry_id", "track_id", "source").unionByName(folded)


def replay_stations(station_feed: DataFrame, mutations: DataFrame) -> DataFrame:
    """Stations after create-or-get requests and deletes.

    A request creates a station only if the user has none of that seed at
    that time. The requests and deletes of one seed are folded in order.
    """
    seed = ["user_id", "seed_type", "seed_id"]
    cols = [*seed, "station_id", "name"]
    have = existing_stations(station_feed).select(*cols)
    asks = station_requests(mutations).select(*cols, mutation_order().alias("at"))
    asked = asks.select(*seed).distinct()
    deletes = acknowledged(mutations, "station", "delete").select(
        "user_id", field("id").alias("station_id"), mutation_order().alias("at"))
    first = have.join(asked, seed, "left_semi")
    owners = first.select(*seed, "station_id").unionByName(asks.select(*seed, "station_id")).distinct()
    log = (
        first.withColumn("step", F.lit(0))
        .unionByName(asks.withColumn("step", F.lit(1)), allowMissingColumns=True)
        .unionByName(deletes.join(owners, ["user_id", "station_id"]).withColumn("step", F.lit(2)),
                     allowMissingColumns=True)
    )

    def apply(live: Column, event: Column) -> Column:
        one = F.array(F.struct(event["station_id"].alias("station_id"), event["name"].alias("name")))
        return (F.when(event["step"] == 0, F.concat(live, one))
                .when(event["step"] == 2, F.filter(live, lambda s: s["station_id"] != event["station_id"]))
                .when(F.size(live) == 0, one).otherwise(live))

    none = F.array().cast("array<struct<station_id:string,name:string>>")
    steps = F.sort_array(F.collect_list(F.struct("at", "step", "station_id", "name")))
    live = log.groupBy(*seed).agg(F.aggregate(steps, none, apply).alias("live")).select(
        *seed, F.explode("live").alias("s")).select(*seed, "s.*")
    untouched = have.join(asked, seed, "left_anti").join(
        deletes.select("user_id", "station_id"), ["user_id", "station_id"], "left_anti")
    return untouched.select(*cols).unionByName(live.select(*cols))
