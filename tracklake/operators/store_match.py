"""Find the store track that a library song is a copy of.

A song may have many candidates, and a common title may belong to many songs,
so the two are never paired up. The store is first reduced to one row for each
artist and title (and one for each album of these), with its different
durations in a sorted array. A song takes its row and searches the array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.exprs import SENTINEL, fold, int_value, strip
from tracklake.operators.ingest import millis_to_seconds

UPLOADED_TYPE = 6
TITLE, ALBUM = ["_artist", "_title"], ["_artist", "_title", "_album"]


def _keyed(rows: DataFrame) -> DataFrame:
    """Add the texts that must agree: white space cut at both ends, A-Z as a-z."""
    return rows.select("*", *[fold(strip(c)).alias(f"_{c}") for c in ("artist", "title", "album")])


def _named() -> Column:
    """True when both artist and title are known."""
    return F.coalesce(~F.col("_artist").isin("", SENTINEL) & ~F.col("_title").isin("", SENTINEL), F.lit(False))


def by_duration(tracks: DataFrame, keys: list[str], name: str) -> DataFrame:
    """One row per key with `name`: its durations in order, each with the first store id.

    An array has one element for each different duration in seconds, so copies
    of a track in the store don't lengthen it.
    """
    lengths = tracks.groupBy(*keys, "_seconds").agg(F.min("store_id").alias("store_id"), F.count(F.lit(1)).alias("_n"))
    return lengths.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("_seconds", "store_id"))).alias(name), F.sum("_n").alias(f"{name}_n"))


def nearest(durations: Column, seconds: Column) -> Column:
    """The store id with the nearest duration, the smaller id when two are as near.

    Halves the array until one place is left, then compares its two neighbours.
    """
    start = F.struct(F.lit(0).alias("low"), F.size(durations).alias("high"))

    def halve(span: Column, _: Column) -> Column:
        middle = F.floor((span["low"] + span["high"]) / 2).cast("int")
        below = F.get(durations, middle)["_seconds"] < seconds
        open_ = span["low"] < span["high"]
        return F.struct(F.when(open_ & below, middle + 1).otherwise(span["low"]).alias("low"),
                        F.when(open_ & ~below, middle).otherwise(span["high"]).alias("high"))

    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(durations) + F.lit(1))).cast("int"))
    place = F.aggregate(steps, start, halve, lambda span: span["low"])
    around = F.transform(F.filter(F.array(F.get(durations, place - 1), F.get(durations, place)), lambda d: d.isNotNull()),
                         lambda d: F.struct(F.abs(d["_seconds"] - seconds).alias("apart"), d["store_id"].alias("store_id")))
    return F.array_min(around)["store_id"]


def match_store(songs: DataFrame, store: DataFrame) -> DataFrame:
    """The store track of every uploaded or purchased song, one row per song.

    Candidates have the song's artist and title. One on the same album goes
    before all others, then the nearest duration, then the store id. Songs
    without a known artist and title, or without a candidate, keep their row.
    """
    seconds = F.coalesce(millis_to_seconds(int_value("duration_millis")), F.lit(0)).alias("_seconds")
    tracks = _keyed(store.select("store_id", "artist", "title", "album", seconds)).filter(_named())
    wanted = _keyed(songs.filter(F.col("type") == UPLOADED_TYPE).dropDuplicates(["user_id", "song_id"])
                    .select("user_id", "song_id", "artist", "title", "album", "duration"))
    found = (wanted.filter(_named())
             .join(by_duration(tracks, TITLE, "_any"), TITLE, "left")
             .join(by_duration(tracks.filter(F.col("_album").isNotNull()), ALBUM, "_same"), ALBUM, "left"))
    on_album, on_title = (F.when(F.col(c).isNotNull(), nearest(F.col(c), F.col("duration"))) for c in ("_same", "_any"))
    matched = found.select(
        "user_id", "song_id", F.coalesce(on_album, on_title).alias("store_id"),
        F.when(F.col("_same").isNotNull(), "album").when(F.col("_any").isNotNull(), "title").alias("matched_on"),
        F.coalesce("_any_n", F.lit(0)).alias("n_candidates"))
    unnamed = wanted.filter(~_named()).select(
        "user_id", "song_id", F.lit(None).cast("string").alias("store_id"), F.lit(None).cast("string").alias("matched_on"),
        F.lit(0).cast("bigint").alias("n_candidates"))
    return matched.unionByName(unnamed)
