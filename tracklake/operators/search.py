"""Local catalog search, store catalog search and the merged search of a request.

Local search uses SQL LIKE semantics: ASCII letters match
ignoring case, '_' matches any one character, '%' is removed from the query.
Store search is token based: every query token must equal a token of the name.

Searches for many requests at once match each distinct (user, query) with
that user's songs through `operators.matching.contains_join`, which checks
only songs holding the query's rarest three-character piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.exprs import contains_like
from tracklake.operators.matching import contains_join
from tracklake.operators.ordering import block_counts, block_of, top_rows, with_blocks

NAME_BLOCK = 50_000  # names holding one token that a query is compared with in one task


def search_tracks(songs: DataFrame, q: str, n: int = 10) -> DataFrame:
    """Each user's first n songs whose display name contains q, by display name."""
    hits = songs.filter(contains_like("display_name", F.lit(q)))
    order = [F.col("display_name"), F.col("song_id")]
    return top_rows(hits, ["user_id"], order, n).select("user_id", "pos", "song_id", "display_name")


def search_artists(songs: DataFrame, q: str, n: int = 10) -> DataFrame:
    """Each user's first n track artists containing q, grouped exactly as stored."""
    groups = songs.filter(contains_like("artist", F.lit(q))).groupBy(
        "user_id", F.col("artist").alias("name")).agg(F.max("artistart").alias("arturl"))
    return top_rows(groups, ["user_id"], ["name"], n).select("user_id", "pos", "name", "arturl")


def search_albums(songs: DataFrame, q: str, n: int = 10) -> DataFrame:
    """Each user's first n (album, track artist) groups whose album or album artist contains q."""
    matches = contains_like("album", F.lit(q)) | contains_like("album_artist", F.lit(q))
    best = F.max_by(F.col("artistart"), F.struct("albumart", "song_id"))
    groups = songs.filter(matches).groupBy("user_id", F.col("album").alias("name"), "artist").agg(
        best.alias("artistart"), F.max("albumart").alias("albumart"))
    order = [F.col("name").asc_nulls_first(), F.col("artist").asc_nulls_first()]
    return top_rows(groups, ["user_id"], order, n).select(
        "user_id", "pos", "name", "artist", "artistart", "albumart")


def search_history(parsed: DataFrame, n: int = 10) -> DataFrame:
    """Each user's last n non-empty search queries, newest first, repeats kept."""
    searches = parsed.filter(
        (F.col("path") == "search") & F.col("query").isNotNull() & (F.col("query") != "")
    ).dropDuplicates(["request_id"])
    order = [F.col("ts").desc(), F.col("request_id").desc()]
    return top_rows(searches, ["user_id"], order, n).select("user_id", "pos", "query", "ts")


def tokens(c: str | Column) -> Column:
    """Maximal runs of letters and digits after Unicode lower-casing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(F.lower(c), F.lit(r"[\p{L}\p{N}]+"), 0)


def store_items(store: DataFrame) -> DataFrame:
    """Searchable store items: tracks, and albums and artists once per id.

    An album or artist is named after its track with the smallest store id.
    """
    tracks = store.select(F.lit("track").alias("type"), F.col("store_id").alias("id"),
                          F.col("title").alias("name"))
    albums = store.groupBy("album_id").agg(F.min_by("album", "store_id").alias("name")).select(
        F.lit("album").alias("type"), F.col("album_id").alias("id"), "name")
    artists = (
        store.withColumn("_artist_id", F.get("artist_id", 0))
        .filter(F.col("_artist_id").isNotNull())
        .groupBy("_artist_id").agg(F.min_by("artist", "store_id").alias("name"))
        .select(F.lit("artist").alias("type"), F.col("_artist_id").alias("id"), "name")
    )
    return tracks.unionByName(albums).unionByName(artists)


def catalog_search(store: DataFrame, queries: DataFrame, n: int = 100,
                   name_block: int = NAME_BLOCK) -> DataFrame:
    """For every distinct query, up to n hits per type whose names hold all query tokens.

    Only the token that the fewest names hold is looked up; the others are
    checked on the names found. Names that share a very common token are cut
    into blocks, which a query of nothing but common tokens visits one by one.
    Shorter names rank first, then ids.
    """
    q = (
        queries.select("query").filter(F.col("query").isNotNull()).distinct()
        .withColumn("_wanted", F.array_distinct(tokens("query")))
        .filter(F.size("_wanted") > 0)
    )
    items = store_items(store).filter(F.col("name").isNotNull())
    index = items.withColumn("_held", F.array_distinct(tokens("name"))).withColumn("token", F.explode("_held"))
    usage = index.groupBy("token").agg(F.count(F.lit(1)).alias("_names"))
    rarest = (
        q.select("query", "_wanted", F.explode("_wanted").alias("token"))
        .join(usage, "token")
        .groupBy("query", "_wanted")
        .agg(F.min_by("token", F.struct("_names", "token")).alias("token"), F.count(F.lit(1)).alias("_known"))
        .filter(F.col("_known") == F.size("_wanted"))
    )
    counts = block_counts(index, ["token"], name_block)
    asked = with_blocks(rarest, counts, ["token"]).select(
        "query", "_wanted", "token", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"))
    names = with_blocks(index, counts, ["token"]).select(
        "type", "id", "name", "_held", "token", block_of("id").alias("_block"))
    others = F.size(F.array_except("_wanted", "_held")) == 0
    hits = asked.join(names, ["token", "_block"]).filter((F.size("_wanted") == 1) | others)
    order = [F.length("name"), F.col("id")]
    return top_rows(hits, ["query", "type"], order, n).select("query", "type", "pos", "id", "name")


def local_hits(songs: DataFrame, asked: DataFrame, n: int = 10) -> DataFrame:
    """The first n artists, albums and tracks of a user that match each (user_id, q) of `asked`.

    Every song is compared with a query once, and stands in each section that
    it matches. Artists and albums count once; copies of a song are kept.
    """
    found = contains_join(asked, songs, ["user_id"], "q", ["artist", "album", "album_artist", "display_name"])
    q, nothing = F.col("q"), F.lit(None).cast("string")

    def hit(section: str, match: Column, name: str, artist: Column, song: Column) -> Column:
        return F.when(match, F.struct(F.lit(section).alias("section"), F.col(name).alias("name"),
                                      artist.alias("artist"), song.alias("id")))

    sections = F.array_compact(F.array(
        hit("artists", contains_like("artist", q), "artist", nothing, nothing),
        hit("albums", contains_like("album", q) | contains_like("album_artist", q), "album",
            F.col("artist"), nothing),
        hit("tracks", contains_like("display_name", q), "display_name", nothing, F.col("song_id"))))
    by = ["user_id", "q", "section"]
    hits = found.select("user_id", "q", F.explode(sections).alias("_hit")).select("user_id", "q", "_hit.*")
    copies = F.when(F.col("section") == "tracks", F.count(F.lit(1))).otherwise(1).cast("int")
    order = [F.col(c).asc_nulls_first() for c in ("name", "artist", "id")]
    # Each task drops what comes after its first n names before hits are shuffled.
    near = hits.withColumn("_place", F.dense_rank().over(Window.partitionBy(*by).orderBy(*order))).filter(F.col("_place") <= n)
    rows = near.groupBy(*by, "name", "artist", "id").agg(copies.alias("_copies")).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return top_rows(rows, by, order, n).select(*by, "pos", "id", "name")


def federated_search(songs: DataFrame, store: DataFrame, requests: DataFrame,
                     n: int = 10) -> DataFrame:
    """Per search request and section: local hits first, then store hits, repeats kept.

    `requests` has request_id, user_id and q. Sections are artists, albums
    and tracks; the store part of each is catalog_search cut at n.
    """
    reqs = requests.select("request_id", "user_id", "q")
    # Each distinct (user, query) is searched once, then fanned out to its requests.
    asked = reqs.select("user_id", "q").filter(F.col("q").isNotNull()).distinct()
    mine = songs.join(asked.select("user_id").distinct(), "user_id", "left_semi")
    local = reqs.join(local_hits(mine, asked, n), ["user_id", "q"]).drop("user_id", "q").withColumn(
        "source", F.lit("local"))
    sections = F.create_map(F.lit("artist"), F.lit("artists"), F.lit("album"), F.lit("albums"),
                            F.lit("track"), F.lit("tracks"))
    store_hits = catalog_search(store, reqs.select(F.col("q").alias("query")), n)
    store_hits = (
        reqs.join(store_hits, reqs["q"] == store_hits["query"])
        .select("request_id", sections[F.col("type")].alias("section"), "pos", "id", "name")
        .withColumn("source", F.lit("store"))
    )
    counts = local.groupBy("request_id", "section").agg(F.max("pos").alias("_local"))
    store_hits = (
        store_hits.join(counts, ["request_id", "section"], "left")
        .withColumn("pos", (F.col("pos") + F.coalesce("_local", F.lit(0))).cast("int"))
        .drop("_local")
    )
    return local.unionByName(store_hits).select(
        "request_id", "section", "pos", "source", "id", "name"
    )
