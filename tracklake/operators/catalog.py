"""Store catalog and library lookups: albums, artists, trees, podcasts, stations, metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.exprs import first_url, int_value
from tracklake.operators.ingest import extract_artists, store_songs
from tracklake.operators.maintenance import set_subscriptions
from tracklake.operators.matching import contains_join
from tracklake.operators.ordering import latest, top_rows
from tracklake.operators.playlists import live_stations


def _first_track() -> F.Column:
    return F.struct("disc_number", "track_number", "store_id")


def album_info(store: DataFrame, album_ids: DataFrame | None = None,
               include_tracks: bool = True) -> DataFrame:
    """Store albums with details from their first track and, optionally, all tracks in order.

    `album_ids` has an album_id column; None means every album.
    """
    rows = store if album_ids is None else store.join(album_ids.select("album_id"), "album_id",
                                                      "left_semi")
    first = F.min_by(
        F.struct("album", "album_artist", "artist", F.get("artist_id", 0).alias("artist_id"),
                 "year", first_url("album_art_ref").alias("arturl")),
        _first_track(),
    )
    packed = F.struct("disc_number", "track_number", "store_id", "title", "duration_millis")
    out = rows.groupBy("album_id").agg(
        first.alias("_f"), F.sort_array(F.collect_list(packed)).alias("_t"))
    tracks = F.transform("_t", lambda t: F.struct(
        t["store_id"].alias("store_id"), t["title"].alias("title"),
        t["disc_number"].alias("disc_number"), t["track_number"].alias("track_number"),
        t["duration_millis"].alias("duration_millis")))
    if not include_tracks:
        tracks = F.lit(None).cast(
            "array<struct<store_id:string,title:string,disc_number:int,track_number:int,"
            "duration_millis:string>>")
    return out.select(
        "album_id", F.col("_f.album").alias("name"), "_f.album_artist", "_f.artist",
        "_f.artist_id", "_f.year", "_f.arturl", tracks.alias("tracks"),
    )


def main_artist(store: DataFrame) -> DataFrame:
    """Store tracks with their main artist: the first element of artist_id."""
    return store.withColumn("main_artist", F.get("artist_id", 0))


def artist_info(store: DataFrame, top_tracks: DataFrame, related: DataFrame,
                artist_ids: DataFrame | None = None, include_albums: bool = True,
                max_top_tracks: int = 5, max_related: int = 5) -> DataFrame:
    """Store artists with album count, albums, top tracks and related artists.

    `top_tracks` is artist_top_tracks output and `related` related_artists
    output; both are cut to their first rows per artist, in their order.
    """
    rows = main_artist(store).filter(F.col("main_artist").isNotNull())
    if artist_ids is not None:
        rows = rows.join(artist_ids.select(F.col("artist_id").alias("main_artist")), "main_artist",
                         "left_semi")
    base = rows.groupBy(F.col("main_artist").alias("artist_id")).agg(
        F.min_by("artist", "store_id").alias("name"),
        F.count_distinct("album_id").alias("total_albums"),
        F.array_sort(F.collect_set("album_id")).alias("albums"),
    )
    if not include_albums:
        base = base.withColumn("albums", F.lit(None).cast("array<string>"))

    def firsts(df: DataFrame, value: str, n: int, name: str) -> DataFrame:
        cut = df.filter(F.col("pos") <= n)
        return cut.groupBy("artist_id").agg(
            F.transform(F.sort_array(F.collect_list(F.struct("pos", value))),
                        lambda x: x[value]).alias(name))

    empty = F.array().cast("array<string>")
    return (
        base.join(firsts(top_tracks, "store_id", max_top_tracks, "top_tracks"), "artist_id", "left")
        .join(firsts(related, "related_id", max_related, "related"), "artist_id", "left")
        .select("artist_id", "name", "total_albums", "albums",
                F.coalesce("top_tracks", empty).alias("top_tracks"),
                F.coalesce("related", empty).alias("related"))
    )


def browse_tree(nodes: DataFrame, tree: str, parent_id: str | None = None,
                members: bool = False) -> DataFrame:
    """Roots or children of a node of one tree, or the curated stations of a node."""
    in_tree = nodes.filter(F.col("tree") == tree)
    if members:
        node = in_tree.filter(F.col("node_id").eqNullSafe(F.lit(parent_id)))
        listed = node.select(F.posexplode("members").alias("_i", "node_id")).select(
            "_i", "node_id", F.lit(None).cast("string").alias("name"),
            F.lit(False).alias("has_children"))
        order = [F.col("_i"), F.col("node_id")]
    else:
        kids = in_tree.filter(F.col("parent_id").eqNullSafe(F.lit(parent_id)))
        parents = in_tree.filter(F.col("parent_id").isNotNull()).select(
            F.col("parent_id").alias("node_id")).distinct().withColumn("_p", F.lit(True))
        listed = kids.join(parents, "node_id", "left").select(
            "ordinal", "node_id", "name", F.coalesce("_p", F.lit(False)).alias("has_children"))
        order = [F.col("ordinal"), F.col("node_id"), F.col("name")]
    # Browse trees are small fixed tables, so one ordered window over a node's children is fine.
    pos = F.row_number().over(Window.orderBy(*order)).alias("pos")
    return listed.select(pos, "node_id", "name", "has_children")


def podcast_episodes(prefs: DataFrame, episodes: DataFrame, max_episodes: int = 50) -> DataFrame:
    """Each user's subscribed series with up to n newest live episodes and the live count."""
    subs = set_subscriptions(prefs).filter(F.col("subscribed")).select("user_id", "series_id")
    live = episodes.filter(~F.coalesce(F.col("deleted"), F.lit(False))).select(
        "series_id", "episode_id", int_value("publication_timestamp_millis").alias("_t"))
    totals = live.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_total"))
    newest = top_rows(live, ["series_id"], [F.col("_t").desc_nulls_last(), F.col("episode_id")],
                      max_episodes)
    lists = newest.groupBy("series_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "episode_id"))),
                    lambda x: x["episode_id"]).alias("episodes"))
    return (
        subs.join(totals, "series_id", "left").join(lists, "series_id", "left")
        .select("user_id", "series_id", F.coalesce("n_total", F.lit(0)).cast("bigint").alias("n_total"),
                F.coalesce("episodes", F.array().cast("array<string>")).alias("episodes"))
    )


def episodes_by_id(episodes: DataFrame, ids: DataFrame) -> DataFrame:
    """Episodes looked up by id (`ids` has episode_id); unknown ids give no rows."""
    return episodes.join(ids.select("episode_id").distinct(), "episode_id", "left_semi")


# Seed types a station list shows, with the kind shown and the seed field holding the id.
LISTED_SEEDS = [(2, "track", "track_id"), (3, "artist", "artist_id"), (5, "genre", "genre_id"),
                (9, "curated", "curated_station_id")]


def list_stations(station_feed: DataFrame) -> DataFrame:
    """Each user's stations with the seed decoded to a kind and id, and one display image."""
    kind = F.lit(None).cast("string")
    sid = F.lit(None).cast("string")
    for code, name, fld in LISTED_SEEDS:
        hit = F.col("seed.seed_type") == code
        kind = F.when(hit, F.lit(name)).otherwise(kind)
        sid = F.when(hit, F.col(f"seed.{fld}")).otherwise(sid)
    image = F.when(F.size("composite_art_refs") > 0, first_url("composite_art_refs")).otherwise(
        first_url("image_urls"))
    return live_stations(station_feed).select(
        "user_id", F.col("id").alias("station_id"), "name", kind.alias("seed_kind"),
        sid.alias("seed_id"), image.alias("image"))


_LOOKUP_FIELDS = ["title", "artist", "album", "year", "tracknumber", "rating", "albumart",
                  "artistart"]


def lookup_songs(plays: DataFrame, songs: DataFrame, store: DataFrame, default_albumart: str,
                 default_artistart: str) -> DataFrame:
    """Metadata of every played (user, song): the user's catalog, else the store, else nothing."""
    played = plays.select("user_id", "song_id").distinct()
    library = songs.dropDuplicates(["user_id", "song_id"]).select(
        "user_id", "song_id", *[F.col(c).alias(f"_l_{c}") for c in _LOOKUP_FIELDS],
        F.lit("library").alias("_l_source"))
    shop = store_songs(store, default_albumart, default_artistart).dropDuplicates(["song_id"])
    shop = shop.select("song_id", *[F.col(c).alias(f"_s_{c}") for c in _LOOKUP_FIELDS],
                       F.lit("store").alias("_s_source"))
    rows = played.join(library, ["user_id", "song_id"], "left").join(shop, "song_id", "left")
    in_library = F.col("_l_source").isNotNull()

    def pick(c: str) -> F.Column:
        return F.when(in_library, F.col(f"_l_{c}")).otherwise(F.col(f"_s_{c}")).alias(c)

    return rows.select("user_id", "song_id", pick("source"), *[pick(c) for c in _LOOKUP_FIELDS])


def enrich_artist_art(store: DataFrame, records: DataFrame, default_art: str) -> DataFrame:
    """Artist art for every store track: its own, else the cache, else the store, else ''.

    Tracks without an artist id get `default_art`. cache_miss marks tracks
    that needed art, had an artist id and found nothing in the cache.
    """
    cache = extract_artists(records).select(F.col("artist_id"), F.col("artistart").alias("_cache"))
    tracks = store.select("store_id", F.get("artist_id", 0).alias("artist_id"),
                          first_url("artist_art_ref").alias("_own"))
    store_art = tracks.groupBy("artist_id").agg(F.max("_own").alias("_store"))
    rows = tracks.join(cache, "artist_id", "left").join(store_art, "artist_id", "left")
    needs = F.col("_own").isNull()
    has_artist = F.col("artist_id").isNotNull()
    art = (F.when(~needs, F.col("_own"))
           .when(~has_artist, F.lit(default_art))
           .otherwise(F.coalesce("_cache", "_store", F.lit(""))))
    return rows.select("store_id", "artist_id", art.alias("artistart"),
                       (needs & has_artist & F.col("_cache").isNull()).alias("cache_miss"))


def enrich_album_art(store: DataFrame, artists: DataFrame, default_art: str) -> DataFrame:
    """Artist art for every store album, by its main artist: from the cache, else the store, else ''.

    `artists` is the cache: artist_id and artistart. Albums without an artist
    id get `default_art`; cache_miss marks artists without art in the cache.
    """
    def some(c: F.Column) -> F.Column:
        return F.nullif(c, F.lit(""))

    albums = album_info(store, include_tracks=False).select("album_id", some(F.col("artist_id")).alias("artist_id"))
    cached = artists.select("artist_id", some(F.col("artistart")).alias("_cache"))
    in_store = store.groupBy(F.get("artist_id", 0).alias("artist_id")).agg(
        F.max(some(first_url("artist_art_ref"))).alias("_store"))
    has_artist = F.col("artist_id").isNotNull()
    return albums.join(cached, "artist_id", "left").join(in_store, "artist_id", "left").select(
        "album_id", "artist_id",
        F.when(has_artist, F.coalesce("_cache", "_store", F.lit(""))).otherwise(F.lit(default_art)).alias("artistart"),
        (has_artist & F.col("_cache").isNull()).alias("cache_miss"))


def subscribed_podcasts(series: DataFrame, episodes: DataFrame) -> DataFrame:
    """Each user's subscribed series with the ids of their episodes, newest first.

    Both inputs are feed records; the last one of a user's series or episode
    counts. A series without preferences is a subscription unless deleted.
    """
    newest = ["page", "slot", "page_id"]
    deleted = F.coalesce("deleted", F.lit(False))
    prefs = F.col("user_preferences")
    kept = latest(series.filter(F.col("series_id").isNotNull()), ["user_id", "series_id"], newest).filter(
        F.when(prefs.isNotNull(), F.coalesce(prefs["subscribed"], F.lit(False))).otherwise(~deleted))
    published = int_value("publication_timestamp_millis")
    listed = latest(episodes.filter(F.col("episode_id").isNotNull()), ["user_id", "episode_id"], newest).filter(
        ~deleted).groupBy("user_id", "series_id").agg(F.sort_array(F.collect_list(F.struct(
            published.isNull().alias("undated"), (-published).alias("age"), "episode_id"))).alias("_e"))
    return kept.join(listed, ["user_id", "series_id"], "left").select(
        "user_id", "series_id", "title", "author",
        F.coalesce(prefs["notify_on_new_episode"], F.lit(False)).alias("notify"),
        F.col("total_num_episodes").alias("total_episodes"),
        F.coalesce(F.col("_e.episode_id"), F.array().cast("array<string>")).alias("episodes"))


def resolve_videos(requests: DataFrame, songs: DataFrame) -> DataFrame:
    """Video id of the first song (smallest id) whose display name contains each request title.

    `requests` has request_id, user_id and title. '%' and '_' in a title are
    wildcards. Titles are matched against the same user's songs only.
    """
    reqs = requests.select("request_id", "user_id", "title")
    # Each distinct (user, title) is resolved once, then fanned out to its requests.
    asked = reqs.select("user_id", "title").filter(F.col("title").isNotNull()).distinct()
    mine = songs.select("user_id", "song_id", "display_name", "videoid").join(
        asked.select("user_id").distinct(), "user_id", "left_semi")
    hits = contains_join(asked, mine, ["user_id"], "title", ["display_name"], strip_percent=False)
    first = hits.groupBy("user_id", "title").agg(F.min_by("videoid", "song_id").alias("videoid"))
    return reqs.join(first, ["user_id", "title"], "left").select(
        "request_id", "user_id", "title", "videoid",
        F.coalesce(F.col("videoid").isNotNull() & (F.col("videoid") != ""), F.lit(False))
        .alias("resolved"))


def flatten_tree(docs: DataFrame, child_field: str, max_depth: int,
                 keep: list[str] | None = None) -> DataFrame:
    """Nested tree documents → adjacency rows (node_id, parent_id, sibling, depth, name).

    Each document row is a root node (node_id, name, sibling and a child
    array named `child_field` of nodes of the same shape), nested up to
    `max_depth` levels below the root. One posexplode per level gives the
    sibling index; the levels are unioned. Roots have a null parent. Columns
    named in `keep` (such as the tree name) are carried to every row.
    """
    keep = list(keep or [])
    level = docs.select(*keep, "node_id", F.lit(None).cast("string").alias("parent_id"),
                        F.col("sibling").cast("int").alias("sibling"), F.lit(0).alias("depth"),
                        "name", F.col(child_field).alias("_kids"))
    out = level.drop("_kids")
    for depth in range(1, max_depth + 1):
        kids = F.col(f"_n.{child_field}") if depth < max_depth else F.lit(None)
        level = level.select(*keep, F.col("node_id").alias("_parent"),
                             F.posexplode("_kids").alias("_i", "_n")).select(
            *keep, F.col("_n.node_id").alias("node_id"), F.col("_parent").alias("parent_id"),
            F.col("_i").cast("int").alias("sibling"), F.lit(depth).alias("depth"),
            F.col("_n.name").alias("name"), kids.alias("_kids"))
        out = out.unionByName(level.drop("_kids"))
    return out


# Suggestion types that become folders; others are dropped.
ALBUM_SUGGESTION, RADIO_SUGGESTION = "1", "3"
# Seed fields of a suggested radio station, in the service's names, with their seed types.
_RADIO_SEEDS = [("trackLockerId", 1), ("trackId", 2), ("artistId", 3), ("albumId", 4),
                ("genreId", 5), ("playlistShareToken", 8), ("curatedStationId", 9)]


def flatten_suggestions(items: DataFrame) -> DataFrame:
    """Personalized suggestions as folders: albums and radio stations, others dropped.

    `items` has user_id, pos, type, suggestion_text, images and the album or
    radio_station payload. Albums become 'title (reason)' folders with their
    album id; radio stations become 'Radio title (reason)' with the kind and
    id of their first seed.
    """
    reason = F.col("suggestion_text")
    image = F.coalesce(first_url("images"), F.lit(""))
    seed = F.get(F.col("radio_station.id.seeds"), 0)
    seed_type = F.lit(None).cast("int")
    seed_id = F.lit(None).cast("string")
    for name, code in _RADIO_SEEDS:
        present = seed.getField(name).isNotNull()
        seed_type = F.when(present, F.lit(code)).otherwise(seed_type)
        seed_id = F.when(present, seed.getField(name)).otherwise(seed_id)
    album = items.filter(F.col("type") == ALBUM_SUGGESTION).select(
        "user_id", "pos", F.lit("album").alias("kind"),
        F.concat(F.col("album.title"), F.lit(" ("), reason, F.lit(")")).alias("name"),
        F.col("album.artist_name").alias("artist"),
        F.col("album.id.metajamCompactKey").alias("album_id"),
        F.lit(None).cast("int").alias("seed_type"), F.lit(None).cast("string").alias("seed_id"),
        image.alias("image"))
    radio = items.filter(F.col("type") == RADIO_SUGGESTION).select(
        "user_id", "pos", F.lit("station").alias("kind"),
        F.concat(F.lit("Radio "), F.col("radio_station.title"), F.lit(" ("), reason, F.lit(")"))
        .alias("name"),
        F.lit(None).cast("string").alias("artist"), F.lit(None).cast("string").alias("album_id"),
        seed_type.alias("seed_type"), seed_id.alias("seed_id"), image.alias("image"))
    return album.unionByName(radio)


# Hit lists of a store search response, by cluster type.
HIT_LISTS = [("1", "song_hits"), ("2", "artist_hits"), ("3", "album_hits"),
             ("4", "playlist_hits"), ("5", "genre_hits"), ("6", "station_hits"),
             ("7", "situation_hits"), ("8", "video_hits"), ("9", "podcast_hits")]


def search_hits(responses: DataFrame, key: str = "query") -> DataFrame:
    """Regroup search response clusters into the nine typed hit lists, keeping result order.

    `responses` has `key` and clusterDetail (clusters of a type with their
    entries). Entries of clusters of one type are concatenated in cluster
    order; every response gets all nine lists, empty ones included.
    """
    entries = responses.select(key, F.posexplode("clusterDetail").alias("_c", "cl")).select(
        key, "_c", F.col("cl.cluster.type").alias("_type"),
        F.posexplode("cl.entries").alias("_e", "hit"))
    grouped = entries.groupBy(key, "_type").agg(
        F.sort_array(F.collect_list(F.struct("_c", "_e", "hit"))).alias("_h"))
    lists = F.array(*[F.struct(F.lit(t).alias("_type"), F.lit(n).alias("list")) for t, n in HIT_LISTS])
    every = responses.select(key, F.explode(lists).alias("_l")).select(key, "_l._type", "_l.list")
    hit_type = entries.schema["hit"].dataType
    return every.join(grouped, [key, "_type"], "left").select(
        key, "list",
        F.coalesce(F.transform("_h", lambda x: x["hit"]),
                   F.array().cast(f"array<{hit_type.simpleString()}>")).alias("hits"))
