"""Declared schemas of the stored tables and raw feeds.

Tables are always read with these schemas; nothing is inferred, so a feed file
with a missing or extra column cannot silently change a job's types.
"""

from pyspark.sql.types import StructType

_ART = "array<struct<url:string>>"

TABLE_DDL = {
    "store_tracks": (
        "store_id string, nid string, title string, artist string, album string, "
        "album_artist string, album_id string, artist_id array<string>, composer string, "
        "genre string, year int, track_number int, disc_number int, duration_millis string, "
        f"explicit_type string, album_art_ref {_ART}, artist_art_ref {_ART}, "
        "primary_video struct<id:string>"
    ),
    "song_catalog": (
        "user_id bigint, song_id string, comment string, rating int, last_played bigint, "
        "discnumber int, composer string, year int, album string, title string, "
        "album_artist string, type int, tracknumber int, genre string, playcount bigint, "
        "creation_date bigint, artist string, duration bigint, albumart string, "
        "display_name string, artistart string, videoid string"
    ),
    "track_feed": (
        "user_id bigint, page bigint, slot int, kind string, id string, store_id string, "
        "nid string, track_id string, title string, name string, artist string, album string, "
        "album_artist string, album_id string, composer string, genre string, comment string, "
        "track_number int, disc_number int, year int, play_count int, rating string, "
        "track_type string, duration_millis string, creation_timestamp string, "
        "recent_timestamp string, last_modified_timestamp string, deleted boolean, "
        f"artist_id array<string>, album_art_ref {_ART}, artist_art_ref {_ART}, "
        "primary_video struct<id:string>"
    ),
    "playlist_feed": (
        "user_id bigint, page bigint, slot int, kind string, id string, name string, "
        "type string, share_token string, share_state string, description string, "
        "owner_name string, creation_timestamp string, recent_timestamp string, "
        "last_modified_timestamp string, deleted boolean"
    ),
    "entry_feed": (
        "user_id bigint, page bigint, slot int, kind string, id string, client_id string, "
        "playlist_id string, track_id string, absolute_position string, source string, "
        "creation_timestamp string, last_modified_timestamp string, deleted boolean, "
        "track struct<store_id:string,title:string,artist:string,album:string,"
        "album_artist:string,album_id:string,genre:string,track_number:int,disc_number:int,"
        "year:int,duration_millis:string,track_type:string,artist_id:array<string>,"
        "album_art_ref:array<struct<url:string>>>"
    ),
    "play_log": (
        "event_id string, user_id bigint, song_id string, track_type int, plays int, "
        "context_type int, event_ts timestamp, received_ts timestamp"
    ),
    "station_feed": (
        "user_id bigint, kind string, id string, client_id string, name string, "
        "description string, seed struct<seed_type:int,track_locker_id:string,"
        "track_id:string,artist_id:string,album_id:string,genre_id:string,"
        "playlist_share_token:string,curated_station_id:string>, in_library boolean, "
        "recent_timestamp string, last_modified_timestamp string, deleted boolean, "
        f"composite_art_refs {_ART}, image_urls {_ART}"
    ),
    "browse_nodes": (
        "node_id string, tree string, parent_id string, ordinal int, name string, "
        "image_url string, members array<string>"
    ),
    "podcast_episodes": (
        "episode_id string, series_id string, series_title string, series_author string, "
        "series_genre_id string, total_num_episodes int, title string, description string, "
        "duration_millis string, file_size string, publication_timestamp_millis string, "
        "explicit boolean, deleted boolean"
    ),
    "podcast_prefs": (
        "change_id bigint, user_id bigint, series_id string, action string, "
        "subscribed boolean, notify_on_new_episode boolean, changed_ts timestamp"
    ),
    "series_feed": (
        "series_id string, title string, author string, total_num_episodes int, "
        "user_preferences struct<subscribed:boolean,notify_on_new_episode:boolean>, deleted boolean"
    ),
    "feed_pages": (
        "page_id bigint, user_id bigint, feed string, exported_ts timestamp, page bigint, body string"
    ),
    "request_log": "request_id bigint, user_id bigint, ts timestamp, url string",
    "mutation_log": (
        "batch_id string, seq int, user_id bigint, sent_ts timestamp, target string, "
        "op string, payload string, response_id string, response_code string, "
        "batch_error string"
    ),
}

# Column order of the song catalog; every catalog-shaped result keeps it.
SONG_COLUMNS = [
    "user_id", "song_id", "comment", "rating", "last_played", "discnumber", "composer",
    "year", "album", "title", "album_artist", "type", "tracknumber", "genre", "playcount",
    "creation_date", "artist", "duration", "albumart", "display_name", "artistart", "videoid",
]


def table_schema(name: str) -> StructType:
    """The declared StructType of a stored table."""
    return StructType.fromDDL(TABLE_DDL[name])
