WITH stations AS (
  SELECT *, len(list_filter([seed.track_locker_id, seed.track_id, seed.artist_id, seed.album_id, seed.genre_id, seed.playlist_share_token, seed.curated_station_id], lambda x: x IS NOT NULL)) AS ids FROM station_feed
), problems AS (
  SELECT 'playlist' AS feed, user_id, id AS record_id, 'last_modified_timestamp' AS field, 'mistyped' AS problem FROM playlist_feed WHERE NOT coalesce(regexp_full_match(last_modified_timestamp, '[ \t]*[+-]?[0-9]+[ \t]*'), false)
  UNION ALL SELECT 'playlist', user_id, id, 'name', 'missing' FROM playlist_feed WHERE NOT coalesce(deleted, false) AND name IS NULL
  UNION ALL SELECT 'playlist', user_id, id, 'name', 'blank' FROM playlist_feed WHERE NOT coalesce(deleted, false) AND regexp_full_match(name, '\s*')
  UNION ALL SELECT 'playlist', user_id, id, 'share_token', 'missing' FROM playlist_feed WHERE NOT coalesce(deleted, false) AND share_token IS NULL
  UNION ALL SELECT 'playlist', user_id, id, 'share_token', 'blank' FROM playlist_feed WHERE NOT coalesce(deleted, false) AND regexp_full_match(share_token, '\s*')
  UNION ALL SELECT 'playlist', user_id, id, 'creation_timestamp', 'mistyped' FROM playlist_feed WHERE NOT coalesce(deleted, false) AND NOT regexp_full_match(creation_timestamp, '[ \t]*[+-]?[0-9]+[ \t]*')
  UNION ALL SELECT 'playlist', user_id, id, 'recent_timestamp', 'mistyped' FROM playlist_feed WHERE NOT coalesce(deleted, false) AND NOT regexp_full_match(recent_timestamp, '[ \t]*[+-]?[0-9]+[ \t]*')
  UNION ALL SELECT 'playlist', user_id, id, 'type', 'out_of_range' FROM playlist_feed WHERE NOT coalesce(deleted, false) AND type NOT IN ('MAGIC', 'SHARED', 'USER_GENERATED')
  UNION ALL SELECT 'playlist', user_id, id, 'share_state', 'out_of_range' FROM playlist_feed WHERE NOT coalesce(deleted, false) AND share_state NOT IN ('PRIVATE', 'PUBLIC')
  UNION ALL SELECT 'entry' AS feed, user_id, id AS record_id, 'last_modified_timestamp' AS field, 'mistyped' AS problem FROM entry_feed WHERE NOT coalesce(regexp_full_match(last_modified_timestamp, '[ \t]*[+-]?[0-9]+[ \t]*'), false)
  UNION ALL SELECT 'entry', user_id, id, 'client_id', 'missing' FROM entry_feed WHERE NOT coalesce(deleted, false) AND client_id IS NULL
  UNION ALL SELECT 'entry', user_id, id, 'client_id', 'blank' FROM entry_feed WHERE NOT coalesce(deleted, false) AND regexp_full_match(client_id, '\s*')
  UNION ALL SELECT 'entry', user_id, id, 'track_id', 'missing' FROM entry_feed WHERE NOT coalesce(deleted, false) AND track_id IS NULL
  UNION ALL SELECT 'entry', user_id, id, 'track_id', 'blank' FROM entry_feed WHERE NOT coalesce(deleted, false) AND regexp_full_match(track_id, '\s*')
  UNION ALL SELECT 'entry', user_id, id, 'creation_timestamp', 'mistyped' FROM entry_feed WHERE NOT coalesce(deleted, false) AND NOT regexp_full_match(creation_timestamp, '[ \t]*[+-]?[0-9]+[ \t]*')
  UNION ALL SELECT 'entry', user_id, id, 'absolute_position', 'mistyped' FROM entry_feed WHERE NOT coalesce(deleted, false) AND NOT regexp_full_match(absolute_position, '[ \t]*[+-]?[0-9]+[ \t]*')
  UNION ALL SELECT 'station' AS feed, user_id, client_id AS record_id, 'last_modified_timestamp' AS field, 'mistyped' AS problem FROM stations WHERE NOT coalesce(regexp_full_match(last_modified_timestamp, '[ \t]*[+-]?[0-9]+[ \t]*'), false)
  UNION ALL SELECT 'station', user_id, client_id, 'name', 'missing' FROM stations WHERE NOT coalesce(deleted, false) AND name IS NULL
  UNION ALL SELECT 'station', user_id, client_id, 'name', 'blank' FROM stations WHERE NOT coalesce(deleted, false) AND regexp_full_match(name, '\s*')
  UNION ALL SELECT 'station', user_id, client_id, 'recent_timestamp', 'mistyped' FROM stations WHERE NOT coalesce(deleted, false) AND NOT regexp_full_match(recent_timestamp, '[ \t]*[+-]?[0-9]+[ \t]*')
  UNION ALL SELECT 'station', user_id, client_id, 'seed', 'missing' FROM stations WHERE NOT coalesce(deleted, false) AND seed.seed_type IS NULL
  UNION ALL SELECT 'station', user_id, client_id, 'seed', 'out_of_range' FROM stations WHERE NOT coalesce(deleted, false) AND ids <> CASE WHEN seed.seed_type = 6 THEN 0 ELSE 1 END
)
SELECT feed, user_id, record_id, field, problem, count(*) AS n_records FROM problems GROUP BY ALL
