WITH ack AS (
  SELECT * FROM mutation_log
  WHERE response_code = 'OK' AND batch_error IS NULL AND json_valid(payload)
), have AS (
  SELECT user_id, id AS station_id, seed.seed_type AS seed_type, CASE seed.seed_type WHEN 1 THEN seed.track_locker_id WHEN 2 THEN seed.track_id WHEN 3 THEN seed.artist_id WHEN 4 THEN seed.album_id WHEN 5 THEN seed.genre_id WHEN 8 THEN seed.playlist_share_token WHEN 9 THEN seed.curated_station_id END AS seed_id, name
  FROM station_feed WHERE id IS NOT NULL AND NOT coalesce(deleted, false)
), asks AS (
  SELECT user_id, response_id AS station_id, payload->>'$.name' AS name, sent_ts, batch_id, seq,
         (CASE WHEN payload->>'$.seed.trackLockerId' IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN payload->>'$.seed.trackId' IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN payload->>'$.seed.artistId' IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN payload->>'$.seed.albumId' IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN payload->>'$.seed.genreId' IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN payload->>'$.seed.playlistShareToken' IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN payload->>'$.seed.curatedStationId' IS NOT NULL THEN 1 ELSE 0 END) AS nseeds, CASE WHEN payload->>'$.seed.trackLockerId' IS NOT NULL THEN 1 WHEN payload->>'$.seed.trackId' IS NOT NULL THEN 2 WHEN payload->>'$.seed.artistId' IS NOT NULL THEN 3 WHEN payload->>'$.seed.albumId' IS NOT NULL THEN 4 WHEN payload->>'$.seed.genreId' IS NOT NULL THEN 5 WHEN payload->>'$.seed.playlistShareToken' IS NOT NULL THEN 8 WHEN payload->>'$.seed.curatedStationId' IS NOT NULL THEN 9 END AS seed_type, coalesce(payload->>'$.seed.trackLockerId', payload->>'$.seed.trackId', payload->>'$.seed.artistId', payload->>'$.seed.albumId', payload->>'$.seed.genreId', payload->>'$.seed.playlistShareToken', payload->>'$.seed.curatedStationId') AS seed_id
  FROM ack WHERE target = 'station' AND op = 'createOrGet' AND response_id IS NOT NULL
), firsts AS (
  SELECT * FROM asks WHERE nseeds = 1
  QUALIFY row_number() OVER (PARTITION BY user_id, seed_type, seed_id ORDER BY sent_ts, batch_id, seq) = 1
)
SELECT user_id, station_id, seed_type, seed_id, name, false AS created FROM have
UNION ALL
SELECT user_id, station_id, CAST(seed_type AS INTEGER), seed_id, name, true FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.user_id = f.user_id AND h.seed_type = f.seed_type AND h.seed_id = f.seed_id)
