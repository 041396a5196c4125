WITH ack AS (
  SELECT * FROM mutation_log
  WHERE response_code = 'OK' AND batch_error IS NULL AND json_valid(payload)
), have AS (
  SELECT user_id, id AS station_id, seed.seed_type AS seed_type, CASE seed.seed_type WHEN 1 THEN seed.track_locker_id WHEN 2 THEN seed.track_id WHEN 3 THEN seed.artist_id WHEN 4 THEN seed.album_id WHEN 5 THEN seed.genre_id WHEN 8 THEN seed.playlist_share_token WHEN 9 THEN seed.curated_station_id END AS seed_id, name
  FROM station_feed WHERE id IS NOT NULL AND NOT coalesce(deleted, false)
), gone AS (
  SELECT user_id, payload->>'$.id' AS station_id FROM ack WHERE target = 'station' AND op = 'delete'
)
SELECT user_id, station_id, name FROM have h
WHERE NOT EXISTS (SELECT 1 FROM gone g WHERE g.user_id = h.user_id AND g.station_id = h.station_id)
