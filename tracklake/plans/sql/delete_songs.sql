WITH ack AS (
  SELECT * FROM mutation_log
  WHERE response_code = 'OK' AND batch_error IS NULL AND json_valid(payload)
), gone AS (
  SELECT user_id, payload->>'$.id' AS song_id FROM ack WHERE target = 'track' AND op = 'delete'
)
SELECT user_id, song_id, type, display_name FROM song_catalog s
WHERE NOT EXISTS (SELECT 1 FROM gone g WHERE g.user_id = s.user_id AND g.song_id = s.song_id)
