WITH ack AS (
  SELECT * FROM mutation_log
  WHERE response_code = 'OK' AND batch_error IS NULL AND json_valid(payload)
), upd AS (
  SELECT user_id, payload->>'$.id' AS song_id, (CASE WHEN regexp_matches((payload->>'$.rating'), '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim((payload->>'$.rating'), ' \t') AS BIGINT) END) AS r, sent_ts, batch_id, seq
  FROM ack WHERE target = 'track' AND op = 'update'
), lastr AS (
  SELECT user_id, song_id, arg_max(r, {'t': sent_ts, 'b': batch_id, 's': seq}) AS r FROM upd
  WHERE song_id IS NOT NULL AND r BETWEEN 0 AND 5 GROUP BY ALL
)
SELECT s.user_id, s.song_id, CAST(coalesce(l.r, s.rating) AS INTEGER) AS rating
FROM song_catalog s LEFT JOIN lastr l USING (user_id, song_id)
