WITH pl_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, id ORDER BY (CASE WHEN regexp_matches(last_modified_timestamp, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(last_modified_timestamp, ' \t') AS BIGINT) END) DESC NULLS LAST, page DESC, slot DESC) AS rn
    FROM playlist_feed) WHERE rn = 1 AND NOT coalesce(deleted, false)
), kpl AS (
  SELECT * FROM pl_latest WHERE (type IS NULL OR type <> 'SHARED') AND name IS NOT NULL AND name <> ''
), en_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, id ORDER BY (CASE WHEN regexp_matches(last_modified_timestamp, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(last_modified_timestamp, ' \t') AS BIGINT) END) DESC NULLS LAST, page DESC, slot DESC) AS rn
    FROM entry_feed) WHERE rn = 1 AND NOT coalesce(deleted, false)
), ken AS (
  SELECT e.* FROM en_latest e WHERE EXISTS (SELECT 1 FROM kpl p WHERE p.user_id = e.user_id AND p.id = e.playlist_id)
), ack AS (
  SELECT * FROM mutation_log
  WHERE response_code = 'OK' AND batch_error IS NULL AND json_valid(payload)
), gone AS (
  SELECT user_id, payload->>'$.id' AS playlist_id FROM ack WHERE target = 'playlist' AND op = 'delete'
)
SELECT p.user_id, p.id AS playlist_id, CAST(count(e.id) AS BIGINT) AS n_entries
FROM kpl p LEFT JOIN ken e ON e.user_id = p.user_id AND e.playlist_id = p.id
WHERE NOT EXISTS (SELECT 1 FROM gone g WHERE g.user_id = p.user_id AND g.playlist_id = p.id)
GROUP BY ALL
