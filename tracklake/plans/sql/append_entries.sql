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
), sizes AS (
  SELECT user_id, playlist_id, count(*) AS n FROM ken GROUP BY ALL
), new AS (
  SELECT user_id, payload->>'$.playlistId' AS playlist_id, response_id AS entry_id,
         payload->>'$.trackId' AS track_id,
         CASE WHEN starts_with(payload->>'$.trackId', 'T') THEN '2' ELSE '1' END AS source,
         sent_ts, batch_id, seq
  FROM ack WHERE target = 'entry' AND op = 'create' AND response_id IS NOT NULL
    AND payload->>'$.trackId' IS NOT NULL
), placed AS (
  SELECT n.*, row_number() OVER (PARTITION BY n.user_id, n.playlist_id ORDER BY n.sent_ts, n.batch_id, n.seq, n.entry_id)
              + coalesce(s.n, 0) AS pos
  FROM new n JOIN kpl p ON p.user_id = n.user_id AND p.id = n.playlist_id
  LEFT JOIN sizes s ON s.user_id = n.user_id AND s.playlist_id = n.playlist_id
)
SELECT user_id, playlist_id,
       CAST(row_number() OVER (PARTITION BY user_id, playlist_id ORDER BY absolute_position, id) AS INTEGER) AS pos,
       id AS entry_id, track_id, source
FROM ken
UNION ALL
SELECT user_id, playlist_id, CAST(pos AS INTEGER), entry_id, track_id, source FROM placed WHERE pos <= 1000
