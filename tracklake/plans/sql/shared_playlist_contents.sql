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
), tokens AS (
  SELECT DISTINCT seed.playlist_share_token AS token FROM station_feed WHERE seed.playlist_share_token IS NOT NULL
), shared AS (
  SELECT p.user_id, p.id AS playlist_id, p.share_token AS token FROM pl_latest p JOIN tokens t ON t.token = p.share_token
)
SELECT s.token,
       CAST(row_number() OVER (PARTITION BY s.token ORDER BY s.playlist_id, s.user_id, e.absolute_position, e.id) AS INTEGER) AS pos,
       e.id AS entry_id, e.track_id, e.source
FROM shared s JOIN en_latest e ON e.user_id = s.user_id AND e.playlist_id = s.playlist_id
