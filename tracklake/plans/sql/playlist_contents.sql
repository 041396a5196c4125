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
), nested AS (
  SELECT user_id, playlist_id,
         list({'entry_id': id, 'track_id': track_id, 'absolute_position': absolute_position, 'source': source}
              ORDER BY absolute_position, id) AS entries
  FROM ken GROUP BY ALL
)
SELECT p.user_id, p.id AS playlist_id, p.name, coalesce(n.entries, []) AS entries
FROM kpl p LEFT JOIN nested n ON n.user_id = p.user_id AND n.playlist_id = p.id
