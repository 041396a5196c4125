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
), covers AS (
  SELECT e.user_id, e.playlist_id, arg_min(s.albumart, {'p': e.absolute_position, 'i': e.id}) AS arturl
  FROM ken e JOIN (SELECT DISTINCT user_id, song_id, albumart FROM song_catalog
                   WHERE albumart IS NOT NULL AND albumart <> '') s
    ON s.user_id = e.user_id AND s.song_id = e.track_id
  GROUP BY ALL
), counts AS (
  SELECT user_id, playlist_id, count(*) AS n FROM ken GROUP BY ALL
), pstate AS (
  SELECT p.user_id, p.id AS playlist_id, p.name, 'user' AS type,
         coalesce(c.arturl, 'default/playlist.png') AS arturl, p.share_token AS token,
         (CASE WHEN regexp_matches(p.recent_timestamp, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(p.recent_timestamp, ' \t') AS BIGINT) END) AS recent, p.description, p.share_state,
         CAST(coalesce(n.n, 0) AS BIGINT) AS n_entries
  FROM kpl p
  LEFT JOIN covers c ON c.user_id = p.user_id AND c.playlist_id = p.id
  LEFT JOIN counts n ON n.user_id = p.user_id AND n.playlist_id = p.id
), ack AS (
  SELECT * FROM mutation_log
  WHERE response_code = 'OK' AND batch_error IS NULL AND json_valid(payload)
), new AS (
  SELECT user_id, response_id AS playlist_id, payload->>'$.name' AS name,
         payload->>'$.description' AS description,
         coalesce(payload->>'$.shareState', 'PRIVATE') AS share_state, sent_ts, batch_id, seq
  FROM ack WHERE target = 'playlist' AND op = 'create' AND response_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, response_id ORDER BY sent_ts, batch_id, seq) = 1
)
SELECT user_id, playlist_id, name, description, share_state, n_entries FROM pstate
UNION ALL
SELECT user_id, playlist_id, name, description, share_state, CAST(0 AS BIGINT) FROM new n
WHERE NOT EXISTS (SELECT 1 FROM pstate p WHERE p.playlist_id = n.playlist_id)
