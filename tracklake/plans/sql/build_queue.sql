WITH req AS (
  SELECT row_number() OVER () AS rid, * FROM request_log
), qs AS (
  SELECT rid, string_split(substr(url, instr(url, '?') + 1), '&') AS ps
  FROM req WHERE instr(url, '?') > 0
), kv AS (
  SELECT rid, unnest(ps) AS p, generate_subscripts(ps, 1) AS i FROM qs
), kv2 AS (
  SELECT rid, i,
         CASE WHEN instr(p, '=') > 0 THEN substr(p, 1, instr(p, '=') - 1) ELSE p END AS k,
         CASE WHEN instr(p, '=') > 0 THEN url_decode(replace(substr(p, instr(p, '=') + 1), '+', ' ')) END AS v
  FROM kv
), lastkv AS (
  SELECT * FROM kv2 QUALIFY row_number() OVER (PARTITION BY rid, k ORDER BY i DESC) = 1
), params AS (
  SELECT rid,
         max(v) FILTER (WHERE k = 'action') AS action,
         max(v) FILTER (WHERE k = 'path') AS path,
         max(v) FILTER (WHERE k = 'song_id') AS raw_song_id,
         max(v) FILTER (WHERE k = 'playlist_id') AS playlist_id,
         max(v) FILTER (WHERE k = 'query') AS query,
         max(v) FILTER (WHERE k = 'rating') AS raw_rating,
         max(v) FILTER (WHERE k = 'title') AS title,
         max(v) FILTER (WHERE k = 'shuffle') AS shuffle,
         max(v) FILTER (WHERE k = 'from_here') AS from_here,
         map_from_entries(list({'k': k, 'v': v})) AS params
  FROM lastkv GROUP BY rid
), parsed AS (
  SELECT req.rid, req.request_id, req.user_id, req.ts, p.action, p.path,
         CASE WHEN starts_with(p.raw_song_id, 't') THEN 'T' || lower(substr(p.raw_song_id, 2)) ELSE p.raw_song_id END AS song_id,
         p.playlist_id, p.query, CAST((CASE WHEN regexp_matches(p.raw_rating, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(p.raw_rating, ' \t') AS BIGINT) END) AS INTEGER) AS rating,
         p.title, p.shuffle, p.from_here, p.params
  FROM req LEFT JOIN params p USING (rid)
), pl_latest AS (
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
), items AS (
  SELECT user_id, playlist_id,
         row_number() OVER (PARTITION BY user_id, playlist_id ORDER BY absolute_position, id) AS pos,
         id AS entry_id, track_id AS song_id
  FROM ken e WHERE EXISTS (SELECT 1 FROM song_catalog s WHERE s.user_id = e.user_id AND s.song_id = e.track_id)
), reqs AS (
  SELECT DISTINCT request_id, user_id, playlist_id, shuffle, from_here FROM parsed WHERE action = 'play_all'
), r AS (
  SELECT q.request_id, q.user_id, q.shuffle, q.from_here, i.pos, i.entry_id, i.song_id
  FROM reqs q JOIN items i USING (user_id, playlist_id)
), st AS (
  SELECT request_id, bool_or(coalesce(song_id = from_here, false)) AS has_start FROM r GROUP BY ALL
), r2 AS (
  SELECT r.*, st.has_start, CASE WHEN st.has_start THEN r.from_here END AS start FROM r JOIN st USING (request_id)
), q AS (
  SELECT request_id, user_id, song_id, 1 AS rest,
         CASE WHEN start IS NULL AND NOT coalesce(shuffle = 'true', false) THEN lpad(CAST(pos AS VARCHAR), 20, '0')
              ELSE md5('7:' || CAST(request_id AS VARCHAR) || ':' || entry_id) END AS k,
         entry_id AS tie
  FROM r2 WHERE NOT coalesce(song_id = start, false)
  UNION ALL
  SELECT DISTINCT request_id, user_id, from_here, 0, '', '' FROM r2 WHERE has_start
), queue AS (
  SELECT request_id, user_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY rest, k, tie) AS INTEGER) AS pos, song_id
  FROM q
)
SELECT * FROM queue
