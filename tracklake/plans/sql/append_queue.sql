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
), adds AS (
  SELECT DISTINCT request_id, user_id, ts, song_id FROM parsed WHERE action = 'add_to_queue' AND song_id IS NOT NULL
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts, request_id) AS INTEGER) AS pos, song_id, request_id
FROM adds
