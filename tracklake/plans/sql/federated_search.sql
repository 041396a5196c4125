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
), reqs AS (
  SELECT DISTINCT request_id, user_id, query AS q FROM parsed WHERE path = 'search'
), queries AS (
  SELECT DISTINCT q AS query FROM reqs WHERE q IS NOT NULL
), items AS (
  SELECT 'track' AS type, store_id AS id, title AS name FROM store_tracks
  UNION ALL
  SELECT 'album', album_id, arg_min(album, store_id) FROM store_tracks GROUP BY album_id
  UNION ALL
  SELECT 'artist', artist_id[1], arg_min(artist, store_id) FROM store_tracks WHERE artist_id[1] IS NOT NULL GROUP BY artist_id[1]
), qt AS (
  SELECT query, list_distinct(regexp_extract_all(lower(query), '[\p{L}\p{N}]+')) AS toks FROM queries
), it AS (
  SELECT type, id, name, list_distinct(regexp_extract_all(lower(name), '[\p{L}\p{N}]+')) AS toks FROM items WHERE name IS NOT NULL
), hits AS (
  SELECT qt.query, it.type, it.id, it.name FROM qt JOIN it ON len(qt.toks) > 0 AND list_has_all(it.toks, qt.toks)
), ranked AS (
  SELECT query, type, CAST(row_number() OVER (PARTITION BY query, type ORDER BY length(name), id) AS INTEGER) AS pos, id, name
  FROM hits
), rows AS (
  SELECT r.request_id, r.q, s.* FROM reqs r JOIN song_catalog s USING (user_id)
), la AS (
  SELECT request_id, 'artists' AS section, CAST(row_number() OVER (PARTITION BY request_id ORDER BY artist) AS INTEGER) AS pos,
         'local' AS source, CAST(NULL AS VARCHAR) AS id, artist AS name
  FROM (SELECT DISTINCT request_id, artist FROM rows WHERE translate(artist, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%' || translate(replace(q, '%', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%')
), lal AS (
  SELECT request_id, 'albums' AS section,
         CAST(row_number() OVER (PARTITION BY request_id ORDER BY album NULLS FIRST, artist NULLS FIRST) AS INTEGER) AS pos,
         'local' AS source, CAST(NULL AS VARCHAR) AS id, album AS name
  FROM (SELECT DISTINCT request_id, album, artist FROM rows WHERE translate(album, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%' || translate(replace(q, '%', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%' OR translate(album_artist, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%' || translate(replace(q, '%', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%')
), lt AS (
  SELECT request_id, 'tracks' AS section,
         CAST(row_number() OVER (PARTITION BY request_id ORDER BY display_name, song_id) AS INTEGER) AS pos,
         'local' AS source, song_id AS id, display_name AS name
  FROM rows WHERE translate(display_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%' || translate(replace(q, '%', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%'
), loc AS (
  SELECT * FROM la WHERE pos <= 10 UNION ALL SELECT * FROM lal WHERE pos <= 10 UNION ALL SELECT * FROM lt WHERE pos <= 10
), nloc AS (
  SELECT request_id, section, max(pos) AS n FROM loc GROUP BY ALL
), st AS (
  SELECT r.request_id,
         CASE c.type WHEN 'artist' THEN 'artists' WHEN 'album' THEN 'albums' ELSE 'tracks' END AS section,
         c.pos, c.id, c.name
  FROM reqs r JOIN ranked c ON c.query = r.q WHERE c.pos <= 10
)
SELECT request_id, section, pos, source, id, name FROM loc
UNION ALL
SELECT st.request_id, st.section, CAST(st.pos + coalesce(nloc.n, 0) AS INTEGER), 'store', st.id, st.name
FROM st LEFT JOIN nloc USING (request_id, section)
