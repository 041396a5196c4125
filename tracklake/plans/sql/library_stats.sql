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
), users AS (
  SELECT user_id FROM song_catalog UNION SELECT user_id FROM playlist_feed UNION SELECT user_id FROM entry_feed
), lib AS (SELECT * FROM song_catalog WHERE type <> 7),
s AS (SELECT user_id, count(*) AS n FROM lib GROUP BY ALL),
al AS (SELECT user_id, count(DISTINCT (translate(album_artist, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), translate(album, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))) AS n FROM lib WHERE album <> '-???-' AND length(album) >= 2 GROUP BY ALL),
ar AS (SELECT user_id, count(DISTINCT translate(album_artist, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS n FROM lib WHERE length(album_artist) >= 2 GROUP BY ALL),
p AS (SELECT user_id, count(*) AS n FROM kpl GROUP BY ALL),
e AS (SELECT user_id, count(*) AS n FROM ken GROUP BY ALL)
SELECT u.user_id,
       CAST(coalesce(s.n, 0) AS BIGINT) AS n_songs,
       CAST(coalesce(al.n, 0) AS BIGINT) AS n_albums,
       CAST(coalesce(ar.n, 0) AS BIGINT) AS n_artists,
       CAST(coalesce(p.n, 0) AS BIGINT) AS n_playlists,
       CAST(coalesce(e.n, 0) AS BIGINT) AS n_entries
FROM users u LEFT JOIN s USING (user_id) LEFT JOIN al USING (user_id)
LEFT JOIN ar USING (user_id) LEFT JOIN p USING (user_id) LEFT JOIN e USING (user_id)
