-- Every candidate of every song, ranked; a song without one keeps its row.
WITH songs AS (
  SELECT DISTINCT user_id, song_id, duration,
    translate(regexp_replace(artist, '^\s+|\s+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS artist,
    translate(regexp_replace(title, '^\s+|\s+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS title,
    translate(regexp_replace(album, '^\s+|\s+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS album
  FROM song_catalog WHERE type = 6
), tracks AS (
  SELECT store_id,
    coalesce(try_cast(CASE WHEN regexp_full_match(duration_millis, '[ \t]*[+-]?[0-9]+[ \t]*') THEN trim(duration_millis, E' \t') END AS BIGINT) // 1000, 0) AS seconds,
    translate(regexp_replace(artist, '^\s+|\s+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS artist,
    translate(regexp_replace(title, '^\s+|\s+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS title,
    translate(regexp_replace(album, '^\s+|\s+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS album
  FROM store_tracks
), ranked AS (
  SELECT s.user_id, s.song_id, t.store_id,
    CASE WHEN t.store_id IS NULL THEN NULL WHEN s.album = t.album THEN 'album' ELSE 'title' END AS matched_on,
    count(t.store_id) OVER (PARTITION BY s.user_id, s.song_id) AS n_candidates,
    row_number() OVER (PARTITION BY s.user_id, s.song_id
      ORDER BY CASE WHEN s.album = t.album THEN 0 ELSE 1 END, abs(s.duration - t.seconds), t.store_id) AS place
  FROM songs s LEFT JOIN tracks t
    ON s.artist = t.artist AND s.title = t.title AND s.artist NOT IN ('', '-???-') AND s.title NOT IN ('', '-???-')
)
SELECT user_id, song_id, store_id, matched_on, n_candidates FROM ranked WHERE place = 1
