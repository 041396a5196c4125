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
), carried AS (
  SELECT *, coalesce(track.store_id, track_id) AS song_id FROM ken WHERE track IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, coalesce(track.store_id, track_id)
                             ORDER BY (CASE WHEN regexp_matches(last_modified_timestamp, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(last_modified_timestamp, ' \t') AS BIGINT) END) DESC NULLS LAST, page DESC, slot DESC) = 1
)
SELECT user_id, song_id, '' AS comment, CAST(0 AS INTEGER) AS rating, CAST(0 AS BIGINT) AS last_played,
  CAST(coalesce(track.disc_number, 0) AS INTEGER) AS discnumber, '-???-' AS composer,
  CAST(coalesce(track.year, 0) AS INTEGER) AS year, coalesce(track.album, '-???-') AS album,
  coalesce(track.title, '') AS title, coalesce(track.album_artist, track.artist, '-???-') AS album_artist,
  CAST(coalesce((CASE WHEN regexp_matches(coalesce(track.track_type, '7'), '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(coalesce(track.track_type, '7'), ' \t') AS BIGINT) END), 0) AS INTEGER) AS type,
  CAST(coalesce(track.track_number, 0) AS INTEGER) AS tracknumber, coalesce(track.genre, '-???-') AS genre,
  CAST(0 AS BIGINT) AS playcount, CAST(0 AS BIGINT) AS creation_date,
  coalesce(track.artist, track.album_artist, '-???-') AS artist,
  coalesce(CAST(trunc((CASE WHEN regexp_matches(track.duration_millis, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(track.duration_millis, ' \t') AS BIGINT) END) / 1000) AS BIGINT), 0) AS duration,
  coalesce(track.album_art_ref[1].url, 'default/album.png') AS albumart,
  CASE WHEN (track.artist IS NOT NULL AND length(track.artist) > 0) THEN
         CASE WHEN (track.title IS NOT NULL AND length(track.title) > 0) THEN regexp_replace(track.artist, '^\s+|\s+$', '', 'g') || ' - ' || regexp_replace(track.title, '^\s+|\s+$', '', 'g') ELSE regexp_replace(track.artist, '^\s+|\s+$', '', 'g') END
       WHEN (track.title IS NOT NULL AND length(track.title) > 0) THEN regexp_replace(track.title, '^\s+|\s+$', '', 'g') ELSE '-???-' END AS display_name,
  'default/artist.png' AS artistart, CAST(NULL AS VARCHAR) AS videoid FROM carried
