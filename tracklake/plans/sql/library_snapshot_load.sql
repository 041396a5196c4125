WITH keyed AS (
  SELECT *, coalesce(id, store_id, track_id) AS song_id,
         (CASE WHEN regexp_matches(last_modified_timestamp, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(last_modified_timestamp, ' \t') AS BIGINT) END) AS mod
  FROM track_feed
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, song_id
                               ORDER BY mod DESC NULLS LAST, page DESC, slot DESC) AS rn
  FROM keyed WHERE song_id IS NOT NULL
)
SELECT user_id, song_id,
  coalesce(comment, '') AS comment,
  CAST(coalesce((CASE WHEN regexp_matches(rating, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(rating, ' \t') AS BIGINT) END), 0) AS INTEGER) AS rating,
  coalesce((CASE WHEN regexp_matches(recent_timestamp, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(recent_timestamp, ' \t') AS BIGINT) END), 0) AS last_played,
  CAST(coalesce(disc_number, 0) AS INTEGER) AS discnumber,
  coalesce(composer, '-???-') AS composer,
  CAST(coalesce(year, 0) AS INTEGER) AS year,
  coalesce(album, '-???-') AS album,
  coalesce(title, name, '') AS title,
  coalesce(album_artist, artist, '-???-') AS album_artist,
  CAST(coalesce((CASE WHEN regexp_matches(track_type, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(track_type, ' \t') AS BIGINT) END), 0) AS INTEGER) AS type,
  CAST(coalesce(track_number, 0) AS INTEGER) AS tracknumber,
  coalesce(genre, '-???-') AS genre,
  CAST(coalesce(play_count, 0) AS BIGINT) AS playcount,
  coalesce((CASE WHEN regexp_matches(creation_timestamp, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(creation_timestamp, ' \t') AS BIGINT) END), 0) AS creation_date,
  coalesce(artist, album_artist, '-???-') AS artist,
  coalesce(CAST(trunc((CASE WHEN regexp_matches(duration_millis, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(duration_millis, ' \t') AS BIGINT) END) / 1000) AS BIGINT), 0) AS duration,
  coalesce(album_art_ref[1].url, 'default/album.png') AS albumart,
  CASE WHEN (artist IS NOT NULL AND length(artist) > 0) THEN
         CASE WHEN (title IS NOT NULL AND length(title) > 0) THEN regexp_replace(artist, '^\s+|\s+$', '', 'g') || ' - ' || regexp_replace(title, '^\s+|\s+$', '', 'g') ELSE regexp_replace(artist, '^\s+|\s+$', '', 'g') END
       WHEN (title IS NOT NULL AND length(title) > 0) THEN regexp_replace(title, '^\s+|\s+$', '', 'g') ELSE '-???-' END AS display_name,
  coalesce(artist_art_ref[1].url, 'default/artist.png') AS artistart,
  primary_video.id AS videoid
FROM ranked
WHERE rn = 1 AND NOT coalesce(deleted, false)
