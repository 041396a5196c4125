SELECT CASE WHEN store_id = '' THEN nid ELSE store_id END AS song_id,
  '' AS comment, CAST(0 AS INTEGER) AS rating, CAST(0 AS BIGINT) AS last_played,
  disc_number AS discnumber, coalesce(composer, '-???-') AS composer,
  CAST(coalesce(year, 0) AS INTEGER) AS year, album, title,
  coalesce(album_artist, artist) AS album_artist, CAST(7 AS INTEGER) AS type,
  track_number AS tracknumber, coalesce(genre, '') AS genre,
  CAST(0 AS BIGINT) AS playcount, CAST(0 AS BIGINT) AS creation_date, artist,
  coalesce(CAST(trunc((CASE WHEN regexp_matches(duration_millis, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(duration_millis, ' \t') AS BIGINT) END) / 1000) AS BIGINT), 0) AS duration,
  coalesce(album_art_ref[1].url, 'default/album.png') AS albumart,
  artist || ' - ' || title AS display_name,
  coalesce(artist_art_ref[1].url, 'default/artist.png') AS artistart,
  coalesce(primary_video.id, '') AS videoid
FROM store_tracks
