WITH played AS (SELECT DISTINCT user_id, song_id FROM play_log),
lib AS (SELECT DISTINCT user_id, song_id, title, artist, album, year, tracknumber, rating, albumart, artistart FROM song_catalog),
shop AS (
  SELECT CASE WHEN store_id = '' THEN nid ELSE store_id END AS song_id, title, artist, album,
         CAST(coalesce(year, 0) AS INTEGER) AS year, track_number AS tracknumber, CAST(0 AS INTEGER) AS rating,
         coalesce(album_art_ref[1].url, 'default/album.png') AS albumart,
         coalesce(artist_art_ref[1].url, 'default/artist.png') AS artistart
  FROM store_tracks
)
SELECT p.user_id, p.song_id,
       CASE WHEN l.song_id IS NOT NULL THEN 'library' WHEN s.song_id IS NOT NULL THEN 'store' END AS source,
       CASE WHEN l.song_id IS NOT NULL THEN l.title ELSE s.title END AS title,
       CASE WHEN l.song_id IS NOT NULL THEN l.artist ELSE s.artist END AS artist,
       CASE WHEN l.song_id IS NOT NULL THEN l.album ELSE s.album END AS album,
       CASE WHEN l.song_id IS NOT NULL THEN l.year ELSE s.year END AS year,
       CASE WHEN l.song_id IS NOT NULL THEN l.tracknumber ELSE s.tracknumber END AS tracknumber,
       CASE WHEN l.song_id IS NOT NULL THEN l.rating ELSE s.rating END AS rating,
       CASE WHEN l.song_id IS NOT NULL THEN l.albumart ELSE s.albumart END AS albumart,
       CASE WHEN l.song_id IS NOT NULL THEN l.artistart ELSE s.artistart END AS artistart
FROM played p LEFT JOIN lib l ON l.user_id = p.user_id AND l.song_id = p.song_id
LEFT JOIN shop s ON s.song_id = p.song_id
