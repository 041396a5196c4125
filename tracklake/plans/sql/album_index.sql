WITH lib AS (
  SELECT *, translate(album_artist, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS faa, translate(album, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS fal
  FROM song_catalog
  WHERE type <> 7 AND album <> '-???-' AND length(album) >= 2
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY user_id, faa, fal ORDER BY creation_date DESC, song_id DESC) AS rn,
         max(albumart) OVER (PARTITION BY user_id, faa, fal) AS arturl,
         max(creation_date) OVER (PARTITION BY user_id, faa, fal) AS date
  FROM lib
)
SELECT user_id, album_artist, album, year, artistart, arturl, date FROM ranked WHERE rn = 1
