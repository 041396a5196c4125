WITH lib AS (
  SELECT *, translate(album_artist, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS fk FROM song_catalog WHERE type <> 7 AND length(album_artist) >= 2
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY user_id, fk ORDER BY artistart DESC NULLS LAST, song_id DESC) AS rn,
         max(artistart) OVER (PARTITION BY user_id, fk) AS arturl
  FROM lib
)
SELECT user_id, album_artist AS criteria, arturl FROM ranked WHERE rn = 1
