WITH lib AS (
  SELECT *, translate(composer, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS fk FROM song_catalog WHERE type <> 7 
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY user_id, fk ORDER BY albumart DESC NULLS LAST, song_id DESC) AS rn,
         max(albumart) OVER (PARTITION BY user_id, fk) AS arturl
  FROM lib
)
SELECT user_id, composer AS criteria, arturl FROM ranked WHERE rn = 1
