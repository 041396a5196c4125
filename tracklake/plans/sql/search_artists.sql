SELECT user_id, pos, name, arturl FROM (
  SELECT user_id, artist AS name, max(artistart) AS arturl,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY artist) AS INTEGER) AS pos
  FROM song_catalog WHERE translate(artist, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%' || translate(replace('mosaic', '%', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%'
  GROUP BY user_id, artist)
WHERE pos <= 10
