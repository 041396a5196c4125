SELECT user_id, pos, song_id, playcount FROM (
  SELECT user_id, song_id, playcount,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY playcount DESC, song_id) AS INTEGER) AS pos
  FROM song_catalog)
WHERE pos <= 500
