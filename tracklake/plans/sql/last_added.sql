SELECT user_id, pos, song_id, creation_date FROM (
  SELECT user_id, song_id, creation_date,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY creation_date DESC, song_id) AS INTEGER) AS pos
  FROM song_catalog)
WHERE pos <= 500
