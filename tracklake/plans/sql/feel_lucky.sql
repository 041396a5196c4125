SELECT user_id, pos, song_id FROM (
  SELECT user_id, song_id,
         CAST(row_number() OVER (PARTITION BY user_id
              ORDER BY md5('7:' || CAST(user_id AS VARCHAR) || ':' || song_id), song_id) AS INTEGER) AS pos
  FROM song_catalog)
WHERE pos <= 500
