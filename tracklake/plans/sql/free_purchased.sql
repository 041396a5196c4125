SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY creation_date DESC, song_id) AS INTEGER) AS pos,
       song_id
FROM song_catalog
WHERE type = 6
