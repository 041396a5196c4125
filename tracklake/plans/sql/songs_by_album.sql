SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY discnumber, tracknumber,
            display_name NULLS FIRST, song_id) AS INTEGER) AS pos,
       song_id
FROM song_catalog
WHERE type <> 7 AND album = 'Hollow Shadow'
