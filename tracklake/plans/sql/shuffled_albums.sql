SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY
            md5('7:' || CAST(user_id AS VARCHAR) || ':' || album || ':' || album_artist),
            album, album_artist, discnumber, tracknumber, song_id) AS INTEGER) AS pos,
       song_id, album, album_artist
FROM song_catalog
WHERE album IS NOT NULL AND album_artist IS NOT NULL
