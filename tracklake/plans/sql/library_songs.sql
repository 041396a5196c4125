SELECT * FROM song_catalog WHERE type <> 7
