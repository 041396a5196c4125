WITH ev AS (SELECT DISTINCT * FROM play_log),
sp AS (
  SELECT t.store_id, t.album_id, t.genre, t.artist_id[1] AS artist_id, CAST(sum(e.plays) AS BIGINT) AS plays
  FROM store_tracks t JOIN ev e ON e.song_id = t.store_id GROUP BY ALL
), top AS (
  SELECT artist_id, CAST(row_number() OVER (PARTITION BY artist_id ORDER BY plays DESC, store_id) AS INTEGER) AS pos, store_id, plays
  FROM sp WHERE plays > 0 AND artist_id IS NOT NULL
)
SELECT * FROM top WHERE pos <= 20
