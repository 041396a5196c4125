WITH ev AS (SELECT DISTINCT * FROM play_log),
sp AS (
  SELECT t.store_id, t.album_id, t.genre, t.artist_id[1] AS artist_id, CAST(sum(e.plays) AS BIGINT) AS plays
  FROM store_tracks t JOIN ev e ON e.song_id = t.store_id GROUP BY ALL
)
SELECT genre, pos, id, plays FROM (
  SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY plays DESC, store_id) AS INTEGER) AS pos,
         store_id AS id, plays
  FROM sp WHERE plays > 0)
WHERE pos <= 50
