WITH ev AS (SELECT DISTINCT * FROM play_log),
sp AS (
  SELECT t.store_id, t.album_id, t.genre, t.artist_id[1] AS artist_id, CAST(sum(e.plays) AS BIGINT) AS plays
  FROM store_tracks t JOIN ev e ON e.song_id = t.store_id GROUP BY ALL
), top AS (
  SELECT artist_id, CAST(row_number() OVER (PARTITION BY artist_id ORDER BY plays DESC, store_id) AS INTEGER) AS pos, store_id, plays
  FROM sp WHERE plays > 0 AND artist_id IS NOT NULL
), la AS (
  SELECT DISTINCT e.user_id, t.artist_id[1] AS artist_id
  FROM play_log e JOIN store_tracks t ON t.store_id = e.song_id
  WHERE e.plays > 0 AND t.artist_id[1] IS NOT NULL
), sizes AS (SELECT artist_id, count(*) AS n FROM la GROUP BY ALL),
pairs AS (
  SELECT a.artist_id, b.artist_id AS related_id, count(*) AS shared
  FROM la a JOIN la b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id GROUP BY ALL
), rel AS (
  SELECT p.artist_id,
         CAST(row_number() OVER (PARTITION BY p.artist_id ORDER BY p.shared / (sa.n + sb.n - p.shared) DESC, p.related_id) AS INTEGER) AS pos,
         p.related_id, p.shared / (sa.n + sb.n - p.shared) AS similarity, CAST(p.shared AS BIGINT) AS shared
  FROM pairs p JOIN sizes sa ON sa.artist_id = p.artist_id JOIN sizes sb ON sb.artist_id = p.related_id
), base AS (
  SELECT artist_id[1] AS artist_id, arg_min(artist, store_id) AS name,
         count(DISTINCT album_id) AS total_albums, list_sort(list(DISTINCT album_id)) AS albums
  FROM store_tracks WHERE artist_id[1] IS NOT NULL GROUP BY ALL
), tt AS (
  SELECT artist_id, list(store_id ORDER BY pos) AS top_tracks FROM top WHERE pos <= 5 GROUP BY ALL
), rr AS (
  SELECT artist_id, list(related_id ORDER BY pos) AS related FROM rel WHERE pos <= 5 GROUP BY ALL
)
SELECT b.artist_id, b.name, b.total_albums, b.albums, coalesce(tt.top_tracks, []) AS top_tracks,
       coalesce(rr.related, []) AS related
FROM base b LEFT JOIN tt USING (artist_id) LEFT JOIN rr USING (artist_id)
