WITH RECURSIVE la AS (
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
), edges AS (
  SELECT artist_id AS src, related_id AS dst FROM rel WHERE pos <= 10
), walk(artist_id, reached_id, hops) AS (
  SELECT src, dst, 1 FROM edges
  UNION
  SELECT w.artist_id, e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.reached_id WHERE w.hops < 2
)
SELECT artist_id, reached_id, CAST(min(hops) AS INTEGER) AS hops FROM walk
WHERE artist_id <> reached_id GROUP BY ALL
