WITH st AS (
  SELECT user_id, id AS station_id, seed FROM station_feed WHERE id IS NOT NULL AND NOT coalesce(deleted, false)
), t AS (SELECT store_id, album_id, genre, artist_id[1] AS artist_id FROM store_tracks),
g AS (SELECT node_id, name FROM browse_nodes WHERE tree = 'genre'),
c AS (
  SELECT st.user_id, st.station_id, t.store_id AS track_id FROM st JOIN t s ON s.store_id = st.seed.track_id JOIN t ON t.artist_id = s.artist_id WHERE st.seed.seed_type = 2
  UNION SELECT st.user_id, st.station_id, t.store_id FROM st JOIN t ON t.artist_id = st.seed.artist_id WHERE st.seed.seed_type = 3
  UNION SELECT st.user_id, st.station_id, t.store_id FROM st JOIN t ON t.album_id = st.seed.album_id WHERE st.seed.seed_type = 4
  UNION SELECT st.user_id, st.station_id, t.store_id FROM st JOIN g ON g.node_id = st.seed.genre_id JOIN t ON t.genre = g.name WHERE st.seed.seed_type = 5
  UNION SELECT st.user_id, st.station_id, s.song_id FROM st JOIN song_catalog s ON s.user_id = st.user_id WHERE st.seed.seed_type = 6
), recent AS (
  SELECT DISTINCT user_id, song_id FROM play_log
  WHERE epoch_us(event_ts) >= 1782864000000000 - CAST(86400 AS BIGINT) * 1000000 AND epoch_us(event_ts) < 1782864000000000
), ranked AS (
  SELECT c.user_id, c.station_id,
         CAST(row_number() OVER (PARTITION BY c.user_id, c.station_id ORDER BY md5('7:' || c.station_id || ':' || c.track_id), c.track_id) AS INTEGER) AS pos,
         c.track_id
  FROM c WHERE NOT EXISTS (SELECT 1 FROM recent r WHERE r.user_id = c.user_id AND r.song_id = c.track_id)
)
SELECT * FROM ranked WHERE pos <= 25
