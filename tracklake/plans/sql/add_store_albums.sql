WITH asked AS (
  SELECT m.user_id, t.album_id, min(epoch_us(m.sent_ts)) AS created
  FROM mutation_log m JOIN store_tracks t ON t.store_id = CASE WHEN json_valid(m.payload) THEN m.payload->>'$.storeId' END
  WHERE m.response_code = 'OK' AND m.batch_error IS NULL AND m.target = 'track' AND m.op = 'create'
  GROUP BY ALL
)
SELECT a.user_id, t.store_id, md5(a.user_id || ':' || a.album_id || ':' || t.store_id) AS song_id, t.album_id, t.title, t.artist, t.album,
       coalesce(t.album_artist, t.artist) AS album_artist, CAST(8 AS INTEGER) AS type, a.created AS creation_date,
       coalesce(CAST(trunc((CASE WHEN regexp_matches(t.duration_millis, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(t.duration_millis, ' \t') AS BIGINT) END) / 1000) AS BIGINT), 0) AS duration,
       coalesce(t.album_art_ref[1].url, 'default/album.png') AS albumart, t.artist || ' - ' || t.title AS display_name
FROM asked a JOIN store_tracks t USING (album_id)
