WITH ack AS (
  SELECT * FROM mutation_log
  WHERE response_code = 'OK' AND batch_error IS NULL AND json_valid(payload)
), adds AS (
  SELECT user_id, response_id, payload->>'$.storeId' AS store_id, epoch_us(sent_ts) AS created
  FROM ack WHERE target = 'track' AND op = 'create' AND response_id IS NOT NULL
)
SELECT a.user_id, a.response_id AS song_id, t.store_id, t.title, t.artist, t.album,
       coalesce(t.album_artist, t.artist) AS album_artist, CAST(8 AS INTEGER) AS type,
       a.created AS creation_date, coalesce(CAST(trunc((CASE WHEN regexp_matches(t.duration_millis, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(t.duration_millis, ' \t') AS BIGINT) END) / 1000) AS BIGINT), 0) AS duration,
       coalesce(t.album_art_ref[1].url, 'default/album.png') AS albumart,
       t.artist || ' - ' || t.title AS display_name
FROM adds a JOIN store_tracks t ON t.store_id = a.store_id
