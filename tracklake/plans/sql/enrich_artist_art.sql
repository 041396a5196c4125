WITH cache AS (
  SELECT artist_id[1] AS artist_id,
         arg_max(artist_art_ref[1].url, {'m': (CASE WHEN regexp_matches(last_modified_timestamp, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(last_modified_timestamp, ' \t') AS BIGINT) END), 'p': page, 's': slot}) AS art
  FROM track_feed WHERE len(artist_id) > 0 AND len(artist_art_ref) > 0 AND artist_id[1] IS NOT NULL
  GROUP BY ALL
), t AS (
  SELECT store_id, artist_id[1] AS artist_id, artist_art_ref[1].url AS own FROM store_tracks
), sa AS (SELECT artist_id, max(own) AS art FROM t GROUP BY ALL)
SELECT t.store_id, t.artist_id,
       CASE WHEN t.own IS NOT NULL THEN t.own WHEN t.artist_id IS NULL THEN 'default/artist.png'
            ELSE coalesce(c.art, sa.art, '') END AS artistart,
       (t.own IS NULL AND t.artist_id IS NOT NULL AND c.art IS NULL) AS cache_miss
FROM t LEFT JOIN cache c ON c.artist_id = t.artist_id LEFT JOIN sa ON sa.artist_id = t.artist_id
