WITH recs AS (
  SELECT artist_id[1] AS artist_id, artist_art_ref[1].url AS artistart,
         (CASE WHEN regexp_matches(last_modified_timestamp, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(last_modified_timestamp, ' \t') AS BIGINT) END) AS mod, page, slot
  FROM track_feed WHERE len(artist_id) > 0 AND len(artist_art_ref) > 0 AND artist_id[1] IS NOT NULL
)
SELECT artist_id, artistart FROM recs
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY mod DESC NULLS LAST, page DESC, slot DESC) = 1
