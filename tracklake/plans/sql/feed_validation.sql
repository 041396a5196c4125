WITH recs AS (SELECT *, coalesce(deleted, false) AS del FROM track_feed)
SELECT user_id, page, slot, 'id' AS field, 'missing' AS problem, CAST(NULL AS VARCHAR) AS value FROM recs WHERE id IS NULL AND store_id IS NULL AND track_id IS NULL
UNION ALL
SELECT user_id, page, slot, 'last_modified_timestamp' AS field, 'mistyped' AS problem, CAST(last_modified_timestamp AS VARCHAR) AS value FROM recs WHERE (CASE WHEN regexp_matches(last_modified_timestamp, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(last_modified_timestamp, ' \t') AS BIGINT) END) IS NULL
UNION ALL
SELECT user_id, page, slot, 'title' AS field, 'missing' AS problem, CAST(NULL AS VARCHAR) AS value FROM recs WHERE NOT del AND title IS NULL AND name IS NULL
UNION ALL
SELECT user_id, page, slot, 'artist' AS field, 'missing' AS problem, CAST(NULL AS VARCHAR) AS value FROM recs WHERE NOT del AND artist IS NULL
UNION ALL
SELECT user_id, page, slot, 'album' AS field, 'missing' AS problem, CAST(NULL AS VARCHAR) AS value FROM recs WHERE NOT del AND album IS NULL
UNION ALL
SELECT user_id, page, slot, 'title' AS field, 'blank' AS problem, CAST(title AS VARCHAR) AS value FROM recs WHERE NOT del AND (title IS NOT NULL AND regexp_matches(title, '^\s*$'))
UNION ALL
SELECT user_id, page, slot, 'artist' AS field, 'blank' AS problem, CAST(artist AS VARCHAR) AS value FROM recs WHERE NOT del AND (artist IS NOT NULL AND regexp_matches(artist, '^\s*$'))
UNION ALL
SELECT user_id, page, slot, 'album' AS field, 'blank' AS problem, CAST(album AS VARCHAR) AS value FROM recs WHERE NOT del AND (album IS NOT NULL AND regexp_matches(album, '^\s*$'))
UNION ALL
SELECT user_id, page, slot, 'rating' AS field, 'mistyped' AS problem, CAST(rating AS VARCHAR) AS value FROM recs WHERE NOT del AND rating IS NOT NULL AND (CASE WHEN regexp_matches(rating, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(rating, ' \t') AS BIGINT) END) IS NULL
UNION ALL
SELECT user_id, page, slot, 'track_type' AS field, 'mistyped' AS problem, CAST(track_type AS VARCHAR) AS value FROM recs WHERE NOT del AND track_type IS NOT NULL AND (CASE WHEN regexp_matches(track_type, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(track_type, ' \t') AS BIGINT) END) IS NULL
UNION ALL
SELECT user_id, page, slot, 'duration_millis' AS field, 'mistyped' AS problem, CAST(duration_millis AS VARCHAR) AS value FROM recs WHERE NOT del AND duration_millis IS NOT NULL AND (CASE WHEN regexp_matches(duration_millis, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(duration_millis, ' \t') AS BIGINT) END) IS NULL
UNION ALL
SELECT user_id, page, slot, 'creation_timestamp' AS field, 'mistyped' AS problem, CAST(creation_timestamp AS VARCHAR) AS value FROM recs WHERE NOT del AND creation_timestamp IS NOT NULL AND (CASE WHEN regexp_matches(creation_timestamp, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(creation_timestamp, ' \t') AS BIGINT) END) IS NULL
UNION ALL
SELECT user_id, page, slot, 'recent_timestamp' AS field, 'mistyped' AS problem, CAST(recent_timestamp AS VARCHAR) AS value FROM recs WHERE NOT del AND recent_timestamp IS NOT NULL AND (CASE WHEN regexp_matches(recent_timestamp, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(recent_timestamp, ' \t') AS BIGINT) END) IS NULL
UNION ALL
SELECT user_id, page, slot, 'rating' AS field, 'out_of_range' AS problem, CAST(rating AS VARCHAR) AS value FROM recs WHERE NOT del AND ((CASE WHEN regexp_matches(rating, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(rating, ' \t') AS BIGINT) END) < 0 OR (CASE WHEN regexp_matches(rating, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(rating, ' \t') AS BIGINT) END) > 5)
UNION ALL
SELECT user_id, page, slot, 'track_type' AS field, 'out_of_range' AS problem, CAST(track_type AS VARCHAR) AS value FROM recs WHERE NOT del AND (CASE WHEN regexp_matches(track_type, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(track_type, ' \t') AS BIGINT) END) NOT IN (6, 7, 8)
