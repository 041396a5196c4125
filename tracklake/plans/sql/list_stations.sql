SELECT user_id, id AS station_id, name,
       CASE seed.seed_type WHEN 2 THEN 'track' WHEN 3 THEN 'artist' WHEN 5 THEN 'genre' WHEN 9 THEN 'curated' END AS seed_kind,
       CASE seed.seed_type WHEN 2 THEN seed.track_id WHEN 3 THEN seed.artist_id WHEN 5 THEN seed.genre_id
            WHEN 9 THEN seed.curated_station_id END AS seed_id,
       CASE WHEN len(composite_art_refs) > 0 THEN composite_art_refs[1].url ELSE image_urls[1].url END AS image
FROM station_feed WHERE id IS NOT NULL AND NOT coalesce(deleted, false)
