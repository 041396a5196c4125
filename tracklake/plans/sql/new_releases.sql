WITH albums AS (
  SELECT album_id,
         arg_min(album, {'d': disc_number, 't': track_number, 's': store_id}) AS name,
         arg_min_null(year, {'d': disc_number, 't': track_number, 's': store_id}) AS year,
         arg_min_null(genre, {'d': disc_number, 't': track_number, 's': store_id}) AS genre
  FROM store_tracks GROUP BY album_id
)
SELECT CAST(row_number() OVER (ORDER BY year DESC NULLS LAST, album_id) AS INTEGER) AS pos, album_id, name, year, genre
FROM albums ORDER BY year DESC NULLS LAST, album_id LIMIT 50
