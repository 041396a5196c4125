WITH m AS (
  SELECT * FROM song_catalog WHERE translate(album, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%' || translate(replace('rumor', '%', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%' OR translate(album_artist, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%' || translate(replace('rumor', '%', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%'
), g AS (
  SELECT user_id, album AS name, artist,
         arg_max_null(artistart, {'a': albumart, 's': song_id}) AS artistart, max(albumart) AS albumart
  FROM m GROUP BY user_id, album, artist
)
SELECT user_id, pos, name, artist, artistart, albumart FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY name NULLS FIRST, artist NULLS FIRST) AS INTEGER) AS pos FROM g)
WHERE pos <= 10
