SELECT user_id, pos, song_id, display_name FROM (
  SELECT user_id, song_id, display_name,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY display_name, song_id) AS INTEGER) AS pos
  FROM song_catalog WHERE translate(display_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%' || translate(replace('hollow', '%', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%')
WHERE pos <= 10
