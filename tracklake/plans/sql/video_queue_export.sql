WITH lst AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY display_name NULLS FIRST, song_id) AS INTEGER) AS pos,
         song_id
  FROM song_catalog WHERE videoid IS NOT NULL
), meta AS (
  SELECT * FROM song_catalog QUALIFY row_number() OVER (PARTITION BY user_id, song_id ORDER BY song_id) = 1
)
SELECT l.user_id, l.pos, l.song_id, m.display_name AS label, m.albumart AS art, m.artistart AS fanart,
       'plugin://plugin.video.youtube/play/?video_id=' || m.videoid AS url
FROM lst l LEFT JOIN meta m USING (user_id, song_id)
