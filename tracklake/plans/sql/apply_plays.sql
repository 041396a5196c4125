WITH ev AS (SELECT DISTINCT * FROM play_log),
tot AS (SELECT user_id, song_id, sum(plays) AS p, max(epoch_us(event_ts)) AS l FROM ev GROUP BY ALL)
SELECT s.user_id, s.song_id, CAST(s.playcount + coalesce(t.p, 0) AS BIGINT) AS playcount,
       CAST(greatest(s.last_played, coalesce(t.l, s.last_played)) AS BIGINT) AS last_played
FROM song_catalog s LEFT JOIN tot t USING (user_id, song_id)
