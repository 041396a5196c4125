WITH ev AS (SELECT DISTINCT * FROM play_log)
SELECT user_id, song_id, CAST(sum(plays) AS BIGINT) AS plays, max(epoch_us(event_ts)) AS last_played_us,
       count(*) AS events
FROM ev GROUP BY user_id, song_id
