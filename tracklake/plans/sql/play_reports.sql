WITH ev AS (SELECT DISTINCT * FROM play_log)
SELECT user_id, song_id, CAST(sum(plays) AS BIGINT) AS incremental_plays,
       CAST(floor(max(epoch_us(event_ts)) / 1000) AS BIGINT) AS last_play_time_millis,
       CAST(CASE WHEN starts_with(song_id, 'T') THEN 2 ELSE 1 END AS INTEGER) AS type,
       list_sort(flatten(list(list_resize([epoch_us(event_ts)], greatest(plays, 0), epoch_us(event_ts))))) AS track_events
FROM ev GROUP BY user_id, song_id
