WITH steps AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, series_id ORDER BY changed_ts, change_id) AS k
  FROM podcast_prefs
)
SELECT user_id, series_id,
  coalesce(arg_max(action = 'subscribe', k) FILTER (WHERE action IN ('subscribe', 'unsubscribe')), false) AS subscribed,
  coalesce(arg_max(CASE WHEN action = 'unsubscribe' THEN false ELSE notify_on_new_episode END, k)
           FILTER (WHERE action = 'unsubscribe' OR (action IN ('subscribe', 'edit') AND notify_on_new_episode IS NOT NULL)),
           false) AS notify_on_new_episode
FROM steps GROUP BY ALL
