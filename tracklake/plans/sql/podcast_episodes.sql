WITH subs AS (
  SELECT user_id, series_id,
    coalesce(arg_max(action = 'subscribe', {'t': changed_ts, 'c': change_id}) FILTER (WHERE action IN ('subscribe', 'unsubscribe')), false) AS subscribed
  FROM podcast_prefs GROUP BY ALL
), live AS (
  SELECT series_id, episode_id, (CASE WHEN regexp_matches(publication_timestamp_millis, '^[ \t]*[+-]?[0-9]+[ \t]*$') THEN TRY_CAST(trim(publication_timestamp_millis, ' \t') AS BIGINT) END) AS t FROM podcast_episodes WHERE NOT coalesce(deleted, false)
), lists AS (
  SELECT series_id, count(*) AS n_total,
         list(episode_id ORDER BY t DESC NULLS LAST, episode_id) AS eps
  FROM live GROUP BY ALL
)
SELECT s.user_id, s.series_id, CAST(coalesce(l.n_total, 0) AS BIGINT) AS n_total, coalesce(l.eps[1:50], []) AS episodes
FROM subs s LEFT JOIN lists l USING (series_id) WHERE s.subscribed
