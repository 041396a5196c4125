SELECT batch_id, min(user_id) AS user_id, count(*) AS n_mutations,
       count(*) FILTER (WHERE response_code = 'OK') AS n_ok,
       count(*) FILTER (WHERE response_code = 'CONFLICT') AS n_conflict,
       count(*) FILTER (WHERE response_code IS NULL OR response_code NOT IN ('OK', 'CONFLICT')) AS n_failed,
       bool_and(batch_error IS NULL AND coalesce(response_code IN ('OK', 'CONFLICT'), false)) AS success
FROM mutation_log GROUP BY batch_id
