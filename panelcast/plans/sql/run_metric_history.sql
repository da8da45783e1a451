SELECT run_id, key, step, arg_max(value, (logged_at, CASE WHEN isnan(value) THEN 1 ELSE 0 END, value)) AS value,
       CAST(count(*) AS BIGINT) AS times_logged, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM run_metrics GROUP BY run_id, key, step
