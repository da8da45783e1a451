-- needs: run_metric_history, recover_run_params, early_stop_epochs
WITH mon AS (SELECT run_id, monitored, stop_step FROM early_stop_epochs),
best AS (
  SELECT h.run_id, arg_min(h.step, (h.value, h.step)) AS best_step
  FROM run_metric_history h JOIN mon m ON h.run_id = m.run_id AND h.key = m.monitored
  WHERE h.step >= 1 AND NOT isnan(h.value) AND (m.stop_step IS NULL OR h.step <= m.stop_step)
  GROUP BY h.run_id)
SELECT h.run_id, 'final_' || h.key AS key, CAST(b.best_step AS BIGINT) AS best_step, h.value
FROM run_metric_history h JOIN best b ON h.run_id = b.run_id AND h.step = b.best_step
WHERE NOT starts_with(h.key, 'final_')
