-- needs: run_metric_history, recover_run_params, early_stop_epochs, best_epochs
WITH rt AS (
  SELECT p.run_id, p.symbol, p.target_columns[1] AS target, p.data_period
  FROM model_runs r JOIN recover_run_params p ON r.run_id = p.run_id
  WHERE r.tags['run_type'] = 'retrain' AND r.status = 'FINISHED'),
ev AS (
  SELECT symbol, data_version, arg_max(run_id, (start_time, run_id)) AS eval_run,
         arg_max(TRY_CAST(evaluated_version AS INTEGER), (start_time, run_id)) AS old_version
  FROM (SELECT run_id, start_time, upper(trim(tags['stock'])) AS symbol, tags['data_version'] AS data_version,
               tags['evaluated_version'] AS evaluated_version
        FROM model_runs WHERE tags['evaluation_type'] = 'post_deployment_test')
  GROUP BY symbol, data_version),
x AS (
  SELECT rt.*, b.value AS new_loss, ev.old_version,
         (SELECT arg_min(h.value, h.step) FROM run_metric_history h
          WHERE h.run_id = ev.eval_run AND h.key = 'final_' || rt.target || '_test_loss') AS old_loss
  FROM rt
  LEFT JOIN best_epochs b ON b.run_id = rt.run_id AND b.key = 'final_' || rt.target || '_test_loss'
  LEFT JOIN ev ON ev.symbol = rt.symbol AND ev.data_version = rt.data_period)
SELECT run_id, symbol, target, new_loss, old_loss, old_version,
       CASE WHEN old_loss IS NOT NULL THEN coalesce(new_loss < old_loss, false) ELSE new_loss IS NOT NULL END
         AS nominated
FROM x
