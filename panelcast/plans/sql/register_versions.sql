-- needs: run_metric_history, recover_run_params, early_stop_epochs, best_epochs, nominate_challengers
SELECT n.name, CAST(coalesce(v.top, 0) + row_number() OVER (PARTITION BY n.name ORDER BY n.start_time, n.run_id)
                    AS INTEGER) AS version,
       n.run_id, 'None' AS stage, 'champion' AS alias
FROM (SELECT c.run_id, lower(c.symbol) || '_lstm' AS name, r.start_time
      FROM nominate_challengers c JOIN model_runs r ON c.run_id = r.run_id
      WHERE c.nominated AND c.run_id NOT IN (SELECT run_id FROM model_versions)) n
LEFT JOIN (SELECT name, max(version) AS top FROM model_versions GROUP BY name) v ON n.name = v.name
