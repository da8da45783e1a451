-- needs: run_metric_history, recover_run_params
-- The early-stopping rule replayed step by step (a stale loss exceeds best * 0.999; NaN compares false).
WITH RECURSIVE mon AS (
  SELECT run_id, CASE WHEN bool_or(key = 'val_loss') THEN 'val_loss' ELSE 'train_loss' END AS monitored
  FROM run_metric_history WHERE step >= 1 AND key IN ('val_loss', 'train_loss') GROUP BY run_id),
s AS (
  SELECT h.run_id, h.step, h.value, row_number() OVER (PARTITION BY h.run_id ORDER BY h.step) AS i
  FROM run_metric_history h JOIN mon m ON h.run_id = m.run_id AND h.key = m.monitored WHERE h.step >= 1),
p AS (
  SELECT m.run_id, m.monitored, coalesce(CAST(floor(r.num_epochs / 10) AS INTEGER), 10) AS patience
  FROM mon m LEFT JOIN recover_run_params r ON m.run_id = r.run_id),
rec AS (
  SELECT s.run_id, s.i, s.value AS best, 0 AS cnt, CAST(NULL AS BIGINT) AS stop FROM s WHERE s.i = 1
  UNION ALL
  SELECT r.run_id, s.i,
         CASE WHEN NOT isnan(s.value) AND NOT isnan(r.best) AND s.value > r.best * 0.999 THEN r.best ELSE s.value END,
         CASE WHEN NOT isnan(s.value) AND NOT isnan(r.best) AND s.value > r.best * 0.999 THEN r.cnt + 1 ELSE 0 END,
         CASE WHEN NOT isnan(s.value) AND NOT isnan(r.best) AND s.value > r.best * 0.999
                   AND r.cnt + 1 >= p.patience THEN s.step END
  FROM rec r JOIN s ON s.run_id = r.run_id AND s.i = r.i + 1 JOIN p ON p.run_id = r.run_id
  WHERE r.stop IS NULL)
SELECT p.run_id, p.monitored, p.patience, (SELECT max(stop) FROM rec WHERE rec.run_id = p.run_id) AS stop_step,
       (SELECT CAST(count(*) AS BIGINT) FROM s WHERE s.run_id = p.run_id) AS epochs_logged
FROM p
