-- needs: build_features, scored_forecasts, recover_run_params
WITH m AS (
  SELECT v.name, v.version, p.symbol, p.weight_decay AS d, p.target_columns AS t, p.start_date, p.end_date
  FROM (SELECT name, version, arg_max(run_id, created_at) AS run_id FROM model_versions GROUP BY 1, 2) v
  JOIN recover_run_params p ON v.run_id = p.run_id
), s AS (
  SELECT m.name, m.version, stddev_pop(b.return_2) AS s2, stddev_pop(b.return_5) AS s5,
         stddev_pop(b.return_14) AS s14
  FROM m JOIN build_features b ON b.symbol = m.symbol AND b.date BETWEEN m.start_date AND m.end_date
  WHERE (NOT list_contains(m.t, 'return_2') OR b.return_2 IS NOT NULL)
    AND (NOT list_contains(m.t, 'return_5') OR b.return_5 IS NOT NULL)
    AND (NOT list_contains(m.t, 'return_14') OR b.return_14 IS NOT NULL)
  GROUP BY 1, 2
), r AS (
  SELECT f.name, f.version, f.date, len(m.t) AS k, list_position(m.t, f.target) - 1 AS i, m.d,
         f.predicted, f.actual,
         CASE f.target WHEN 'return_2' THEN s.s2 WHEN 'return_5' THEN s.s5 WHEN 'return_14' THEN s.s14 END AS sd
  FROM scored_forecasts f JOIN m ON f.name = m.name AND f.version = m.version
  LEFT JOIN s ON f.name = s.name AND f.version = s.version
  WHERE f.actual IS NOT NULL AND list_position(m.t, f.target) > 0
), per_date AS (
  SELECT name, version, date, any_value(k) AS k, count(*) AS n,
         sum(CASE WHEN i = k - 1 THEN (1 - d) ^ (k - 1) ELSE d * (1 - d) ^ i END
             * ((predicted - actual) / CASE WHEN sd IS NULL OR sd = 0 THEN 1.0 ELSE sd END) ^ 2) AS loss
  FROM r GROUP BY 1, 2, 3
)
SELECT name, version, avg(loss) AS val_loss, avg(loss) / any_value(k) AS train_loss,
       CAST(count(*) AS BIGINT) AS n_dates
FROM per_date WHERE n = k GROUP BY name, version
