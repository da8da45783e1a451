-- needs: build_features
-- Latest forecast per (name, version, date, target) with its realised return.
SELECT f.name, f.version, f.symbol, f.date, f.target, f.predicted,
       CASE f.target WHEN 'return_2' THEN b.return_2 WHEN 'return_5' THEN b.return_5
                     WHEN 'return_14' THEN b.return_14 END AS actual
FROM (SELECT name, version, date, target,
             arg_max(upper(trim(symbol)), (scored_at, run_id)) AS symbol,
             arg_max(predicted, (scored_at, run_id)) AS predicted
      FROM forecasts GROUP BY name, version, date, target) f
LEFT JOIN build_features b ON f.symbol = b.symbol AND f.date = b.date
WHERE f.predicted IS NOT NULL AND NOT isnan(f.predicted)
