-- needs: scored_forecasts
SELECT name, version, symbol, date, target, predicted, actual, abs(predicted - actual) AS error,
       abs(predicted - actual) / abs(actual) AS error_pct,
       CASE WHEN predicted * actual > 0 THEN 1.0 ELSE 0.0 END AS direction_correct
FROM scored_forecasts WHERE actual IS NOT NULL AND actual <> 0
