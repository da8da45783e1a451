-- needs: scored_forecasts
SELECT name, version, target, avg((predicted - actual) ^ 2) AS mse, sqrt(avg((predicted - actual) ^ 2)) AS rmse,
       avg(abs(predicted - actual)) AS mae,
       avg(CASE WHEN (predicted > 0) = (actual > 0) THEN 1.0 ELSE 0.0 END) AS direction_acc,
       CAST(count(*) AS BIGINT) AS n
FROM scored_forecasts WHERE actual IS NOT NULL GROUP BY name, version, target
