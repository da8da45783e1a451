-- needs: forecast_errors
SELECT name, version, target, avg(error) AS mae, avg(direction_correct) AS direction_accuracy,
       CAST(count(*) AS BIGINT) AS n, min(date) AS first_date, max(date) AS last_date
FROM forecast_errors GROUP BY name, version, target
