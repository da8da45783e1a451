WITH r AS (SELECT upper(trim(symbol)) AS symbol, scope, slice_start, slice_end, status FROM news_responses),
span AS (SELECT symbol, scope, min(slice_start) AS lo, max(slice_end) AS hi FROM r GROUP BY 1, 2),
cal AS (SELECT symbol, scope, CAST(d AS DATE) AS date FROM span, generate_series(lo, hi, INTERVAL 1 DAY) g(d))
SELECT c.symbol, c.scope, c.date FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.status = 200 AND r.symbol = c.symbol AND r.scope = c.scope
                  AND c.date BETWEEN r.slice_start AND r.slice_end)
