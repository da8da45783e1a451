-- needs: ingest_prices
-- as_of: the day after the newest UTC fetch day of the raw pulls.
WITH p AS (SELECT CAST(max(CAST(timezone('UTC', fetched_at) AS DATE)) + 1 AS DATE) AS as_of FROM daily_bars),
l AS (
  SELECT upper(trim(symbol)) AS symbol, min(history_start) AS history_start
  FROM tickers, p WHERE delisted_on IS NULL OR delisted_on > p.as_of GROUP BY 1
), s AS (SELECT symbol, max(date) AS last_date FROM ingest_prices GROUP BY 1)
SELECT l.symbol, CAST(coalesce(s.last_date + 1, l.history_start) AS DATE) AS start_date,
       CAST(p.as_of - 1 AS DATE) AS end_date, '1d' AS interval
FROM l LEFT JOIN s ON l.symbol = s.symbol, p
WHERE coalesce(s.last_date + 1, l.history_start) <= p.as_of - 1
