-- needs: ingest_prices
SELECT symbol, date, close, label FROM (
  SELECT symbol, date, close, lead(close) OVER w AS label, lead(date) OVER w AS next_date
  FROM ingest_prices WINDOW w AS (PARTITION BY symbol ORDER BY date)) WHERE next_date IS NOT NULL
