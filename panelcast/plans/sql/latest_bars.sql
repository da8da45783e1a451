-- needs: ingest_prices
SELECT symbol, date, CAST(rn AS INTEGER) AS rn, open, high, low, close, volume, dividends FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM ingest_prices) WHERE rn <= 5
