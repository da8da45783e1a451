-- needs: ingest_prices, latest_signals
SELECT f.symbol, f.date, f.open, f.high, f.low, f.close, f.volume, f.dividends, f.year, f.month, f.day,
       f.ma20, f.rsi14, f.ATR, f.return_2, f.return_5, f.return_14,
       coalesce(s.return_2_signal, 0.0) * CASE WHEN s.symbol IS NULL THEN NULL ELSE 1 END AS return_2_signal,
       coalesce(s.return_5_signal, 0.0) * CASE WHEN s.symbol IS NULL THEN NULL ELSE 1 END AS return_5_signal,
       coalesce(s.return_14_signal, 0.0) * CASE WHEN s.symbol IS NULL THEN NULL ELSE 1 END AS return_14_signal,
       coalesce(s.confidence, 0.0) * CASE WHEN s.symbol IS NULL THEN NULL ELSE 1 END AS confidence
FROM (
  SELECT *,
    CASE WHEN close <> 0 THEN (lead(close, 2) OVER w - close) / close END AS return_2,
    CASE WHEN close <> 0 THEN (lead(close, 5) OVER w - close) / close END AS return_5,
    CASE WHEN close <> 0 THEN (lead(close, 14) OVER w - close) / close END AS return_14
  FROM (
    SELECT symbol, date,
      last_value(open IGNORE NULLS) OVER u AS open, last_value(high IGNORE NULLS) OVER u AS high,
      last_value(low IGNORE NULLS) OVER u AS low, last_value(close IGNORE NULLS) OVER u AS close,
      last_value(volume IGNORE NULLS) OVER u AS volume, last_value(dividends IGNORE NULLS) OVER u AS dividends,
      year, month, day,
      last_value(ma20 IGNORE NULLS) OVER u AS ma20, last_value(rsi14 IGNORE NULLS) OVER u AS rsi14,
      last_value(ATR IGNORE NULLS) OVER u AS ATR
    FROM (
      SELECT symbol, date, open, high, low, close, volume, coalesce(dividends, 0.0) AS dividends,
        CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
        CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma20,
        CASE WHEN count(*) OVER w14 = 14 THEN
          CASE WHEN avg(greatest(-delta, 0.0)) OVER w14 = 0 AND avg(greatest(delta, 0.0)) OVER w14 > 0 THEN 100.0
               WHEN avg(greatest(-delta, 0.0)) OVER w14 > 0
               THEN 100.0 - 100.0 / (1.0 + avg(greatest(delta, 0.0)) OVER w14 / avg(greatest(-delta, 0.0)) OVER w14)
          END END AS rsi14,
        CASE WHEN count(tr) OVER w14 = 14 THEN avg(tr) OVER w14 END AS ATR
      FROM (
        SELECT *, coalesce(close - lag(close) OVER w, 0.0) AS delta,
               greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) AS tr
        FROM ingest_prices
        WINDOW w AS (PARTITION BY symbol ORDER BY date))
      WINDOW w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
             w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
    WINDOW u AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
  WINDOW w AS (PARTITION BY symbol ORDER BY date)) f
LEFT JOIN latest_signals s ON f.symbol = s.symbol AND f.date = s.date
