-- needs: ingest_prices
-- Rolling indicators as windows; EMA12/EMA26 of close and EMA9 of MACD by a recursive pass per symbol.
-- An EMA starts at the first non-null input; a null input repeats it and lets it age (g counts nulls in a row).
-- MACD has a value wherever the averages have one, so its signal line has no gaps.
WITH RECURSIVE b AS MATERIALIZED (
  SELECT symbol, date, open, high, low, close, volume,
         row_number() OVER (PARTITION BY symbol ORDER BY date) AS i
  FROM ingest_prices),
ema AS (
  SELECT symbol, i, close AS s12, close AS s26, 0 AS g, close - close AS macd, close - close AS sig FROM b WHERE i = 1
  UNION ALL
  SELECT symbol, i, s12, s26, g, s12 - s26, coalesce(0.8 * sig + 0.2 * (s12 - s26), s12 - s26)
  FROM (
    SELECT b.symbol, b.i, e.sig,
           CASE WHEN b.close IS NULL THEN e.s12 WHEN e.s12 IS NULL THEN b.close
                ELSE (pow(11.0 / 13, e.g + 1) * e.s12 + 2.0 / 13 * b.close) / (pow(11.0 / 13, e.g + 1) + 2.0 / 13)
           END AS s12,
           CASE WHEN b.close IS NULL THEN e.s26 WHEN e.s26 IS NULL THEN b.close
                ELSE (pow(25.0 / 27, e.g + 1) * e.s26 + 2.0 / 27 * b.close) / (pow(25.0 / 27, e.g + 1) + 2.0 / 27)
           END AS s26,
           CASE WHEN b.close IS NULL THEN e.g + 1 ELSE 0 END AS g
    FROM ema e JOIN b ON b.symbol = e.symbol AND b.i = e.i + 1)),
w AS (
  SELECT *,
    CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS MA5,
    CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS MA10,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS MA20,
    CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS price_change,
    CASE WHEN lag(volume) OVER w <> 0 THEN CAST(volume AS DOUBLE) / CAST(lag(volume) OVER w AS DOUBLE) - 1 END
      AS volume_change,
    CASE WHEN count(*) OVER w14 = 14 THEN
      CASE WHEN avg(greatest(-d, 0.0)) OVER w14 = 0 AND avg(greatest(d, 0.0)) OVER w14 > 0 THEN 100.0
           WHEN avg(greatest(-d, 0.0)) OVER w14 > 0
           THEN 100.0 - 100.0 / (1.0 + avg(greatest(d, 0.0)) OVER w14 / avg(greatest(-d, 0.0)) OVER w14) END END
      AS RSI,
    CASE WHEN count(tr) OVER w14 = 14 THEN avg(tr) OVER w14 END AS ATR,
    CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END AS volatility,
    CASE WHEN count(close) OVER w20 = 20 AND max(close) OVER w20 <> min(close) OVER w20
         THEN (close - min(close) OVER w20) / (max(close) OVER w20 - min(close) OVER w20) END AS price_position
  FROM (SELECT *, coalesce(close - lag(close) OVER w, 0.0) AS d,
               greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) AS tr
        FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date))
  WINDOW w AS (PARTITION BY symbol ORDER BY date),
         w5 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w10 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT w.symbol, w.date, w.open, w.high, w.low, w.close, w.volume, w.MA5, w.MA10, w.MA20, w.price_change,
       w.volume_change, w.RSI, w.ATR, e.macd AS MACD, e.sig AS MACD_signal, e.macd - e.sig AS MACD_histogram,
       w.volatility, w.price_position
FROM w JOIN ema e ON w.symbol = e.symbol AND w.i = e.i
WHERE w.open IS NOT NULL AND w.high IS NOT NULL AND w.low IS NOT NULL AND w.close IS NOT NULL
  AND w.volume IS NOT NULL AND w.MA5 IS NOT NULL AND w.MA10 IS NOT NULL AND w.MA20 IS NOT NULL
  AND w.price_change IS NOT NULL AND w.volume_change IS NOT NULL AND w.RSI IS NOT NULL AND w.ATR IS NOT NULL
  AND e.macd IS NOT NULL AND e.sig IS NOT NULL AND w.volatility IS NOT NULL AND w.price_position IS NOT NULL
