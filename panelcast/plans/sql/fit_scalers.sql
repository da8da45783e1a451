-- needs: split_rows
SELECT symbol, name, avg(x) AS mean,
       CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM (UNPIVOT (SELECT symbol, split, CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high,
                      CAST(low AS DOUBLE) AS low, CAST(close AS DOUBLE) AS close, CAST(volume AS DOUBLE) AS volume,
                      CAST(year AS DOUBLE) AS year, CAST(month AS DOUBLE) AS month, CAST(day AS DOUBLE) AS day,
                      dividends, ma20, rsi14, ATR, return_2_signal, return_5_signal, return_14_signal, confidence,
                      return_2, return_5, return_14
               FROM split_rows WHERE split = 'train')
      ON COLUMNS(* EXCLUDE (symbol, split)) INTO NAME name VALUE x)
GROUP BY symbol, name
