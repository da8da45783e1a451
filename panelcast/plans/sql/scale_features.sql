-- needs: split_rows, fit_scalers
SELECT u.symbol, u.date, u.name, u.split, (u.x - f.mean) / f.scale AS value
FROM (UNPIVOT (SELECT symbol, date, split, CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high,
                      CAST(low AS DOUBLE) AS low, CAST(close AS DOUBLE) AS close, CAST(volume AS DOUBLE) AS volume,
                      CAST(year AS DOUBLE) AS year, CAST(month AS DOUBLE) AS month, CAST(day AS DOUBLE) AS day,
                      dividends, ma20, rsi14, ATR, return_2_signal, return_5_signal, return_14_signal, confidence,
                      return_2, return_5, return_14
               FROM split_rows)
      ON COLUMNS(* EXCLUDE (symbol, date, split)) INTO NAME name VALUE x) u
JOIN fit_scalers f ON u.symbol = f.symbol AND u.name = f.name
