-- needs: split_rows
SELECT symbol, split, date, x, y FROM (
  SELECT symbol, split, date,
         list([CAST(open AS DOUBLE), CAST(high AS DOUBLE), CAST(low AS DOUBLE), CAST(close AS DOUBLE),
               CAST(volume AS DOUBLE), CAST(year AS DOUBLE), CAST(month AS DOUBLE), CAST(day AS DOUBLE)])
           OVER (PARTITION BY symbol, split ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS x,
         [return_2, return_5, return_14] AS y
  FROM split_rows) WHERE len(x) = 30
