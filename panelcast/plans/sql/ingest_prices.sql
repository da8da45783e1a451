-- needs: daily_dividends
-- Closed bars only; per (symbol, date) the earliest pull wins, ties by the least values, nulls first.
SELECT r.symbol, r.date, r.Open AS open, r.High AS high, r.Low AS low, r.Close AS close, r.Volume AS volume,
       dv.dividends
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date
                               ORDER BY fetched_at, pull_id, Close ASC NULLS FIRST, Open ASC NULLS FIRST,
                                        High ASC NULLS FIRST, Low ASC NULLS FIRST, Volume ASC NULLS FIRST) AS rn
  FROM (SELECT upper(trim(symbol)) AS symbol, CAST("Date" AS DATE) AS date, Open, High, Low, Close, Volume,
               pull_id, fetched_at
        FROM daily_bars
        WHERE CAST("Date" AS DATE) < CAST(timezone('UTC', fetched_at) AS DATE))
) r
LEFT JOIN daily_dividends dv ON r.symbol = dv.symbol AND r.date = dv.date
WHERE r.rn = 1
