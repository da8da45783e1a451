-- Dividend per symbol and local exchange date; the earliest pull wins.
SELECT symbol, date, dividends FROM (
  SELECT e.symbol, e.date, e.Dividends AS dividends,
         row_number() OVER (PARTITION BY e.symbol, e.date
                            ORDER BY e.fetched_at, e.pull_id, e.Dividends ASC NULLS LAST) AS rn
  FROM (
    SELECT upper(trim(d.symbol)) AS symbol, CAST(timezone(t.exchange_tz, d."Date") AS DATE) AS date,
           d.Dividends, d.pull_id, d.fetched_at, t.history_start
    FROM dividend_events d
    JOIN (SELECT symbol, exchange_tz, history_start FROM (
            SELECT upper(trim(symbol)) AS symbol, exchange_tz, history_start,
                   row_number() OVER (PARTITION BY upper(trim(symbol)) ORDER BY history_start, exchange_tz) AS rn
            FROM tickers) WHERE rn = 1) t
      ON upper(trim(d.symbol)) = t.symbol
  ) e
  WHERE e.date >= e.history_start
) WHERE rn = 1
