-- Per-symbol quality report on raw vendor pulls.
WITH r AS (
  SELECT upper(trim(symbol)) AS symbol, CAST("Date" AS DATE) AS date, Open, High, Low, Close, Volume, pull_id,
         CAST("Date" AS DATE) < CAST(timezone('UTC', fetched_at) AS DATE) AS closed
  FROM daily_bars
), d AS (
  SELECT symbol, date, count(*) AS n_closed,
         count(DISTINCT (Open, High, Low, Close, Volume)) AS variants
  FROM r WHERE closed GROUP BY symbol, date
), s AS (
  SELECT symbol, count(*) AS closed_dates, sum(n_closed) AS closed_rows,
         count(*) FILTER (WHERE variants > 1) AS revised_dates,
         min(date) AS first_date, max(date) AS last_date,
         count(*) FILTER (WHERE isodow(date) <= 5) AS closed_weekdays
  FROM d GROUP BY symbol
), a AS (
  SELECT symbol, count(DISTINCT pull_id) AS pulls, count(*) AS raw_rows,
         count(*) FILTER (WHERE NOT closed) AS unfinished_rows,
         count(*) FILTER (WHERE Close IS NULL) AS null_close_rows
  FROM r GROUP BY symbol
)
SELECT a.symbol, CAST(a.pulls AS BIGINT) AS pulls, CAST(a.raw_rows AS BIGINT) AS raw_rows,
       CAST(a.unfinished_rows AS BIGINT) AS unfinished_rows,
       CAST(coalesce(s.closed_dates, 0) AS BIGINT) AS closed_dates,
       CAST(coalesce(s.closed_rows, 0) - coalesce(s.closed_dates, 0) AS BIGINT) AS repeated_rows,
       CAST(coalesce(s.revised_dates, 0) AS BIGINT) AS revised_dates,
       CAST(a.null_close_rows AS BIGINT) AS null_close_rows, s.first_date, s.last_date,
       CAST(coalesce((SELECT count(*) FROM generate_series(s.first_date, s.last_date, INTERVAL 1 DAY) g(d)
                      WHERE isodow(g.d) <= 5), 0) - coalesce(s.closed_weekdays, 0) AS BIGINT) AS missing_weekdays
FROM a LEFT JOIN s ON a.symbol = s.symbol
