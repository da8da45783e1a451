-- needs: build_features, recover_run_params, resolve_models
WITH m AS (
  SELECT r.name, r.version, p.symbol, r.seq_len, r.feature_columns
  FROM resolve_models r JOIN recover_run_params p ON r.run_id = p.run_id),
f AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn,
         count(*) OVER (PARTITION BY symbol) AS n_rows
  FROM build_features),
wide AS (
    SELECT symbol, date, rn, CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low,
           CAST(close AS DOUBLE) AS close, CAST(volume AS DOUBLE) AS volume, CAST(dividends AS DOUBLE) AS dividends,
           CAST(year AS DOUBLE) AS year, CAST(month AS DOUBLE) AS month, CAST(day AS DOUBLE) AS day,
           ma20, rsi14, ATR, return_2, return_5, return_14, return_2_signal, return_5_signal, return_14_signal,
           confidence
    FROM f),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (v FOR col IN (open, high, low, close, volume, dividends, year, month, day, ma20, rsi14, ATR, return_2, return_5, return_14, return_2_signal, return_5_signal, return_14_signal, confidence))),
known AS (SELECT ['open', 'high', 'low', 'close', 'volume', 'dividends', 'year', 'month', 'day', 'ma20', 'rsi14',
                  'ATR', 'return_2', 'return_5', 'return_14', 'return_2_signal', 'return_5_signal',
                  'return_14_signal', 'confidence'] AS cols),
status AS (
  SELECT m.*, CASE WHEN m.feature_columns IS NULL
                        OR len(list_filter(m.feature_columns, lambda c: NOT list_contains(known.cols, c))) > 0
                   THEN 'missing_columns'
                   WHEN m.seq_len IS NULL OR coalesce((SELECT max(n_rows) FROM f WHERE f.symbol = m.symbol), 0) < m.seq_len
                   THEN 'too_few_rows' END AS error
  FROM m, known),
rows AS (
  SELECT s.name, l.date, list(l.v ORDER BY list_position(s.feature_columns, l.col)) AS vec
  FROM status s JOIN long l ON l.symbol = s.symbol AND l.rn <= s.seq_len AND list_contains(s.feature_columns, l.col)
  WHERE s.error IS NULL
  GROUP BY s.name, l.date)
SELECT s.name, CAST(s.version AS INTEGER) AS version, s.symbol,
       CASE WHEN s.error IS NULL THEN (SELECT max(date) FROM rows r WHERE r.name = s.name) END AS last_date,
       CASE WHEN s.error IS NULL THEN (SELECT list(vec ORDER BY date) FROM rows r WHERE r.name = s.name) END AS x,
       s.error
FROM status s
