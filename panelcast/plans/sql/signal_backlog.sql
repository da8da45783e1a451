-- needs: latest_signals
WITH p AS (SELECT CAST(max(CAST(timezone('UTC', requested_at) AS DATE)) + 1 AS DATE) AS as_of FROM signal_replies),
sym AS (SELECT DISTINCT upper(trim(symbol)) AS symbol FROM search_terms),
st AS (SELECT l.* FROM latest_signals l JOIN sym ON l.symbol = sym.symbol),
b AS (SELECT symbol, min(date) AS lo, max(date) AS hi FROM st GROUP BY symbol),
cal AS (
  SELECT sym.symbol, CAST(d AS DATE) AS date
  FROM sym LEFT JOIN b ON sym.symbol = b.symbol, p,
       generate_series(coalesce(b.lo, DATE '2023-01-01'),
                       CASE WHEN b.lo IS NULL THEN p.as_of - 1 ELSE greatest(b.hi, p.as_of - 1) END,
                       INTERVAL 1 DAY) g(d))
SELECT symbol, date FROM cal WHERE (symbol, date) NOT IN (SELECT (symbol, date) FROM st)
UNION
SELECT symbol, date FROM st
WHERE return_2_signal IS NULL OR return_5_signal IS NULL OR return_14_signal IS NULL OR confidence IS NULL
