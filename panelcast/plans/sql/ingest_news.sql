-- needs: parse_news_responses
SELECT symbol, scope, title, link, snippet, date, source, imageUrl, request_id AS ingest_seq, position FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, scope, link ORDER BY fetched_at, request_id, position) AS rn
  FROM parse_news_responses WHERE link IS NOT NULL AND link <> '') WHERE rn = 1
