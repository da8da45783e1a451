-- needs: ingest_news
-- Search groups with their resume day; as_of is the day after the newest response fetch day.
SELECT g.symbol, g.scope, g.query, coalesce(s.last_date, DATE '2023-01-01' - 7) AS resume,
       (SELECT CAST(max(CAST(timezone('UTC', fetched_at) AS DATE)) + 1 AS DATE) FROM news_responses) AS as_of
FROM (SELECT DISTINCT upper(trim(symbol)) AS symbol, scope,
             array_to_string(list_transform(keywords, lambda k: '"' || k || '"'), ' OR ') AS query
      FROM search_terms WHERE len(keywords) > 0) g
LEFT JOIN (SELECT symbol, scope, max(date) AS last_date FROM ingest_news GROUP BY 1, 2) s
  ON g.symbol = s.symbol AND g.scope = s.scope
