-- needs: news_resume
SELECT symbol, scope, query, slice_start, CAST(least(last_day(slice_start), as_of - 1) AS DATE) AS slice_end
FROM (
  SELECT symbol, scope, query, as_of, CAST(d AS DATE) AS slice_start
  FROM news_resume, generate_series(resume, as_of - 1, INTERVAL 1 DAY) g(d)
  WHERE resume <= as_of - 1 AND (CAST(d AS DATE) = resume OR day(d) = 1))
