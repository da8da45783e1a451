-- needs: news_resume
-- Slice starts are the resume day and each later Sunday; a slice ends on Saturday or at as_of - 1.
SELECT symbol, scope, query, slice_start,
       CAST(least(slice_start + CAST(6 - dayofweek(slice_start) AS INTEGER), as_of - 1) AS DATE) AS slice_end
FROM (
  SELECT symbol, scope, query, as_of, CAST(d AS DATE) AS slice_start
  FROM news_resume, generate_series(resume, as_of - 1, INTERVAL 1 DAY) g(d)
  WHERE resume <= as_of - 1 AND (CAST(d AS DATE) = resume OR dayofweek(d) = 0))
