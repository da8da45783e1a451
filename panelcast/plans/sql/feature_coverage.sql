-- needs: build_features, complete_features
WITH f AS (SELECT b.symbol, b.date, c.date IS NOT NULL AS complete,
                  max(b.date) OVER (PARTITION BY b.symbol) AS newest
           FROM build_features b LEFT JOIN complete_features c ON b.symbol = c.symbol AND b.date = c.date)
SELECT symbol, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE complete) AS BIGINT) AS complete_rows,
       min(date) FILTER (WHERE complete) AS first_complete, max(date) FILTER (WHERE complete) AS last_complete,
       CAST(count(*) FILTER (WHERE complete AND date >= CAST(newest - INTERVAL 2 YEAR AS DATE)) AS BIGINT) AS frame_rows,
       count(*) FILTER (WHERE complete AND date >= CAST(newest - INTERVAL 2 YEAR AS DATE)) >= 134 AS trainable
FROM f GROUP BY symbol
