-- needs: build_features
SELECT symbol, date,
       CASE WHEN rn <= CAST(trunc(CAST(n AS DOUBLE) * (CAST(1 AS DOUBLE) - CAST(0.2 AS DOUBLE))) AS BIGINT)
            THEN 'train' ELSE 'test' END AS split
FROM (SELECT symbol, date, count(*) OVER (PARTITION BY symbol) AS n,
             row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn
      FROM build_features)
