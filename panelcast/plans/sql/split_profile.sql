-- needs: split_rows
SELECT symbol, split, target, min(date) AS first_date, max(date) AS last_date,
       strftime(min(date), '%Y%m%d') || '_' || strftime(max(date), '%Y%m%d') AS period,
       CAST(count(*) AS BIGINT) AS n, avg(x) AS mean, stddev_pop(x) AS std
FROM (UNPIVOT (SELECT symbol, split, date, return_2, return_5, return_14 FROM split_rows)
      ON return_2, return_5, return_14 INTO NAME target VALUE x)
GROUP BY symbol, split, target
