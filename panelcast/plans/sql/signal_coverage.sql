-- needs: accepted_replies
SELECT symbol, CAST(sum(n) AS BIGINT) AS requests, CAST(sum(h) AS BIGINT) AS http_errors,
       CAST(sum(rj) AS BIGINT) AS rejected, CAST(sum(acc) AS BIGINT) AS accepted,
       CAST(count(*) AS BIGINT) AS requested_dates, CAST(count(*) FILTER (WHERE acc > 0) AS BIGINT) AS signal_dates,
       CAST(count(*) FILTER (WHERE acc > 1) AS BIGINT) AS rescored_dates,
       min(target_date) AS first_date, max(target_date) AS last_date
FROM (SELECT symbol, target_date, count(*) AS n, count(*) FILTER (WHERE reason = 'http_error') AS h,
             count(*) FILTER (WHERE reason IS NOT NULL AND reason <> 'http_error') AS rj,
             count(*) FILTER (WHERE reason IS NULL) AS acc
      FROM accepted_replies GROUP BY 1, 2)
GROUP BY symbol
