-- needs: ingest_news, latest_signals, signal_backlog
SELECT b.symbol, b.date AS target_date,
       coalesce((SELECT to_json(list({'title': n.title, 'date': strftime(n.date, '%Y-%m-%d'), 'source': n.source}
                                     ORDER BY n.date, n.link))
                 FROM ingest_news n WHERE n.symbol = b.symbol AND n.scope = 'company'
                   AND n.date BETWEEN b.date - 7 AND b.date)::VARCHAR, '[]') AS company_digest,
       coalesce((SELECT to_json(list({'title': n.title, 'date': strftime(n.date, '%Y-%m-%d'), 'source': n.source}
                                     ORDER BY n.date, n.link))
                 FROM ingest_news n WHERE n.symbol = b.symbol AND n.scope = 'industry'
                   AND n.date BETWEEN b.date - 7 AND b.date)::VARCHAR, '[]') AS industry_digest,
       CAST((SELECT count(*) FROM ingest_news n WHERE n.symbol = b.symbol AND n.scope = 'company'
               AND n.date BETWEEN b.date - 7 AND b.date) AS INTEGER) AS company_count,
       CAST((SELECT count(*) FROM ingest_news n WHERE n.symbol = b.symbol AND n.scope = 'industry'
               AND n.date BETWEEN b.date - 7 AND b.date) AS INTEGER) AS industry_count
FROM signal_backlog b
