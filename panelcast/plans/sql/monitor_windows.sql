-- needs: build_features, recover_run_params, resolve_models
WITH m AS (SELECT r.name, r.version, p.symbol, r.seq_len, r.end_date
           FROM resolve_models r JOIN recover_run_params p ON r.run_id = p.run_id),
f AS (SELECT symbol, date, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn FROM build_features),
a AS (SELECT m.name, max(f.rn) AS anchor FROM m JOIN f ON f.symbol = m.symbol AND f.date <= m.end_date GROUP BY 1)
SELECT m.name, m.version, m.symbol, e.date AS window_end, s.date AS window_start
FROM m JOIN a ON m.name = a.name
JOIN f e ON e.symbol = m.symbol AND e.rn >= a.anchor AND e.rn >= m.seq_len
JOIN f s ON s.symbol = m.symbol AND s.rn = e.rn - m.seq_len + 1
