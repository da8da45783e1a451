-- needs: build_features, complete_features
-- Default order cut_first: keep the trailing two years, then drop incomplete rows.
SELECT c.* FROM complete_features c
JOIN (SELECT symbol, max(date) AS newest FROM build_features GROUP BY symbol) m ON c.symbol = m.symbol
WHERE c.date >= CAST(m.newest - INTERVAL 2 YEAR AS DATE)
