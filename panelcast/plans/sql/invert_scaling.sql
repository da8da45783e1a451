-- needs: scale_features, fit_scalers
SELECT s.symbol, s.date, s.name, s.value * f.scale + f.mean AS value
FROM scale_features s JOIN fit_scalers f ON s.symbol = f.symbol AND s.name = f.name
