-- needs: build_features
-- Feature rows without a null in any column.
SELECT * FROM build_features
WHERE symbol IS NOT NULL AND date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL AND dividends IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND ma20 IS NOT NULL AND rsi14 IS NOT NULL AND ATR IS NOT NULL AND return_2 IS NOT NULL AND return_5 IS NOT NULL AND return_14 IS NOT NULL AND return_2_signal IS NOT NULL AND return_5_signal IS NOT NULL AND return_14_signal IS NOT NULL AND confidence IS NOT NULL
