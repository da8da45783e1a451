-- needs: training_frame
SELECT symbol, date,
       CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= 74 THEN 'test' ELSE 'train' END AS split
FROM training_frame
