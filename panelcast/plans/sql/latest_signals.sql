-- needs: ingest_signal_replies
SELECT symbol, date, return_2_signal, return_5_signal, return_14_signal, confidence, ingest_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY ingest_seq DESC) AS rn FROM ingest_signal_replies
) WHERE rn = 1
