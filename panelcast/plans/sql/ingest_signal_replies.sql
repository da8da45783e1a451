-- needs: accepted_replies
SELECT symbol, target_date AS date, return_2_signal, return_5_signal, return_14_signal, confidence,
       request_id AS ingest_seq
FROM accepted_replies WHERE reason IS NULL
