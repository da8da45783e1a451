-- needs: accepted_replies
SELECT request_id, symbol, target_date, reason FROM accepted_replies WHERE reason IS NOT NULL
