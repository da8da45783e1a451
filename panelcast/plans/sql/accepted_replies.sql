-- Every signal_replies row with its first failing reason (null when accepted) and parsed values.
SELECT request_id, symbol, target_date, reason, return_2_signal, return_5_signal, return_14_signal, confidence
FROM (
  SELECT request_id, symbol, target_date, v2 AS return_2_signal, v5 AS return_5_signal, v14 AS return_14_signal,
         vc AS confidence,
         CASE WHEN status IS NULL OR status <> 200 OR reply IS NULL THEN 'http_error'
              WHEN NOT is_obj THEN 'bad_json'
              WHEN t_stock IS NULL OR t_stock = 'NULL' OR t2 IS NULL OR t2 = 'NULL' OR t5 IS NULL OR t5 = 'NULL'
                   OR t14 IS NULL OR t14 = 'NULL' OR tc IS NULL OR tc = 'NULL' THEN 'missing_field'
              WHEN v2 IS NULL OR v5 IS NULL OR v14 IS NULL OR vc IS NULL THEN 'not_a_number'
              WHEN NOT (isfinite(v2) AND v2 BETWEEN -1 AND 1 AND isfinite(v5) AND v5 BETWEEN -1 AND 1
                        AND isfinite(v14) AND v14 BETWEEN -1 AND 1 AND isfinite(vc) AND vc BETWEEN -1 AND 1)
                   THEN 'out_of_range'
         END AS reason
  FROM (
    SELECT *,
      CASE WHEN t2 IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(obj, '$.return_2_signal') AS DOUBLE)
           WHEN t2 = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(obj, '$.return_2_signal')) AS DOUBLE) END AS v2,
      CASE WHEN t5 IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(obj, '$.return_5_signal') AS DOUBLE)
           WHEN t5 = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(obj, '$.return_5_signal')) AS DOUBLE) END AS v5,
      CASE WHEN t14 IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(obj, '$.return_14_signal') AS DOUBLE)
           WHEN t14 = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(obj, '$.return_14_signal')) AS DOUBLE) END AS v14,
      CASE WHEN tc IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(obj, '$.confidence') AS DOUBLE)
           WHEN tc = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(obj, '$.confidence')) AS DOUBLE) END AS vc
    FROM (
      SELECT *,
        json_type(obj, '$.stock') AS t_stock, json_type(obj, '$.return_2_signal') AS t2,
        json_type(obj, '$.return_5_signal') AS t5, json_type(obj, '$.return_14_signal') AS t14,
        json_type(obj, '$.confidence') AS tc
      FROM (
        SELECT *, CASE WHEN is_obj THEN json_extract(wrapped, '$[0]') END AS obj
        FROM (
          SELECT *, CASE WHEN coalesce(json_valid(wrapped), false)
                         THEN json_array_length(wrapped) = 1 AND json_type(wrapped, '$[0]') = 'OBJECT'
                         ELSE false END AS is_obj
          FROM (
            SELECT request_id, upper(trim(symbol)) AS symbol, target_date, status, reply,
                   '[' || CASE WHEN strpos(reply, '{') > 0 AND strpos(reply, '}') > 0
                               THEN substr(reply, strpos(reply, '{'),
                                           length(reply) - strpos(reverse(reply), '}') + 1 - strpos(reply, '{') + 1)
                               ELSE reply END || ']' AS wrapped
            FROM signal_replies))))))
