-- One row per article of every status-200 response; dates resolved against fetched_at.
SELECT request_id, CAST(i AS INTEGER) AS position, symbol, scope,
       json_extract_string(a, '$.title') AS title, json_extract_string(a, '$.link') AS link,
       json_extract_string(a, '$.snippet') AS snippet,
       CASE
         WHEN regexp_matches(t, '^[a-z]{3} [0-9]{1,2}, [0-9]{4}$')
              AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                regexp_extract(t, '^([a-z]{3})', 1)) > 0
           THEN CAST(try_strptime(regexp_extract(t, ', ([0-9]{4})$', 1) || '-' ||
                     CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                        regexp_extract(t, '^([a-z]{3})', 1)) AS VARCHAR) || '-' ||
                     regexp_extract(t, '^[a-z]{3} ([0-9]{1,2}),', 1), '%Y-%m-%d') AS DATE)
         WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE)
         WHEN regexp_matches(t, '^[0-9]+ (minute|hour|day|week|month)s? ago$') THEN CAST(
           CASE regexp_extract(t, '^[0-9]+ ([a-z]+?)s? ago$', 1)
             WHEN 'minute' THEN wall - to_minutes(n) WHEN 'hour' THEN wall - to_hours(n)
             WHEN 'day' THEN wall - to_days(n) WHEN 'week' THEN wall - to_days(7 * n)
             WHEN 'month' THEN wall - to_months(n) END AS DATE)
       END AS date,
       json_extract_string(a, '$.source') AS source, json_extract_string(a, '$.imageUrl') AS imageUrl, fetched_at
FROM (
  SELECT *, lower(trim(json_extract_string(a, '$.date'))) AS t,
         TRY_CAST(regexp_extract(lower(trim(json_extract_string(a, '$.date'))), '^([0-9]+) ', 1) AS INTEGER) AS n
  FROM (
    SELECT request_id, upper(trim(symbol)) AS symbol, scope, fetched_at, timezone('UTC', fetched_at) AS wall, i,
           json_extract(news, '$[' || CAST(i - 1 AS VARCHAR) || ']') AS a
    FROM (
      SELECT *, unnest(generate_series(1, CAST(json_array_length(news) AS BIGINT))) AS i
      FROM (SELECT *, CASE WHEN json_type(json_extract(body, '$.news')) = 'ARRAY' THEN json_extract(body, '$.news') END AS news
            FROM (SELECT * FROM news_responses WHERE status = 200 AND json_valid(body)))
      WHERE news IS NOT NULL AND json_array_length(news) > 0)))
