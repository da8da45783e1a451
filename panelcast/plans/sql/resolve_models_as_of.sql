-- needs: recover_run_params
-- At the newest alias event: only events and versions dated at or before it count.
WITH t AS (SELECT max(set_at) AS cutoff FROM alias_events),
ae AS (SELECT * FROM alias_events WHERE set_at <= (SELECT cutoff FROM t)),
mv AS (SELECT * FROM model_versions WHERE created_at <= (SELECT cutoff FROM t))
SELECT c.name, CAST(c.version AS INTEGER) AS version, c.resolved_by, r.run_id
FROM (
  SELECT n.name, coalesce(a.version, s.version) AS version,
         CASE WHEN a.version IS NOT NULL THEN 'alias' WHEN s.version IS NOT NULL THEN 'stage' END AS resolved_by
  FROM (SELECT name FROM mv UNION SELECT name FROM ae) n
  LEFT JOIN (SELECT name, arg_max(version, (set_at, event_seq)) AS version FROM ae
             WHERE lower(trim(alias)) = 'production' GROUP BY name) a ON n.name = a.name
  LEFT JOIN (SELECT name, max(version) AS version FROM mv WHERE lower(stage) = 'production' GROUP BY name) s
    ON n.name = s.name
) c
LEFT JOIN (SELECT name, version, arg_max(run_id, created_at) AS run_id FROM mv GROUP BY 1, 2) r
  ON c.name = r.name AND c.version = r.version
WHERE c.version IS NOT NULL
