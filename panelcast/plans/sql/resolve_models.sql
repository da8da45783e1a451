-- needs: recover_run_params
-- Alias 'production': latest matching alias event, else the greatest Production-stage version.
SELECT c.name, CAST(c.version AS INTEGER) AS version, c.resolved_by, r.run_id, p.seq_len, p.end_date, p.feature_columns
FROM (
  SELECT n.name, coalesce(a.version, s.version) AS version,
         CASE WHEN a.version IS NOT NULL THEN 'alias' WHEN s.version IS NOT NULL THEN 'stage' END AS resolved_by
  FROM (SELECT name FROM model_versions UNION SELECT name FROM alias_events) n
  LEFT JOIN (SELECT name, arg_max(version, (set_at, event_seq)) AS version FROM alias_events
             WHERE lower(trim(alias)) = 'production' GROUP BY name) a ON n.name = a.name
  LEFT JOIN (SELECT name, max(version) AS version FROM model_versions WHERE lower(stage) = 'production'
             GROUP BY name) s ON n.name = s.name
) c
LEFT JOIN (SELECT name, version, arg_max(run_id, created_at) AS run_id FROM model_versions GROUP BY 1, 2) r
  ON c.name = r.name AND c.version = r.version
LEFT JOIN recover_run_params p ON r.run_id = p.run_id
WHERE c.version IS NOT NULL
