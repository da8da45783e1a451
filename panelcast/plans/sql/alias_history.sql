SELECT name, lower(trim(alias)) AS alias, version, set_at, event_seq,
       lag(version) OVER w AS previous_version, lead(set_at) OVER w AS replaced_at
FROM alias_events
WINDOW w AS (PARTITION BY name, lower(trim(alias)) ORDER BY set_at, event_seq)
