SELECT run_id, name AS stage_name, split_part(name, ':', 1) AS call_site, count(*) AS completions
FROM stage_events
WHERE completed AND name IS NOT NULL
GROUP BY ALL
