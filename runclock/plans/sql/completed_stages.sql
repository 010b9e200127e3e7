SELECT run_id, stage_id, attempt, coalesce(name, '') AS stage_name,
       split_part(stage_name, ':', 1) AS call_site,
       submit_ms, complete_ms, complete_ms - submit_ms AS duration_ms, failed, parent_ids,
       planned_tasks
FROM stage_events
WHERE completed AND stage_id IS NOT NULL AND submit_ms IS NOT NULL AND complete_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, stage_id, attempt ORDER BY line_no DESC) = 1
