SELECT s.run_id, s.stage_id, s.attempt, s.duration_ms, min(j.job_id) AS job_id
FROM completed_stages s
JOIN job_events j ON j.run_id = s.run_id AND NOT j.ended AND list_contains(j.stage_ids, s.stage_id)
GROUP BY ALL
