SELECT run_id, stage_id, attempt, duration_ms FROM completed_stages
