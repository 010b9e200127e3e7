SELECT run_id, stage_id, attempt, call_site FROM completed_stages
