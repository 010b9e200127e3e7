SELECT run_id, task_id, stage_id, attempt, executor_id, stage_name, submit_ms, complete_ms
FROM task_table JOIN completed_stages USING (run_id, stage_id, attempt)
