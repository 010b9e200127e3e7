SELECT run_id, task_id, stage_id, attempt, executor_id, killed, speculative
FROM task_table
WHERE NOT failed
