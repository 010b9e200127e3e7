SELECT run_id, stage_id, attempt, tasks, task_id, executor_id, start_delay_ms, time_to_finish_ms
FROM ranked_tasks
WHERE mode = 'max'
