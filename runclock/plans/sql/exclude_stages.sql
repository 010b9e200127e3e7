SELECT run_id, task_id, stage_id, attempt, executor_id, t.failed
FROM task_table t JOIN stage_table USING (run_id, stage_id, attempt)
WHERE NOT excluded
