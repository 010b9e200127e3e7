SELECT run_id, t.stage_id, t.attempt, mode, bucket, task_id, t.executor_id, time_to_finish_ms, ns
FROM ranked_tasks t JOIN task_buckets USING (run_id, task_id)
