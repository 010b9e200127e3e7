SELECT run_id, p.executor_id, mode, p.stage_id, p.attempt, bucket, task_id,
       ((submit_ms - start_ms) * 1000000 + sum(ns) OVER so_far - ns)::BIGINT AS start_ns,
       start_ns + ns AS end_ns
FROM executor_picks p
JOIN counted_tasks USING (run_id, task_id)
JOIN folded_task_buckets USING (run_id, task_id)
JOIN app_bounds USING (run_id)
WHERE mode != 'median' AND start_ms IS NOT NULL AND bucket != 'Time Waiting Until Stage End'
WINDOW so_far AS (
    PARTITION BY run_id, task_id, mode
    ORDER BY bucket != 'Task Start Delay', bucket != 'Executor Deserialize Time',
             bucket != 'Scheduler Delay', bucket)
QUALIFY bucket != 'Task Start Delay'
