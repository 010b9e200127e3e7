SELECT run_id, task_id, bucket, t.stage_id, t.attempt, t.executor_id, position AS lane,
       (sum(ns) OVER so_far - ns)::BIGINT AS start_ns, start_ns + ns AS end_ns
FROM tasks_by_start_delay t JOIN task_buckets USING (run_id, task_id)
WHERE bucket != 'Time Waiting Until Stage End'
WINDOW so_far AS (
    PARTITION BY run_id, task_id
    ORDER BY bucket != 'Task Start Delay', bucket != 'Executor Deserialize Time',
             bucket != 'Scheduler Delay', bucket)
QUALIFY bucket != 'Task Start Delay'
