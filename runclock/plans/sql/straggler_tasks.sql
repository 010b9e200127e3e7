SELECT t.run_id, t.task_id, t.stage_id, t.attempt, t.executor_id, duration_ms, typical_ms,
       own.bucket AS cause, own.ns - coalesce(usual.ns, 0) AS excess_ns
FROM tasks_against_typical t
JOIN task_buckets own USING (run_id, task_id)
LEFT JOIN task_buckets usual
       ON usual.run_id = t.run_id AND usual.task_id = typical_id AND usual.bucket = own.bucket
WHERE straggler AND own.bucket NOT IN ('Task Start Delay', 'Time Waiting Until Stage End')
QUALIFY row_number() OVER (PARTITION BY t.run_id, t.task_id ORDER BY excess_ns DESC, cause) = 1
