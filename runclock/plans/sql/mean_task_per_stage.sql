SELECT run_id, stage_id, attempt, bucket, tasks, sum(ns) / tasks / 1e9 AS seconds
FROM task_buckets JOIN task_counts USING (run_id, stage_id, attempt)
GROUP BY run_id, stage_id, attempt, bucket, tasks
