SELECT run_id, stage_id, attempt, bucket, tasks, count(*) AS tasks_with_bucket,
       min(ns) / 1e9 AS min_s, median(ns) / 1e9 AS median_s, sum(ns) / tasks / 1e9 AS mean_s,
       max(ns) / 1e9 AS max_s
FROM task_buckets JOIN task_counts USING (run_id, stage_id, attempt)
GROUP BY run_id, stage_id, attempt, bucket, tasks
