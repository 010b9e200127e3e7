SELECT run_id, stage_id, attempt, executor_id, mode, bucket, tasks, task_id, ns / 1e9 AS seconds
FROM executor_picks JOIN folded_task_buckets USING (run_id, stage_id, attempt, executor_id, task_id)
UNION ALL
SELECT run_id, stage_id, attempt, executor_id, 'mean', bucket, tasks, NULL, sum(ns) / tasks / 1e9
FROM executor_picks JOIN folded_task_buckets USING (run_id, stage_id, attempt, executor_id)
WHERE mode = 'min'
GROUP BY run_id, stage_id, attempt, executor_id, bucket, tasks
