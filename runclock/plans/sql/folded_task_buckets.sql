SELECT run_id, task_id, coalesce(folded, bucket) AS bucket, stage_id, attempt, executor_id,
       sum(ns)::BIGINT AS ns
FROM task_buckets LEFT JOIN folded_names USING (bucket)
GROUP BY ALL
