SELECT run_id, task_id, bucket, ns / 1e9 AS seconds FROM folded_task_buckets
