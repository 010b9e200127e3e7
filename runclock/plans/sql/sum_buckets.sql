SELECT run_id, bucket, sum(seconds) AS seconds FROM mean_task_per_stage GROUP BY ALL
